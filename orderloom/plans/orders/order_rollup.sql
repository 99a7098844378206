-- uses: order_item_survivors, order_merged_lists
SELECT load_day, network_order_id, network_transaction_id, buyer_np, seller_np,
       seller_np || '_' || lower(s.provider_id) AS provider_key,
       m.domain_code, m.consolidated_category, m.order_status, m.category,
       coalesce(string_agg(DISTINCT s.provider_id, ',' ORDER BY s.provider_id), '') AS provider_id,
       coalesce(string_agg(DISTINCT seller_name, ',' ORDER BY seller_name), '') AS seller_name,
       max(COLUMNS('_pincode$')), min(cancellation_code) AS cancellation_code, max(COLUMNS('^order_date$|_at$')),
       max(record_id) AS last_record_id
FROM order_item_survivors s
JOIN order_merged_lists m USING (load_day, network_order_id, network_transaction_id)
GROUP BY ALL
