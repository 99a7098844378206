-- uses: order_rollup
SELECT nullif(buyer_np, '') AS buyer_np, nullif(seller_np, '') AS seller_np,
       nullif(network_order_id, '') AS network_order_id, nullif(provider_id, '') AS provider_id,
       nullif(seller_name, '') AS seller_name, seller_pincode, delivery_pincode, cancellation_code, created_at,
       order_date, nullif(domain_code, '') AS domain_code,
       if(order_status = 'Delivered' AND completed_at <= promised_at, 1, 0)::DOUBLE AS on_time_del,
       shipped_at, ready_to_ship_at, promised_at,
       epoch(completed_at - promised_at) AS tat_dif,
       (epoch(completed_at - promised_at)::BIGINT // 86400)::DOUBLE AS tat_diff_days,
       (epoch(completed_at - created_at)::BIGINT // 86400)::DOUBLE AS day_diff,
       (epoch(completed_at - created_at)::BIGINT // 60)::DOUBLE AS min_diff,
       (epoch(promised_at - created_at)::BIGINT // 60)::DOUBLE AS tat_time,
       (row_number() OVER (PARTITION BY load_day, r.network_order_id, r.network_transaction_id, r.seller_np
                           ORDER BY order_date DESC NULLS LAST, last_record_id DESC) = 1)::INT AS no_key,
       order_status,
       CASE order_status WHEN 'Delivered' THEN completed_at WHEN 'Cancelled' THEN cancelled_at ELSE created_at END
           AS updated_at,
       category, consolidated_category, row_updated_at,
       nullif(network_transaction_id, '') AS network_transaction_id, load_day, last_record_id
FROM order_rollup r
