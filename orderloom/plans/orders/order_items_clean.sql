-- uses: order_feed_landing, order_item_status, order_item_category, order_item_cancel_code, order_item_milestones
SELECT record_id, load_day, network_order_id, network_transaction_id, buyer_np, seller_np, provider_id,
       lower(trim(seller_name, e' \t\r\n')) AS seller_name,
       if(NOT regexp_matches(seller_pincode, '^$|^null$|\*|XXX'), seller_pincode, 'Undefined') AS seller_pincode,
       if(NOT regexp_matches(delivery_pincode, '^$|^null$|\*|[Xx]{3}'), delivery_pincode, 'Undefined')
           AS delivery_pincode,
       domain_code, category, item_status, final_code AS cancellation_code, order_date, o_created_at AS created_at,
       f_packed_at AS ready_to_ship_at, f_picked_up_at AS shipped_at, promised_at, completed_at, cancelled_at,
       row_updated_at
FROM order_feed_landing
JOIN (SELECT DISTINCT * FROM order_item_status) USING (record_id)
JOIN (SELECT DISTINCT * FROM order_item_category) USING (record_id)
JOIN (SELECT DISTINCT * FROM order_item_cancel_code) USING (record_id)
JOIN (SELECT DISTINCT * FROM order_item_milestones) USING (record_id)
