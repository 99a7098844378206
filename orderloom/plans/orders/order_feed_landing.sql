-- uses: order_feed_typed
SELECT record_id, network_order_id, network_transaction_id, buyer_np, seller_np, provider_id, seller_name,
       seller_pincode, delivery_pincode, domain_code, item_category, item_consolidated_category, order_status,
       fulfillment_status, cancellation_code, f_cancellation_code, COLUMNS('(.*)_ts$') AS "\1",
       row_updated_at_ts::DATE AS load_day, o_created_at_ts::DATE AS order_date
FROM order_feed_typed
WHERE NOT rejected AND row_updated_at_ts IS NOT NULL
