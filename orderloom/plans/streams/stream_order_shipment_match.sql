-- uses: order_feed_typed, logistics_feed_typed
SELECT DISTINCT lower(network_order_id) AS order_ref, o_created_at_ts AS ordered_at, bpp_id, order_id, transaction_id,
       order_created_at_ts AS booked_at, date_sub('second', ordered_at, booked_at) AS wait_seconds
FROM order_feed_typed JOIN logistics_feed_typed ON lower(network_order_id) = lower(network_retail_order_id)
WHERE network_order_id != '' AND bpp_id != '' AND order_id != '' AND transaction_id != ''
  AND order_created_at_ts BETWEEN o_created_at_ts AND o_created_at_ts + INTERVAL 24 HOUR
