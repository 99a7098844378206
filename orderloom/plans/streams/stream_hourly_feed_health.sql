-- uses: order_feed_typed
SELECT date_trunc('hour', row_updated_at_ts) AS hour_start, seller_np, count(DISTINCT record_id) AS records,
       count(*) - records AS redelivered, count(DISTINCT record_id) FILTER (f.rejected) AS rejected
FROM order_feed_typed f
WHERE row_updated_at_ts IS NOT NULL
GROUP BY 1, 2
