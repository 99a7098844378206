-- uses: logistics_feed_typed
SELECT bpp_id, count(*) AS records, count(*) FILTER (no_day) AS no_update_day, count(*) FILTER (no_key) AS missing_key,
       count(*) FILTER (garbled) AS bad_time, count(*) FILTER (early) AS picked_before_booked,
       count(*) FILTER (no_day OR no_key OR garbled OR early) AS faulty
FROM (SELECT DISTINCT record_id, bpp_id, row_updated IS NULL AS no_day,
             nullif(bpp_id, '') || nullif(order_id, '') || nullif(transaction_id, '') || order_created_at_ts IS NULL
                 AS no_key,
             list_count([*COLUMNS('_ts$')]) AS readable,
             list_count([*COLUMNS('_date$|_fulfillment$|_tat$|_created_at$|_deliver$')]) > readable AS garbled,
             f_order_picked_up_date_ts < order_created_at_ts AS early
      FROM logistics_feed_typed)
GROUP BY bpp_id
