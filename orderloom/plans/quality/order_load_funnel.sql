-- uses: order_feed_typed, order_items_clean, keyed_stage
SELECT *,
       (SELECT count(*) - count(network_order_id || network_transaction_id) FROM order_items_clean i
        WHERE i.load_day = f.load_day) AS unidentified_rows,
       (SELECT count(network_order_id || network_transaction_id) FROM order_items_clean i
        WHERE i.load_day = f.load_day) AS used_rows,
       (SELECT count(*) FROM keyed_stage s WHERE s.load_day = f.load_day) AS staged_rows,
       (SELECT count(*) FROM keyed_stage s WHERE s.load_day = f.load_day AND (wins OR key IS NULL)) AS merged_rows
FROM (SELECT row_updated_at_ts::DATE AS load_day, count(*) AS feed_rows, count(*) FILTER (rejected) AS rejected_rows,
             count(*) FILTER (NOT rejected AND row_updated_at_ts IS NULL) AS undated_rows
      FROM order_feed_typed GROUP BY ALL) f
