-- uses: order_feed_landing, order_item_status, order_item_category
SELECT record_id,
       CASE WHEN promise IS NULL THEN o_created_at
            ELSE promise + to_minutes(if(category = 'F&B', 5, 0)) END AS promised_at,
       CASE WHEN s = 'Completed' OR (contains(s, 'Return') AND NOT starts_with(f, 'RTO'))
            THEN coalesce(f_delivered_at, o_completed_at) END AS completed_at,
       CASE WHEN starts_with(f, 'RTO') OR lower(s) = 'cancelled' THEN o_cancelled_at END AS cancelled_at
FROM (SELECT *, coalesce(promised_on_confirm, promised_on_select) AS promise,
             trim(coalesce(repaired_status, ''), e' \t\r\n') AS s,
             trim(coalesce(fulfillment_status, ''), e' \t\r\n') AS f
      FROM order_feed_landing
      JOIN (SELECT DISTINCT * FROM order_item_status) USING (record_id)
      JOIN (SELECT DISTINCT * FROM order_item_category) USING (record_id))
