SELECT record_id,
       CASE WHEN order_status IS NULL OR regexp_matches(order_status, '^Cancelled$|^Completed$|Return')
            THEN order_status
            WHEN completion AND NOT cancellation THEN 'Completed'
            WHEN cancellation AND NOT completion THEN 'Cancelled'
            ELSE order_status END AS repaired_status,
       CASE WHEN coalesce(repaired_status, '') = '' THEN 'In Process'
            WHEN repaired_status = 'Cancelled' THEN 'Cancelled'
            WHEN regexp_matches(repaired_status, '^(?i:delivered)$|^Liquid|^Return|leted$') THEN 'Delivered'
            WHEN starts_with(fulfillment_status, 'RTO') THEN 'Cancelled'
            ELSE 'In Process' END AS item_status
FROM (SELECT *, o_completed_at IS NOT NULL OR f_delivered_at IS NOT NULL AS completion,
             o_cancelled_at IS NOT NULL AS cancellation
      FROM order_items)
