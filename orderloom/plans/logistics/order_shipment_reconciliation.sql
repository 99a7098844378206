-- uses: shipment_fact
WITH o AS (SELECT lower(network_order_id) AS order_ref, count(*) AS n,
                  count(*) FILTER (order_status = 'Delivered') > 0 AS delivered,
                  max(updated_at) FILTER (order_status = 'Delivered') AS last_at
           FROM order_level WHERE network_order_id != '' GROUP BY ALL),
     s AS (SELECT lower(retail_order_id) AS order_ref, count(*) AS n,
                  count(*) FILTER (outcome = 'Delivered') > 0 AS delivered,
                  max(delivered_date) FILTER (outcome = 'Delivered') AS last_at
           FROM shipment_fact WHERE retail_order_id != '' GROUP BY ALL)
SELECT order_ref, coalesce(o.n, 0) AS order_rows, coalesce(s.n, 0) AS shipments,
       CASE WHEN s.n IS NULL THEN 'no shipment' WHEN o.n IS NULL THEN 'no order'
            WHEN o.delivered AND NOT s.delivered THEN 'delivered by order only'
            WHEN s.delivered AND NOT o.delivered THEN 'delivered by carrier only' ELSE 'agree' END AS verdict,
       date_sub('second', s.last_at, o.last_at) AS gap_seconds
FROM o FULL JOIN s USING (order_ref)
