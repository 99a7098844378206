-- uses: weighted_orders
SELECT seller_np,
       CASE WHEN shipped_at IS NOT NULL THEN 'shipped' WHEN ready_to_ship_at IS NOT NULL THEN 'packed'
            ELSE 'waiting' END AS progress,
       CASE WHEN promised_at IS NULL THEN 'no promise' WHEN promised_at >= TIMESTAMP '2025-10-01' THEN 'not due'
            WHEN promised_at >= TIMESTAMP '2025-09-30' THEN 'up to 1 day'
            WHEN promised_at >= TIMESTAMP '2025-09-24' THEN 'up to 7 days' ELSE 'over 7 days' END AS overdue_band,
       sum(n)::BIGINT AS orders, min(created_at) AS oldest_created_at
FROM weighted_orders
WHERE order_status = 'In Process'
GROUP BY ALL
