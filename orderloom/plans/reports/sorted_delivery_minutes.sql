-- All the values behind the estimated percentiles.
SELECT seller_np, category, list(min_diff ORDER BY min_diff) AS minutes
FROM order_level
WHERE order_status = 'Delivered' AND min_diff > 0
GROUP BY ALL
