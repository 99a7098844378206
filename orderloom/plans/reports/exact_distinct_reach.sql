-- The true figures behind the estimated reach.
SELECT category, date_trunc('week', order_date)::DATE AS week_start, count(*) AS order_rows,
       count(DISTINCT lower(network_order_id)) AS orders,
       count(DISTINCT lower(seller_np || '_' || provider_id)) AS providers, count(DISTINCT buyer_np) AS buyers,
       count(DISTINCT nullif(delivery_pincode, 'Undefined')) AS pincodes
FROM order_level
WHERE order_date IS NOT NULL
GROUP BY category, ROLLUP (week_start)
