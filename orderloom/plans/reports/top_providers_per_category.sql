-- uses: weighted_orders
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY orders DESC, provider_key))::INT AS place,
       provider_key, orders, orders / sum(orders) OVER (PARTITION BY category) AS category_share,
       cancelled / orders AS cancel_rate
FROM (SELECT category, provider_key, sum(n)::BIGINT AS orders, sum(n_cancelled) AS cancelled FROM weighted_orders
      WHERE category IS NOT NULL AND provider_key IS NOT NULL GROUP BY ALL)
WHERE orders > 0
QUALIFY place <= 10
