-- uses: weighted_orders
WITH daily AS (SELECT category, order_date AS day, sum(n) AS n FROM weighted_orders GROUP BY ALL),
     calendar AS (SELECT d::DATE AS order_date
                  FROM generate_series(DATE '2025-08-01', DATE '2025-09-30', INTERVAL 1 DAY) days(d))
SELECT order_date, category, sum(if(day = order_date, n, 0))::BIGINT AS orders,
       sum(if(order_date - day BETWEEN 0 AND 6, n, 0))::BIGINT AS orders_7d,
       sum(if(day BETWEEN date_trunc('month', order_date) AND order_date, n, 0))::BIGINT AS month_to_date,
       orders_7d / nullif(sum(if(order_date - day BETWEEN 7 AND 13, n, 0)), 0) - 1 AS week_growth
FROM calendar, daily
GROUP BY order_date, category
