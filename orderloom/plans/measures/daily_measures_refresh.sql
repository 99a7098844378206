-- uses: order_daily_load, keyed_stage, keyed_orders
WITH staged AS (SELECT * FROM keyed_stage WHERE load_day = DATE '2025-10-01' AND (wins OR key IS NULL)),
     touched AS (SELECT order_date FROM staged UNION SELECT order_date FROM keyed_orders SEMI JOIN staged USING (key))
SELECT order_date, category, count(*) AS order_rows, sum(k)::BIGINT AS confirmed,
       sum(if(order_status = 'Delivered', k, 0))::BIGINT AS delivered,
       sum(if(order_status = 'Cancelled', k, 0))::BIGINT AS cancelled,
       sum(if(order_status = 'In Process', k, 0))::BIGINT AS in_process,
       EXISTS (SELECT 1 FROM touched t WHERE t.order_date = o.order_date) AS refreshed
FROM (SELECT *, coalesce(no_key, 0) AS k FROM order_daily_load) o
WHERE order_date IS NOT NULL
GROUP BY order_date, category
