-- uses: order_status_fact
SELECT grouping(week_start, seller_np, buyer_np, category)::INT AS rolled_up, week_start, seller_np, buyer_np, category,
       coalesce(sum(COLUMNS('^(confirmed|delivered|cancelled)$')), 0)::BIGINT, count(DISTINCT buyer) AS buyers,
       count(DISTINCT provider_key) AS providers, avg(avg_delivery_mins) AS avg_delivery_mins
FROM (SELECT *, date_trunc('week', order_date)::DATE AS week_start, buyer_np AS buyer FROM order_status_fact)
GROUP BY CUBE (week_start, seller_np, buyer_np, category)
HAVING count(*) > 0
