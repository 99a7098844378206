-- uses: order_status_fact
SELECT seller_np, category, sum(tat_breach) AS tat_breach, coalesce(sum(COLUMNS('^delivered_|^dbo$')), 0)::BIGINT,
       sum(on_time_deliveries) AS on_time_deliveries
FROM order_status_fact
GROUP BY seller_np, category
