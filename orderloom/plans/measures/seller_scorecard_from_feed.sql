-- uses: order_backfill, seller_np_sheet_load
SELECT o.seller_np,
       (SELECT min(nullif(s.seller_np, '')) FROM seller_np_sheet_load s WHERE seller_np_name = o.seller_np)
           AS display_name,
       sum(k)::BIGINT AS confirmed, sum(if(d, k, 0))::BIGINT AS delivered,
       sum(if(order_status = 'Cancelled', k, 0))::BIGINT AS cancelled,
       sum(if(order_status = 'In Process', k, 0))::BIGINT AS in_process,
       sum(if(d AND updated_at <= promised_at, k, 0))::BIGINT AS dbo,
       sum(if(d AND tat_dif > 0, k, 0))::BIGINT AS delivered_beyond_tat,
       avg(min_diff) FILTER (d AND min_diff > 0) AS avg_delivery_mins,
       avg(epoch(MAP {'Delivered': updated_at, 'Cancelled': updated_at,
                      'In Process': TIMESTAMP '2025-10-16'}[order_status] - promised_at) / 60) AS breach_mins,
       dbo / nullif(delivered, 0) AS on_time_rate
FROM (SELECT *, coalesce(no_key, 0) AS k, order_status = 'Delivered' AS d FROM order_backfill) o
WHERE order_date >= DATE '2025-08-01'
GROUP BY o.seller_np
