-- uses: order_status_fact
SELECT order_date, seller_np,
       coalesce(sum(COLUMNS('^(confirmed|delivered|cancelled|in_process|part_delivered|.*_cal|shipped_mark)$')),
                0)::BIGINT,
       count(DISTINCT buyer_np) AS buyers
FROM order_status_fact
GROUP BY order_date, seller_np
