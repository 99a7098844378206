-- uses: order_status_fact
SELECT order_date, category, coalesce(sum(COLUMNS('^(same_day|next_day|day_plus_2|more_than_2_days)$')), 0)::BIGINT,
       avg(COLUMNS('^avg_|^non_fnb_'))
FROM order_status_fact
GROUP BY order_date, category
