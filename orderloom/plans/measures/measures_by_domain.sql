-- uses: order_status_fact
SELECT domain_code, category,
       coalesce(sum(COLUMNS('^(confirmed|delivered|cancelled|in_process|part_delivered|.*_cal|shipped_mark)$')),
                0)::BIGINT,
       sum(tat_breach) AS tat_breach, coalesce(sum(COLUMNS('^delivered_|^dbo$')), 0)::BIGINT,
       sum(on_time_deliveries) AS on_time_deliveries, avg(COLUMNS('^breach_')),
       coalesce(sum(COLUMNS('^(same_day|next_day|day_plus_2|more_than_2_days)$')), 0)::BIGINT,
       avg(COLUMNS('^avg_|fnb_')),
       coalesce(sum(COLUMNS('^(within|mins|above)_|^tat_(\d|under|over|plus|same)')), 0)::BIGINT,
       count(DISTINCT buyer_np) AS buyers, count(breach_mins) AS measured_rows
FROM order_status_fact
GROUP BY domain_code, category
