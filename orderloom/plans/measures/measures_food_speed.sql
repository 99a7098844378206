-- uses: order_status_fact
SELECT provider_key, avg(fnb_mins_diff) AS fnb_mins_diff, coalesce(sum(COLUMNS('^(within|mins|above)_')), 0)::BIGINT
FROM order_status_fact
GROUP BY provider_key
HAVING bool_or(order_status = 'Delivered' AND category = 'F&B')
