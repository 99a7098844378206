-- uses: order_status_fact
SELECT buyer_np, order_status, count(breach_mins) AS measured_rows, avg(COLUMNS('^breach_'))
FROM order_status_fact
GROUP BY buyer_np, order_status
