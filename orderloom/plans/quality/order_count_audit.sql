-- uses: order_backfill
WITH counted AS (
    SELECT lower(seller_np) AS seller_np, lower(network_order_id) AS network_order_id,
           lower(network_transaction_id) AS network_transaction_id, count(*) AS order_rows,
           count(*) FILTER (seller_np IS NULL OR provider_id IS NULL OR network_transaction_id IS NULL)
               AS incomplete_rows,
           coalesce(sum(no_key), 0)::BIGINT AS times_counted, count(DISTINCT order_status) AS kinds,
           coalesce(string_agg(DISTINCT order_status, ',' ORDER BY order_status), '') AS statuses
    FROM order_backfill
    WHERE network_order_id IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT seller_np, network_order_id, network_transaction_id, problem, order_rows, incomplete_rows, times_counted,
       statuses
FROM counted, (VALUES ('overcounted'), ('uncounted'), ('mixed_status')) AS problems(problem)
WHERE CASE problem WHEN 'overcounted' THEN times_counted > 1 WHEN 'uncounted' THEN times_counted < 1 ELSE kinds > 1 END
