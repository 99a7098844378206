-- Staged rows with their lower-cased key, null if it is incomplete, and whether they win it on their day.
-- uses: order_stage_load
SELECT *, row_number() OVER (PARTITION BY key, load_day ORDER BY row_updated_at DESC, last_record_id DESC) = 1 AS wins
FROM (SELECT *, CASE WHEN seller_np || network_order_id || provider_id || network_transaction_id IS NOT NULL
                     THEN [lower(part) FOR part IN [seller_np, network_order_id, provider_id, network_transaction_id]]
                END AS key
      FROM order_stage_load)
