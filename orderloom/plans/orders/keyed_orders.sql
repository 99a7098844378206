-- Stored order rows with their lower-cased key, null if it is incomplete.
SELECT *, CASE WHEN seller_np || network_order_id || provider_id || network_transaction_id IS NOT NULL
               THEN [lower(part) FOR part IN [seller_np, network_order_id, provider_id, network_transaction_id]]
          END AS key
FROM order_level
