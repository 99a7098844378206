SELECT * FROM order_level WHERE network_order_id IS NULL
UNION ALL
SELECT DISTINCT * FROM order_level
WHERE network_order_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY lower(seller_np), lower(network_order_id), lower(provider_id),
                                  lower(network_transaction_id)
                     ORDER BY modified_date DESC NULLS LAST, updated_at DESC NULLS LAST) = 1
