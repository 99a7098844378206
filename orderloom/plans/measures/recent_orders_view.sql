SELECT buyer_np, seller_np, network_order_id, lower(seller_np || '_' || provider_id) AS provider_key,
       * EXCLUDE (buyer_np, seller_np, network_order_id, network_transaction_id, modified_date)
FROM order_level
WHERE order_date >= DATE '2025-08-01'
