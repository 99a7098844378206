-- The rows that the delivery time model scores, without its estimate.
SELECT seller_np, network_order_id, provider_id, network_transaction_id, order_date, tat_time, min_diff
FROM order_level
WHERE order_status = 'Delivered' AND min_diff > 0 AND tat_time > 0 AND order_date >= DATE '2025-09-10'
