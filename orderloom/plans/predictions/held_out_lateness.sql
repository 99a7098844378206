-- The rows that the lateness model scores, without its estimate.
SELECT seller_np, network_order_id, provider_id, network_transaction_id, order_date, tat_dif > 0 AS late
FROM order_level
WHERE order_status = 'Delivered' AND tat_dif IS NOT NULL AND order_date >= DATE '2025-09-10'
