SELECT network_order_id, network_transaction_id, provider_id, buyer_np, order_date, promised_at, updated_at, tat_dif
FROM order_level
WHERE seller_np = 'api.ovenquill.example/network' AND order_status = 'Delivered' AND tat_dif > 900
  AND order_date >= DATE '2025-08-01' AND order_date < DATE '2025-10-01'
