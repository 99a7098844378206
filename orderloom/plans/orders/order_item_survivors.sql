-- uses: order_items_clean
SELECT * FROM order_items_clean
WHERE network_order_id IS NOT NULL AND network_transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY load_day, network_order_id, network_transaction_id, seller_np, category
                           ORDER BY row_updated_at DESC, record_id DESC) = 1
