-- uses: order_items_clean
SELECT lower(i.network_order_id) AS network_order_id, lower(i.network_transaction_id) AS network_transaction_id,
       seller_np, promised_at, row_updated_at, date_sub('minute', promised_at, TIMESTAMP '2025-10-15') AS overdue_mins
FROM order_items_clean i
WHERE i.network_order_id != '' AND i.network_transaction_id != ''
QUALIFY row_number() OVER (PARTITION BY lower(i.network_order_id), lower(i.network_transaction_id)
                           ORDER BY row_updated_at DESC, record_id DESC) = 1
    AND item_status = 'In Process' AND promised_at < TIMESTAMP '2025-10-15'
