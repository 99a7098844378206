-- uses: keyed_stage, keyed_orders
WITH newest AS (SELECT * FROM keyed_stage WHERE key IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY key ORDER BY row_updated_at DESC, last_record_id DESC) = 1),
compared AS (
    SELECT s.key, s.load_day, o.order_status AS old_status, s.order_status AS new_status,
           CASE WHEN o.key IS NOT NULL THEN concat_ws(',',
               if(o.cancellation_code IS DISTINCT FROM s.cancellation_code, 'cancellation_code', NULL),
               if(o.category IS DISTINCT FROM s.category, 'category', NULL),
               if(o.order_status IS DISTINCT FROM s.order_status, 'order_status', NULL),
               if(o.promised_at IS DISTINCT FROM s.promised_at, 'promised_at', NULL),
               if(o.shipped_at IS DISTINCT FROM s.shipped_at, 'shipped_at', NULL),
               if(o.updated_at IS DISTINCT FROM s.updated_at, 'updated_at', NULL)) END AS changed_columns
    FROM newest s LEFT JOIN keyed_orders o ON o.key = s.key)
SELECT key[1] AS seller_np, key[2] AS network_order_id, key[3] AS provider_id, key[4] AS network_transaction_id,
       load_day, CASE WHEN changed_columns IS NULL THEN 'insert' WHEN changed_columns = '' THEN 'same'
                      ELSE 'update' END AS change_type,
       changed_columns, old_status, new_status
FROM compared
