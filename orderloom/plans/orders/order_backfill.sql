-- uses: keyed_stage, keyed_orders
WITH staged AS (
    SELECT * EXCLUDE (row_updated_at, load_day, last_record_id, wins)
             REPLACE (if(key IS NULL, network_order_id,
                         first_value(network_order_id) OVER (PARTITION BY key ORDER BY load_day)) AS network_order_id)
    FROM keyed_stage
    WHERE load_day BETWEEN DATE '2025-10-01' AND DATE '2025-10-15' AND (wins OR key IS NULL)
    QUALIFY key IS NULL OR load_day = max(load_day) OVER (PARTITION BY key))
SELECT o.* EXCLUDE (key) FROM keyed_orders o ANTI JOIN staged s ON o.key = s.key
UNION ALL
SELECT s.* EXCLUDE (key) REPLACE (o.network_order_id AS network_order_id), o.modified_date
FROM keyed_orders o JOIN staged s ON o.key = s.key
UNION ALL
SELECT s.* EXCLUDE (key), DATE '2025-10-16' FROM staged s ANTI JOIN keyed_orders o ON o.key = s.key
