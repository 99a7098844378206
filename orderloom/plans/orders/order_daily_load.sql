-- uses: keyed_stage, keyed_orders
WITH staged AS (SELECT * EXCLUDE (row_updated_at, load_day, last_record_id, wins) FROM keyed_stage
                WHERE load_day = DATE '2025-10-01' AND (wins OR key IS NULL))
SELECT o.* EXCLUDE (key) FROM keyed_orders o ANTI JOIN staged s ON o.key = s.key
UNION ALL
SELECT s.* EXCLUDE (key) REPLACE (o.network_order_id AS network_order_id), o.modified_date
FROM keyed_orders o JOIN staged s ON o.key = s.key
UNION ALL
SELECT s.* EXCLUDE (key), DATE '2025-10-02' FROM staged s ANTI JOIN keyed_orders o ON o.key = s.key
