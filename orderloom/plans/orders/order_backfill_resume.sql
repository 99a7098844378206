-- uses: backfill_days, keyed_stage, keyed_orders
WITH staged AS (SELECT * FROM keyed_stage JOIN backfill_days USING (load_day)),
     judged AS (SELECT *, EXISTS (SELECT 1 FROM keyed_orders o WHERE o.key = s.key)
                          OR EXISTS (SELECT 1 FROM staged e WHERE e.key = s.key AND e.load_day < s.load_day) AS known
                FROM staged s),
     counted AS (SELECT load_day, if(load_day <= DATE '2025-10-07', 1, 2) AS run_no,
                        count(last_record_id) AS staged_rows,
                        count(key) FILTER (wins AND known) AS updated_keys,
                        count(last_record_id) FILTER (key IS NULL OR (wins AND NOT known)) AS inserted_rows
                 FROM backfill_days LEFT JOIN judged USING (load_day)
                 GROUP BY ALL)
SELECT *, ((SELECT count(*) FROM order_level) + sum(inserted_rows) OVER (ORDER BY load_day))::BIGINT AS table_rows
FROM counted
