-- uses: keyed_stage
WITH numbered AS (SELECT key, load_day, order_status,
                         row_number() OVER (PARTITION BY key ORDER BY load_day)
                             - row_number() OVER (PARTITION BY key, order_status ORDER BY load_day) AS run
                  FROM keyed_stage WHERE key IS NOT NULL AND wins),
     runs AS (SELECT key, order_status, min(load_day) AS valid_from, count(*) AS days_seen
              FROM numbered GROUP BY key, order_status, run)
SELECT key[1] AS seller_np, key[2] AS network_order_id, key[3] AS provider_id, key[4] AS network_transaction_id,
       (row_number() OVER by_day)::INT AS version_no, order_status, valid_from,
       lead(valid_from) OVER by_day AS valid_to, days_seen
FROM runs
WINDOW by_day AS (PARTITION BY key ORDER BY valid_from)
