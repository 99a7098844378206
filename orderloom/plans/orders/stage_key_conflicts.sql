-- uses: keyed_stage
SELECT load_day, key[1] AS seller_np, key[2] AS network_order_id, key[3] AS provider_id,
       key[4] AS network_transaction_id, count(*) AS staged_rows,
       count(DISTINCT (s.seller_np, s.network_order_id, s.provider_id, s.network_transaction_id)) AS spellings,
       count(DISTINCT buyer_np) AS buyers, max(last_record_id) FILTER (wins) AS winner_record_id
FROM keyed_stage s
WHERE key IS NOT NULL
GROUP BY load_day, key
HAVING count(*) > 1
