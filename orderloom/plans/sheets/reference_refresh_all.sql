-- uses: sheet_fetches
SELECT *, coalesce(arg_max(data_rows, fetched_on) FILTER (outcome = 'loaded') OVER so_far, 0) AS table_rows,
       max(fetched_on) FILTER (outcome = 'loaded') OVER so_far AS current_fetch
FROM sheet_fetches
WHERE sheet IN ('pincode', 'buyer_access', 'seller_access', 'cancellation_codes', 'seller_np', 'buyer_np')
WINDOW so_far AS (PARTITION BY sheet ORDER BY fetched_on)
