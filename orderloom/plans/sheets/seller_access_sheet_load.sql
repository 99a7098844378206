-- uses: sheet_cells
SELECT first(cell ORDER BY place) FILTER (heading = 'bppid') AS bppid,
       first(cell ORDER BY place) FILTER (heading IN ('email_address', 'emailaddress')) AS email_address,
       first(cell ORDER BY place) FILTER (heading = 'tsp') AS tsp,
       first(cell ORDER BY place) FILTER (heading IN ('update_date', 'updatedate')) AS update_date,
       first(cell ORDER BY place) FILTER (heading = 'tsp_secondary') AS tsp_secondary
FROM sheet_cells
WHERE sheet = 'seller_access'
GROUP BY row_no
