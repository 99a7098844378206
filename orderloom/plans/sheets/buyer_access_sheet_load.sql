-- uses: sheet_cells
SELECT first(cell ORDER BY place) FILTER (heading = 'bapid') AS bapid,
       first(cell ORDER BY place) FILTER (heading IN ('email_address', 'emailaddress')) AS email_address,
       first(cell ORDER BY place) FILTER (heading = 'tsp') AS tsp,
       first(cell ORDER BY place) FILTER (heading IN ('update_date', 'updatedate')) AS update_date
FROM sheet_cells
WHERE sheet = 'buyer_access'
GROUP BY row_no
