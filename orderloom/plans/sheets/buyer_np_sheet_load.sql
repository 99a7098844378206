-- uses: sheet_cells
SELECT first(cell ORDER BY place) FILTER (place = 1) AS buyer_np_name,
       first(cell ORDER BY place) FILTER (place > 1 AND heading IN ('buyer_np', 'buyernp')) AS buyer_np,
       first(cell ORDER BY place) FILTER (place > 1 AND heading IN ('updated_date', 'updateddate')) AS updated_date,
       first(cell ORDER BY place) FILTER (place > 1 AND heading IN ('bnp_mask', 'bnpmask')) AS bnp_mask,
       first(cell ORDER BY place) FILTER (place > 1 AND heading = 'domain') AS "domain",
       first(cell ORDER BY place) FILTER (place > 1 AND heading IN ('tsp_powered', 'tsppowered')) AS tsp_powered,
       first(cell ORDER BY place) FILTER (place > 1 AND heading IN ('spoc_email', 'spocemail')) AS spoc_email
FROM sheet_cells
WHERE sheet = 'buyer_np'
GROUP BY row_no
