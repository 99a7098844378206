-- uses: sheet_cells
SELECT first(cell ORDER BY place) FILTER (place = 1) AS seller_np_name,
       first(cell ORDER BY place) FILTER (place > 1 AND heading IN ('seller_np', 'sellernp')) AS seller_np,
       first(cell ORDER BY place) FILTER (place > 1 AND heading IN ('updated_date', 'updateddate')) AS updated_date,
       first(cell ORDER BY place) FILTER (place > 1 AND heading IN ('snp_mask', 'snpmask')) AS snp_mask,
       first(cell ORDER BY place) FILTER (place > 1 AND heading IN ('tsp_powered', 'tsppowered')) AS tsp_powered,
       first(cell ORDER BY place) FILTER (place > 1 AND heading IN ('spoc_email', 'spocemail')) AS spoc_email
FROM sheet_cells
WHERE sheet = 'seller_np'
GROUP BY row_no
