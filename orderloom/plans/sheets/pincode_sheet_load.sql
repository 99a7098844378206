-- uses: sheet_cells
SELECT first(cell ORDER BY place) FILTER (heading = 'pincode') AS pincode,
       first(cell ORDER BY place) FILTER (heading = 'districtname') AS districtname,
       first(cell ORDER BY place) FILTER (heading = 'statename') AS statename,
       first(cell ORDER BY place) FILTER (heading = 'tier') AS tier,
       first(cell ORDER BY place) FILTER (heading = 'zones') AS zones
FROM sheet_cells
WHERE sheet = 'pincode'
GROUP BY row_no
