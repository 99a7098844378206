-- Each fetch of each sheet, and whether it is fit to load.
SELECT sheet, fetched_on, count(*) FILTER (row_no != 1) AS data_rows,
       CASE WHEN data_rows IN (0, count(*)) THEN 'empty'
            WHEN max(len(cells)) > max(len(cells)) FILTER (row_no = 1) THEN 'malformed' ELSE 'loaded' END AS outcome
FROM sheet_rows
GROUP BY sheet, fetched_on
