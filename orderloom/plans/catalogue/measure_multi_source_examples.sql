-- uses: measure_catalogue_sources
SELECT (row_number() OVER (ORDER BY workbook_id, start_row))::INT AS example_no, workbook_id, start_row,
       measure_name, sources
FROM measure_catalogue_sources
WHERE contains(sources, ',')
QUALIFY example_no <= 5
