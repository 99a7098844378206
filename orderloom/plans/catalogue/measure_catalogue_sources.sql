-- uses: measure_catalogue_consolidate, measure_mentions
SELECT workbook_id, start_row, table_name, measure_name,
       coalesce(string_agg(source_name, ', ' ORDER BY place), '') AS sources, formula
FROM measure_catalogue_consolidate LEFT JOIN measure_mentions USING (workbook_id, start_row)
GROUP BY ALL
