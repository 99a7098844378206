SELECT workbook_id, start_row, row_number() OVER (PARTITION BY workbook_id ORDER BY start_row) AS measure_no,
       max(table_name) FILTER (row_no = start_row) AS table_name,
       max(measure_name) FILTER (row_no = start_row) AS measure_name,
       coalesce(string_agg(nullif(formula, ''), chr(10) ORDER BY row_no), '') AS formula
FROM (SELECT *, max(row_no) FILTER (table_name != '' AND measure_name != '')
                    OVER (PARTITION BY workbook_id ORDER BY row_no) AS start_row
      FROM measure_lines WHERE row_no != 1)
WHERE start_row IS NOT NULL
GROUP BY workbook_id, start_row
