-- Each measure with each measure that its formula names.
-- uses: measure_catalogue_consolidate
WITH pieces AS (SELECT workbook_id, start_row, string_split(formula, '[') AS parts,
                       generate_subscripts(string_split(formula, '['), 1) AS i
                FROM measure_catalogue_consolidate),
     named AS (SELECT workbook_id, start_row, lower(split_part(parts[i], ']', 1)) AS name FROM pieces
               WHERE i > 1 AND contains(parts[i], ']') AND NOT regexp_matches(parts[i - 1], '[\pL\pN_'']$'))
SELECT n.workbook_id, n.start_row, min(m.start_row) AS needs_row
FROM named n JOIN measure_catalogue_consolidate m ON m.workbook_id = n.workbook_id AND lower(m.measure_name) = n.name
GROUP BY n.workbook_id, n.start_row, n.name
