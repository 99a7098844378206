-- uses: measure_catalogue_consolidate, measure_needs, measure_mentions, measure_dependency_closure
WITH RECURSIVE stuck AS (
    SELECT c.workbook_id, c.start_row FROM measure_dependency_closure c
    SEMI JOIN measure_dependency_closure circle
        ON circle.workbook_id = c.workbook_id AND circle.start_row = c.needs_row AND circle.needs_row = c.needs_row),
walks(workbook_id, start_row, at_row, steps) AS (
    SELECT workbook_id, start_row, start_row, 0
    FROM measure_catalogue_consolidate ANTI JOIN stuck USING (workbook_id, start_row)
    UNION
    SELECT w.workbook_id, w.start_row, n.needs_row, steps + 1
    FROM walks w JOIN measure_needs n ON n.workbook_id = w.workbook_id AND n.start_row = w.at_row),
levels AS (SELECT workbook_id, start_row, max(steps) AS build_level FROM walks GROUP BY ALL),
reached AS (
    SELECT * FROM measure_mentions
    UNION
    SELECT c.workbook_id, c.start_row, source_name, place
    FROM measure_dependency_closure c
    JOIN measure_mentions m ON m.workbook_id = c.workbook_id AND m.start_row = c.needs_row)
SELECT workbook_id, start_row, measure_name, build_level,
       coalesce(string_agg(source_name, ', ' ORDER BY place), '') AS all_sources
FROM measure_catalogue_consolidate
LEFT JOIN levels USING (workbook_id, start_row)
LEFT JOIN reached USING (workbook_id, start_row)
GROUP BY ALL
