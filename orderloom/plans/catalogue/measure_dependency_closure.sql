-- uses: measure_catalogue_consolidate, measure_needs
WITH RECURSIVE paths(workbook_id, start_row, needs_row, hops) USING KEY (workbook_id, start_row, needs_row) AS (
    SELECT *, 1 FROM measure_needs
    UNION ALL
    SELECT DISTINCT p.workbook_id, p.start_row, n.needs_row, p.hops + 1
    FROM paths p JOIN measure_needs n ON n.workbook_id = p.workbook_id AND n.start_row = p.needs_row
    ANTI JOIN recurring.paths r
        ON r.workbook_id = p.workbook_id AND r.start_row = p.start_row AND r.needs_row = n.needs_row)
SELECT p.workbook_id, p.start_row, needs_row, measure_name AS needs_name, hops
FROM paths p JOIN measure_catalogue_consolidate m ON m.workbook_id = p.workbook_id AND m.start_row = p.needs_row
