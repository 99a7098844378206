-- The data rows of each sheet's latest good fetch, with one row per heading; `cell` is null where a row ends early.
-- uses: sheet_fetches
WITH latest AS (SELECT * FROM sheet_rows
                JOIN (SELECT sheet, max(fetched_on) AS fetched_on FROM sheet_fetches WHERE outcome = 'loaded'
                      GROUP BY sheet) USING (sheet, fetched_on)),
     headings AS (SELECT sheet, unnest(cells) AS written, generate_subscripts(cells, 1) AS place
                  FROM latest WHERE row_no = 1)
SELECT sheet, row_no, place, cells[place] AS cell,
       regexp_replace(replace(lower(regexp_replace(written, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', ''),
                      '[^a-z0-9_]', '_', 'g') AS heading
FROM latest LEFT JOIN headings USING (sheet)
WHERE row_no != 1
