-- uses: sheet_cells
SELECT first(cell ORDER BY place) FILTER (heading = 'code') AS code,
       first(cell ORDER BY place) FILTER (heading IN ('reason_for_cancellation', 'reasonforcancellation'))
           AS reason_for_cancellation,
       first(cell ORDER BY place) FILTER (heading IN ('is_triggers_rto', 'triggersrto')) AS is_triggers_rto,
       first(cell ORDER BY place) FILTER (heading = 'by') AS "by",
       first(cell ORDER BY place) FILTER (heading IN ('attributed_to', 'attributedto')) AS attributed_to,
       first(cell ORDER BY place)
           FILTER (heading IN ('whether_applicable_for_part_cancel', 'whetherapplicableforpartcancel'))
           AS whether_applicable_for_part_cancel,
       first(cell ORDER BY place) FILTER (heading = 'sorting') AS sorting
FROM sheet_cells
WHERE sheet = 'cancellation_codes'
GROUP BY row_no
