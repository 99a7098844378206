-- Each measure with each source table that its formula mentions.
-- uses: measure_catalogue_consolidate
SELECT workbook_id, start_row, source_name, place
FROM measure_catalogue_consolidate,
     unnest(['Ordernhm', 'Cancellation code', 'dimdate', 'Social', 'cred', 'Itemnhm', 'Seller NP'])
         WITH ORDINALITY names(source_name, place)
WHERE contains('|' || regexp_replace(lower(formula), '[^\pL\pN_]', '|\0|', 'g') || '|',
               '|' || replace(lower(source_name), ' ', '| |') || '|')
