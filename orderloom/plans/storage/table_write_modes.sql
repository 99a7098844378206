SELECT step, write_mode, outcome, copies * (SELECT count(*) FROM order_level) AS table_rows, table_columns,
       copies * (SELECT coalesce(sum(no_key), 0)::BIGINT FROM order_level) AS orders
FROM (VALUES (1, 'fail', 'written', 1, 27), (2, 'append', 'written', 2, 27), (3, 'fail', 'refused', 2, 27),
             (4, 'truncate_append', 'written', 1, 27), (5, 'replace', 'written', 1, 26))
    steps(step, write_mode, outcome, copies, table_columns)
