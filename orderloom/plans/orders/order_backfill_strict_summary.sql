-- uses: backfill_days, order_feed_typed, order_stage_load
WITH garbled AS (
    SELECT row_updated_at_ts::DATE AS load_day, list_count([*COLUMNS('_at$|_on_confirm$|_on_select$')]) AS sent,
           list_count([*COLUMNS('_ts$')]) AS readable
    FROM (SELECT * EXCLUDE (f_rto_requested_at, f_rto_requested_at_ts) FROM order_feed_typed)
    WHERE NOT rejected AND row_updated_at_ts IS NOT NULL AND sent > readable),
days AS (
    SELECT load_day, load_day IN (SELECT load_day FROM garbled) AS failed,
           (SELECT count(*) FROM order_stage_load s WHERE s.load_day = d.load_day) AS staged
    FROM backfill_days d)
SELECT min(load_day) AS start_day, max(load_day) AS end_day, count(*)::INT AS days_processed,
       (count(*) FILTER (NOT failed))::INT AS days_succeeded, (count(*) FILTER (failed))::INT AS days_failed,
       coalesce(string_agg(load_day::VARCHAR, ',' ORDER BY load_day) FILTER (failed), '') AS failed_days,
       sum(if(failed, 0, staged))::BIGINT AS staged_rows, bool_or(failed)::INT AS exit_code
FROM days
