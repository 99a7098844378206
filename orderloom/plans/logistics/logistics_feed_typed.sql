-- Every logistics feed row with its readable times as `<column>_ts`, its feed day, and whether it was rejected.
SELECT *,
       CASE WHEN regexp_full_match(COLUMNS('^[of]_.*|.*_tat$|^order_created_at|^promised.*'),
                                   '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(COLUMNS('^[of]_.*|.*_tat$|^order_created_at|^promised.*'), '%Y-%m-%dT%H:%M:%S')
       END AS "\0_ts",
       try_strptime(regexp_extract(row_updated_at, '^\d{4}-\d\d-\d\d'), '%Y-%m-%d')::DATE AS row_updated,
       coalesce(upper(on_confirm_sync_response) = 'NACK', false) OR on_confirm_error_code IS NOT NULL AS rejected
FROM logistics_items
