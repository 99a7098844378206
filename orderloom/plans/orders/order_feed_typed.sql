-- Every order feed row with its readable times as `<column>_ts`, and whether its confirmation was rejected.
SELECT *,
       CASE WHEN regexp_full_match(COLUMNS('.*_at$|^promised_.*'), '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(COLUMNS('.*_at$|^promised_.*'), '%Y-%m-%dT%H:%M:%S') END AS "\0_ts",
       coalesce(upper(on_confirm_sync_response) = 'NACK', false) OR on_confirm_error_code IS NOT NULL AS rejected
FROM order_items
