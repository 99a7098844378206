-- `d` marks deliveries, `f` food deliveries, and `k` is the row's weight as an order.
-- uses: recent_orders_view
SELECT * EXCLUDE (no_key, k, d, f, late_secs, taken_secs),
       k AS confirmed, if(d, k, 0) AS delivered, if(order_status = 'Cancelled', k, 0) AS cancelled,
       if(order_status = 'In Process', k, 0) AS in_process,
       if(order_status = 'Part Delivered', k, 0) AS part_delivered,
       (cancellation_code IS NOT NULL)::INT AS cancellation_code_cal, if(shipped_at IS NULL, 0, k) AS shipped_mark,
       ifnull(tat_dif, 0) AS tat_breach, if(d AND tat_breach = 0, k, 0) AS delivered_with_tat,
       if(d AND tat_breach > 0, k, 0) AS delivered_beyond_tat, if(d AND late_secs <= 0, k, 0) AS dbo,
       ifnull(on_time_del, 0) AS on_time_deliveries,
       late_secs / 60 AS breach_mins, late_secs / 3600 AS breach_hrs, late_secs / 86400 AS breach_days,
       if(d AND day_diff = 0, k, 0) AS same_day, if(d AND day_diff = 1, 1, 0) AS next_day,
       if(d AND day_diff = 2, 1, 0) AS day_plus_2, if(d AND day_diff > 2, 1, 0) AS more_than_2_days,
       if(d, tat_time, NULL) AS avg_tat_mins, if(d AND min_diff > 0, min_diff, NULL) AS avg_delivery_mins,
       if(d AND NOT f, trunc(taken_secs / 86400)::BIGINT::DOUBLE, NULL) AS non_fnb_days_diff,
       if(f, taken_secs / 60, NULL) AS fnb_mins_diff,
       if(f AND min_diff < 16, k, 0) AS within_15_mins, if(f AND min_diff BETWEEN 16 AND 30, k, 0) AS mins_15_30,
       if(f AND min_diff BETWEEN 31 AND 45, k, 0) AS mins_30_45,
       if(f AND min_diff BETWEEN 46 AND 60, k, 0) AS mins_45_60,
       if(f AND min_diff BETWEEN 61 AND 120, 1, 0) AS mins_60_120, if(f AND min_diff >= 121, 1, 0) AS above_120_mins,
       if(d AND tat_dif BETWEEN 1 AND 300, k, 0) AS tat_under_5_mins,
       if(d AND tat_dif BETWEEN 301 AND 900, k, 0) AS tat_5_15_mins,
       if(d AND tat_dif BETWEEN 901 AND 1800, k, 0) AS tat_15_30_mins,
       if(d AND tat_dif BETWEEN 1801 AND 3600, k, 0) AS tat_30_60_mins,
       if(d AND tat_dif >= 3601, k, 0) AS tat_over_60_mins,
       if(d AND tat_diff_days = 1, k, 0) AS tat_plus_1, if(d AND tat_diff_days = 2, k, 0) AS tat_plus_2,
       if(d AND tat_diff_days = 3, k, 0) AS tat_plus_3, if(d AND tat_diff_days = 4, k, 0) AS tat_plus_4,
       if(d AND tat_diff_days >= 5, k, 0) AS tat_over_4,
       if(d AND tat_diff_days <= 0 AND late_secs > 0, k, 0) AS tat_same_day
FROM (SELECT *, no_key AS k, order_status = 'Delivered' AS d, d AND category = 'F&B' AS f,
             epoch(MAP {'Delivered': updated_at, 'Cancelled': updated_at,
                        'In Process': TIMESTAMP '2025-10-01'}[order_status] - promised_at) AS late_secs,
             epoch(updated_at - created_at) AS taken_secs
      FROM recent_orders_view)
