SELECT day::DATE AS load_day FROM generate_series(DATE '2025-10-01', DATE '2025-10-15', INTERVAL 1 DAY) days(day)
