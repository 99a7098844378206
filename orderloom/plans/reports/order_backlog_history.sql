WITH lives AS (
    SELECT seller_np, coalesce(no_key, 0) AS weight, created_at::DATE AS opened_on, promised_at::DATE AS promised_on,
           if(order_status = 'In Process', NULL, greatest(created_at, updated_at)::DATE) AS closed_on
    FROM order_level
    WHERE created_at IS NOT NULL AND order_status IN ('Delivered', 'Cancelled', 'In Process')),
     days AS (SELECT DATE '2025-08-01' + range::INT AS report_day FROM range(61))
SELECT report_day, seller_np,
       sum(if(opened_on = report_day, weight, 0))::BIGINT AS opened,
       sum(if(closed_on = report_day, weight, 0))::BIGINT AS closed,
       sum(if(is_open, weight, 0))::BIGINT AS backlog,
       sum(if(is_open AND promised_on <= report_day, weight, 0))::BIGINT AS overdue
FROM (SELECT *, opened_on <= report_day AND (closed_on IS NULL OR closed_on > report_day) AS is_open FROM lives, days)
GROUP BY report_day, seller_np
