-- uses: order_feed_typed, logistics_feed_typed
WITH answers(feed, participant, record_id, refused, code) AS (
    SELECT 'order', seller_np, record_id, rejected, on_confirm_error_code FROM order_feed_typed
    UNION
    SELECT 'logistics', bpp_id, record_id, rejected, on_confirm_error_code FROM logistics_feed_typed)
SELECT feed, participant, count(*) AS records, count(*) FILTER (refused) AS rejected,
       rejected / records AS rejection_rate,
       first(code ORDER BY uses DESC, code) FILTER (code != '') AS top_error_code
FROM (SELECT *, count(*) OVER (PARTITION BY feed, participant, code) AS uses FROM answers)
GROUP BY feed, participant
