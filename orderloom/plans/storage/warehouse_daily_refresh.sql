-- uses: order_daily_load, order_stage_load, logistics_daily_load, sheet_fetches
WITH orders AS (
    SELECT false AS is_after, order_date, if(order_status = 'Delivered', no_key, 0) AS delivered FROM order_level
    UNION ALL
    SELECT true, order_date, if(order_status = 'Delivered', no_key, 0) FROM order_daily_load),
     seen AS (
    SELECT 'order_level' AS object_name, is_after, delivered FROM orders
    UNION ALL
    SELECT unnest(['recent_orders_view', 'order_status_fact']), is_after, delivered
    FROM orders WHERE order_date >= DATE '2025-08-01'
    UNION ALL
    SELECT 'stage_order_level', true, if(order_status = 'Delivered', no_key, 0)
    FROM order_stage_load WHERE load_day = DATE '2025-10-01'
    UNION ALL
    SELECT unnest(['order_level', 'recent_orders_view', 'order_status_fact', 'stage_order_level']), NULL, NULL),
     lookups(sheet, object_name) AS (
    VALUES ('pincode', 'pincode_data'), ('buyer_access', 'rls_buyer_np'), ('seller_access', 'rls_seller_np'),
           ('cancellation_codes', 'cancellation_code'), ('seller_np', 'seller_np'), ('buyer_np', 'buyer_np'))
SELECT object_name, count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       coalesce(sum(delivered) FILTER (NOT is_after), 0)::BIGINT AS delivered_before,
       coalesce(sum(delivered) FILTER (is_after), 0)::BIGINT AS delivered_after
FROM seen GROUP BY object_name
UNION ALL
SELECT 'logistics_master', (SELECT count(*) FROM logistics_master), count(*), NULL, NULL FROM logistics_daily_load
UNION ALL
SELECT object_name, 0, coalesce(arg_max(data_rows, fetched_on) FILTER (outcome = 'loaded'), 0), NULL, NULL
FROM lookups LEFT JOIN sheet_fetches USING (sheet) GROUP BY object_name
