-- uses: seller_np_sheet_load, buyer_np_sheet_load, pincode_sheet_load, cancellation_code_sheet_load
WITH used(kind, missing_value, in_orders) AS (
    SELECT 'seller', seller_np, true FROM order_level
    UNION ALL SELECT 'buyer', buyer_np, true FROM order_level
    UNION ALL SELECT 'pincode', unnest(list_distinct([seller_pincode, delivery_pincode])), true FROM order_level
    UNION ALL SELECT 'pincode', unnest(list_distinct([pick_up_pincode, delivery_pincode])), false FROM logistics_master
    UNION ALL SELECT 'cancellation_code', cancellation_code, true FROM order_level
    UNION ALL SELECT 'cancellation_code', cancellation_code, false FROM logistics_master),
accounted_for(kind, missing_value) AS (
    SELECT 'seller', seller_np_name FROM seller_np_sheet_load
    UNION SELECT 'buyer', buyer_np_name FROM buyer_np_sheet_load
    UNION SELECT 'pincode', pincode FROM pincode_sheet_load
    UNION SELECT 'pincode', 'Undefined'
    UNION SELECT 'cancellation_code', code FROM cancellation_code_sheet_load)
SELECT kind, missing_value, count(*) FILTER (in_orders) AS order_rows, count(*) FILTER (NOT in_orders) AS shipment_rows
FROM used ANTI JOIN accounted_for USING (kind, missing_value)
WHERE missing_value != ''
GROUP BY ALL
