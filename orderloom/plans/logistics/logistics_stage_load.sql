-- uses: logistics_items_clean
WITH states AS (
    SELECT bap_id, bpp_id, order_id, transaction_id, fulfillment_status, cod_order, order_date, order_created_at,
           cancellation_code, latest_order_status, retail_order_id, pick_up_pincode, delivery_pincode,
           retail_category,
           max(COLUMNS('shipment_type|distance|provider_name|_tat$|^f_|ed_date$|drop_row')), row_updated,
           max(COLUMNS('promised_time_to_deliver|fulfillment_type'))
    FROM logistics_items_clean
    WHERE row_updated IS NOT NULL
    GROUP BY ALL)
SELECT CASE WHEN COLUMNS(*)::VARCHAR != '' THEN COLUMNS(*) END FROM states
