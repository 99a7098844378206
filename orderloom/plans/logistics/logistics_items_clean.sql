-- uses: logistics_feed_typed
SELECT record_id, bap_id, bpp_id, order_id, transaction_id, fulfillment_status, cod_order,
       order_created_at_ts::DATE AS order_date, order_created_at_ts AS order_created_at,
       CASE WHEN latest_order_status IS DISTINCT FROM 'Cancelled' THEN NULL
            WHEN length(cancellation_code) >= 3 AND regexp_matches(right(cancellation_code, 3), '\d')
            THEN regexp_extract(right(cancellation_code, 3), '\d+')
            ELSE '052' END AS cancellation_code,
       latest_order_status, network_retail_order_id AS retail_order_id,
       if(NOT regexp_matches(pick_up_pincode, '^$|^null$|\*|XXX'), pick_up_pincode, 'Undefined') AS pick_up_pincode,
       if(NOT regexp_matches(delivery_pincode, '^$|^null$|\*|[Xx]{3}'), delivery_pincode, 'Undefined')
           AS delivery_pincode,
       network_retail_order_category AS retail_category, shipment_type, motorable_distance, provider_name,
       pickup_tat_ts AS pickup_tat, rts_tat_ts AS rts_tat, f_ready_to_ship_at_date_ts AS f_ready_to_ship_at_date,
       f_at_pickup_from_date_ts AS f_at_pickup_from_date, f_agent_assigned_at_date_ts AS f_agent_assigned_at_date,
       coalesce(f_at_delivery_from_date_ts, o_completed_on_date_ts, f_order_delivered_at_date_ts) AS delivered_date,
       coalesce(f_cancelled_at_date_ts, o_cancelled_at_date_ts) AS cancelled_date,
       coalesce(f_order_picked_up_date_from_fulfillment_ts, f_order_picked_up_date_ts,
                f_out_for_delivery_since_date_ts) AS picked_date,
       rejected::INT AS drop_row, row_updated, promised_time_to_deliver_ts AS promised_time_to_deliver,
       fulfillment_type
FROM logistics_feed_typed
