SELECT *, picked_date <= pickup_tat AS pickup_on_time, delivered_date <= promised_time_to_deliver AS delivered_on_time
FROM (SELECT bpp_id, order_id, transaction_id, order_created_at, max(retail_order_id) AS retail_order_id,
             max(retail_category) AS retail_category, max(shipment_type) AS shipment_type,
             max(cod_order) AS cod_order, max(motorable_distance) AS motorable_distance,
             max(f_agent_assigned_at_date) AS f_agent_assigned_at_date, max(picked_date) AS picked_date,
             max(delivered_date) AS delivered_date, max(pickup_tat) AS pickup_tat,
             max(promised_time_to_deliver) AS promised_time_to_deliver,
             ['Returned', 'Delivered', 'Cancelled', 'Open'][min(
                 CASE WHEN starts_with(fulfillment_status, 'RTO') THEN 1
                      WHEN latest_order_status = 'Completed' OR delivered_date IS NOT NULL THEN 2
                      WHEN latest_order_status = 'Cancelled' THEN 3 ELSE 4 END)] AS outcome
      FROM logistics_master
      WHERE bpp_id || order_id || transaction_id || order_created_at IS NOT NULL
      GROUP BY bpp_id, order_id, transaction_id, order_created_at
      HAVING count(*) FILTER (drop_row = 1) = 0)
