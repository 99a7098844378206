-- uses: shipment_fact
SELECT bpp_id, date_trunc('week', order_created_at)::DATE AS week_start, count(*) AS shipments,
       count(*) FILTER (outcome = 'Delivered') AS delivered, count(*) FILTER (outcome = 'Returned') AS returned,
       count(*) FILTER (outcome = 'Cancelled') AS cancelled, count(*) FILTER (outcome = 'Open') AS still_open,
       avg(pickup_on_time::INT) AS pickup_on_time_rate, avg(delivered_on_time::INT) AS delivery_on_time_rate,
       avg((outcome = 'Returned')::INT) FILTER (lower(cod_order) = 'yes') AS cod_return_rate
FROM shipment_fact
GROUP BY ALL
