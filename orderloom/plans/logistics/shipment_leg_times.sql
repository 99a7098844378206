-- uses: shipment_fact
SELECT shipment_type,
       CASE WHEN km IS NULL THEN 'unknown' WHEN km > 1000 THEN 'over 1000' WHEN km > 100 THEN '100-1000'
            WHEN km > 10 THEN '10-100' WHEN km > 3 THEN '3-10' ELSE '0-3' END AS distance_band,
       count(*) AS shipments, avg(assign) FILTER (assign >= 0) AS assign_mins,
       avg(pickup) FILTER (pickup >= 0) AS pickup_mins, avg(transit) FILTER (transit >= 0) AS transit_mins,
       count(*) FILTER (least(assign, pickup, transit) < 0) AS backward_shipments
FROM (SELECT shipment_type, try_cast(regexp_extract(motorable_distance, '^\d+(\.\d+)?$') AS DOUBLE) AS km,
             epoch(f_agent_assigned_at_date - order_created_at) / 60 AS assign,
             epoch(picked_date - f_agent_assigned_at_date) / 60 AS pickup,
             epoch(delivered_date - picked_date) / 60 AS transit
      FROM shipment_fact WHERE outcome = 'Delivered')
GROUP BY ALL
