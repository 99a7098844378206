-- uses: pincode_places
SELECT from_zone, to_zone, category, len(minutes) AS deliveries, minutes[(len(minutes) + 1) // 2] AS median_mins,
       minutes[(9 * len(minutes) + 9) // 10] AS p90_mins
FROM (SELECT coalesce(a.zone, 'Unmapped') AS from_zone, coalesce(b.zone, 'Unmapped') AS to_zone, category,
             list(min_diff ORDER BY min_diff) AS minutes
      FROM order_level
      LEFT JOIN pincode_places a ON a.pincode = seller_pincode
      LEFT JOIN pincode_places b ON b.pincode = delivery_pincode
      WHERE order_status = 'Delivered' AND no_key = 1 AND min_diff > 0
      GROUP BY ALL)
