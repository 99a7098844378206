-- uses: weighted_orders, pincode_places
SELECT coalesce(p.statename, 'Unmapped') AS statename, coalesce(p.tier, 'Unmapped') AS tier, sum(n)::BIGINT AS orders,
       sum(n_delivered)::BIGINT AS delivered, sum(n_cancelled)::BIGINT AS cancelled,
       sum(n_on_time) / nullif(delivered, 0) AS on_time_rate,
       count(DISTINCT nullif(delivery_pincode, 'Undefined')) AS pincodes
FROM weighted_orders LEFT JOIN pincode_places p ON pincode = delivery_pincode
GROUP BY 1, 2
