-- The true count of every lane, busy or not.
SELECT seller_pincode, delivery_pincode, count(*) AS lane_rows
FROM order_level
WHERE regexp_full_match(seller_pincode, '\d{6}') AND regexp_full_match(delivery_pincode, '\d{6}')
GROUP BY ALL
