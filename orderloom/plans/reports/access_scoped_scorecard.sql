-- uses: weighted_orders, access_grants
SELECT email, count(n) AS visible_rows, coalesce(sum(n), 0)::BIGINT AS orders,
       coalesce(sum(n_delivered), 0)::BIGINT AS delivered, coalesce(sum(n_cancelled), 0)::BIGINT AS cancelled
FROM (SELECT email, list(participant) FILTER (side = 'buyer') AS buyers,
             list(participant) FILTER (side = 'seller') AS sellers
      FROM access_grants GROUP BY email)
LEFT JOIN weighted_orders ON list_contains(buyers, buyer_np) OR list_contains(sellers, seller_np)
GROUP BY email
