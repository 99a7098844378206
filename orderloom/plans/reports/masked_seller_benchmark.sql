-- uses: weighted_orders, seller_np_sheet_load
WITH masked AS (SELECT *, coalesce((SELECT min(nullif(snp_mask, '')) FROM seller_np_sheet_load
                                    WHERE seller_np_name = o.seller_np), 'Unlisted') AS seller_mask
                FROM weighted_orders o WHERE order_status = 'Delivered' AND category IS NOT NULL),
     masks AS (SELECT category, seller_mask, sum(n)::BIGINT AS delivered, sum(n_on_time) AS on_time
               FROM masked GROUP BY ALL HAVING delivered > 0)
SELECT category, seller_mask, delivered, on_time / delivered AS on_time_rate,
       (SELECT sum(on_time) / sum(delivered) FROM masks c WHERE c.category = m.category) AS category_rate,
       (SELECT 1 + count(*) FROM masks c
        WHERE c.category = m.category AND c.on_time * m.delivered > m.on_time * c.delivered)::INT AS rate_rank
FROM masks m
