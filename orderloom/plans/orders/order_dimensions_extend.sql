-- uses: order_stage_load
WITH stored(dimension, member) AS (
    SELECT 'seller_np', * FROM dim_seller_np UNION ALL SELECT 'buyer_np', * FROM dim_buyer_np
    UNION ALL SELECT 'category', * FROM dim_category UNION ALL SELECT 'provider_key', * FROM dim_provider_key),
staged AS (
    UNPIVOT (SELECT seller_np, buyer_np, category, lower(seller_np || '_' || provider_id) AS provider_key
             FROM order_stage_load)
    ON seller_np, buyer_np, category, provider_key INTO NAME dimension VALUE member)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT *, true FROM (SELECT * FROM staged EXCEPT SELECT * FROM stored)
