-- uses: logistics_stage_load
WITH staged AS (
    SELECT * FROM logistics_stage_load
    WHERE row_updated BETWEEN DATE '2025-10-01' AND DATE '2025-10-15'
    QUALIFY bpp_id || order_id || transaction_id || order_created_at IS NULL
         OR rank() OVER (PARTITION BY bpp_id, order_id, transaction_id, order_created_at ORDER BY row_updated DESC) = 1)
SELECT * FROM logistics_master ANTI JOIN staged USING (bpp_id, order_id, transaction_id, order_created_at)
UNION ALL
SELECT * FROM staged
