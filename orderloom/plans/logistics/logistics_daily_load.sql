-- uses: logistics_stage_load
WITH staged AS (SELECT * FROM logistics_stage_load WHERE row_updated = DATE '2025-10-01')
SELECT * FROM logistics_master ANTI JOIN staged USING (bpp_id, order_id, transaction_id, order_created_at)
UNION ALL
SELECT * FROM staged
