-- The shipments that the return model scores, without its estimate.
-- uses: shipment_fact
SELECT bpp_id, order_id, transaction_id, order_created_at, outcome = 'Returned' AS returned
FROM shipment_fact
WHERE outcome IN ('Delivered', 'Returned') AND order_created_at >= TIMESTAMP '2025-09-10'
