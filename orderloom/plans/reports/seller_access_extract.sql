-- uses: access_grants, buyer_np_sheet_load
SELECT email, seller_np, network_order_id, provider_id,
       coalesce((SELECT min(nullif(bnp_mask, '')) FROM buyer_np_sheet_load WHERE buyer_np_name = o.buyer_np),
                'Unlisted') AS buyer_mask,
       order_date, order_status, category, no_key
FROM order_level o JOIN access_grants ON side = 'seller' AND participant = seller_np
WHERE order_date >= DATE '2025-08-01'
