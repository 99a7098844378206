-- uses: order_status_fact
SELECT seller_np, buyer_np, coalesce(sum(COLUMNS('^tat_(\d|under|over|plus|same)')), 0)::BIGINT
FROM order_status_fact
GROUP BY seller_np, buyer_np
