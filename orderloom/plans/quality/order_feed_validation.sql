-- uses: order_feed_typed
SELECT record_id, problem, seller_np, count(*) AS copies
FROM (UNPIVOT (
    SELECT record_id, seller_np, rejected, row_updated_at_ts IS NULL AS no_update_time,
           list_count([*COLUMNS('^[of]_.*_at$|_on_confirm$|_on_select$')]) > readable AS bad_time,
           nullif(network_order_id, '') || nullif(network_transaction_id, '') IS NULL AS missing_order_key,
           nullif(seller_np, '') || nullif(provider_id, '') IS NULL AS missing_seller_key,
           o_completed_at_ts < o_created_at_ts OR f_delivered_at_ts < o_created_at_ts
               OR o_cancelled_at_ts < o_created_at_ts AS ends_before_start
    FROM (SELECT *, list_count([*COLUMNS('^[ofp].*_ts$')]) AS readable FROM order_feed_typed))
    ON COLUMNS(* EXCLUDE (record_id, seller_np)) INTO NAME problem VALUE found)
WHERE found
GROUP BY ALL
