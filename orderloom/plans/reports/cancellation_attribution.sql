-- uses: weighted_orders, cancellation_code_sheet_load
SELECT seller_np, cancellation_code, coalesce(min(nullif(reason_for_cancellation, '')), 'Unmapped') AS reason,
       coalesce(min(nullif(attributed_to, '')), 'Unmapped') AS attributed_to, cancelled,
       cancelled / nullif(sum(cancelled) OVER (PARTITION BY seller_np), 0) AS seller_share
FROM (SELECT seller_np, cancellation_code, sum(n)::BIGINT AS cancelled FROM weighted_orders
      WHERE order_status = 'Cancelled' GROUP BY ALL)
LEFT JOIN cancellation_code_sheet_load ON code = cancellation_code
GROUP BY seller_np, cancellation_code, cancelled
