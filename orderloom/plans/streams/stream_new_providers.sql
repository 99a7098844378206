-- uses: order_feed_landing
SELECT provider_key, row_updated_at AS first_seen_at, record_id AS first_record_id
FROM (SELECT *, lower(seller_np || '_' || provider_id) AS provider_key FROM order_feed_landing
      WHERE seller_np != '' AND provider_id != '')
ANTI JOIN dim_provider_key USING (provider_key)
QUALIFY row_number() OVER (PARTITION BY provider_key ORDER BY row_updated_at, record_id) = 1
