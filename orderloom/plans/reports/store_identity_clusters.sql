-- uses: weighted_orders
WITH RECURSIVE listings AS (
    SELECT DISTINCT provider_key, seller_name, seller_pincode FROM weighted_orders WHERE provider_key IS NOT NULL),
links AS (
    SELECT DISTINCT a.provider_key AS a, b.provider_key AS b
    FROM listings a JOIN listings b USING (seller_name, seller_pincode)
    WHERE seller_name != '' AND regexp_full_match(seller_pincode, '\d{6}')),
reach(provider_key, other) AS (
    SELECT provider_key, provider_key FROM listings
    UNION
    SELECT provider_key, b FROM reach JOIN links ON a = other)
SELECT provider_key, min(other) AS cluster_key, count(*) AS cluster_size FROM reach GROUP BY provider_key
