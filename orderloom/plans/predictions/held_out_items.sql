-- The records that the category model scores, without its estimate.
SELECT DISTINCT record_id, nullif(item_consolidated_category, '') AS known_category
FROM order_items
WHERE known_category IS NULL OR row_updated_at IS NULL OR row_updated_at >= '2025-10-11'
