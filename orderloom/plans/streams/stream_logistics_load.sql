-- Holds for a feed that lies within the backfill's days.
-- uses: logistics_backfill
SELECT * FROM logistics_backfill
