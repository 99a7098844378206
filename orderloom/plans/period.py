"""The default reporting period for the predefined queries."""

from datetime import date, datetime

from orderloom.days import DayRange

# Snapshot time of the stored tables, and the lookback window for dashboards.
TABLES_AS_OF = datetime(2025, 10, 1)
RECENT_DAYS = DayRange(date(2025, 8, 1), date(2025, 9, 30))

# Feed days that have not been loaded yet. A load runs the day after its date range ends.
FEED_DAYS = DayRange(date(2025, 10, 1), date(2025, 10, 15))
FEED_AS_OF = datetime(2025, 10, 15)

# Holdout cutoffs: models are trained on data before these dates and evaluated on the rest.
HOLD_OUT_ORDERS_FROM = date(2025, 9, 10)
HOLD_OUT_ITEMS_FROM = date(2025, 10, 11)
