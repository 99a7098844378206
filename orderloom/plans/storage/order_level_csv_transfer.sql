SELECT CASE WHEN COLUMNS(*)::VARCHAR != '' THEN COLUMNS(*) END FROM order_level
