"""Reports and estimates over the order table."""
