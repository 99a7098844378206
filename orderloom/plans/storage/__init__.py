"""Creating, writing, exporting and querying stored tables."""
