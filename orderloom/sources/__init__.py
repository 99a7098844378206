"""Data sources and sinks: the data lake, warehouse tables, file exports and databases."""
