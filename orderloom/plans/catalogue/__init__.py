"""The measure catalogue and its lineage."""
