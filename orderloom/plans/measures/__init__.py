"""The metric layer and the standard rollups of its measures."""
