"""MLlib pipelines that predict lateness, delivery time, returns and item categories."""
