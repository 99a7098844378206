"""Models trained and evaluated on a time-based train/holdout split."""
