"""Individual steps and end-to-end loads of the order pipeline."""
