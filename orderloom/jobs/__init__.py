"""Batch jobs that write to the warehouse: loads, backfills, refreshes and maintenance."""
