"""Batch jobs that load silver, copy it to a warehouse, build marts and run the daily pipeline."""
