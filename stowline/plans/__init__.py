"""Batch jobs that change the warehouse: loads, backfills, repairs and model builds."""
