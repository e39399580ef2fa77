"""Incremental jobs that merge new batches and corrections into stored tables without a full rebuild."""
