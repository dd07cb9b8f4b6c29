"""Batch jobs that write data: ingestion, backfills, repairs, rebuilds, privacy operations and model training."""
