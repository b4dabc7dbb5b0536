"""Structured Streaming jobs: micro-batches merged into stored tables.

Each job reads a folder of arriving Parquet files as a stream and merges
every micro-batch into its tables with ``foreachBatch``. The merges are
idempotent for a replayed batch (rows are keyed and anti-joined against what
is stored, and partitions are replaced whole), so a restart from the
checkpoint neither loses nor double-counts rows.
"""
