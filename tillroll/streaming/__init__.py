"""Structured Streaming twins of the live views.

Each stream reads its tables with ``readStream`` and processes micro-batches
with ``foreachBatch``, reusing the batch operators on each batch.  State that
must outlive a batch (open sessions, cart lines, per-order status, partial
window counts, the dashboard top list) is kept in versioned Parquet tables
named by batch id, so a restart that replays a batch rewrites the same version
and nothing is counted twice.
"""
