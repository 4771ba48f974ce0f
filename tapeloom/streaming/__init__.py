"""Streaming jobs that update tables incrementally as data arrives.

Exchange data can be days late and late rows must not be dropped, so there are no watermarks.
Each stream keeps its state in its own tables, partitioned by day or month. Batches append partial
results, readers merge them, and partitions that accumulate many appends are compacted.
Each write is labelled with its batch ID, so retrying a batch after a restart is idempotent.

Every job has two entry points. ``start_...`` takes any streaming DataFrame and returns the running
query. ``stream_...`` runs it over the unprocessed rows of a stored table and returns the result.
"""
