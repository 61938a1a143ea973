"""Structured Streaming jobs over landed files.

Each job reads a folder of Parquet files as a file stream, so the checkpoint
records which files were processed and a restart reads only new ones.

Two patterns are used. Per-disease totals are a stateful streaming
aggregation (update mode; the state store in the checkpoint holds one count
per disease) whose absolute totals are upserted into a versioned table
(:class:`tidewater.sinks.versioned.VersionedTable`), whose commits name the batch, so
a replayed one is skipped. The run gates, city snapshot and user catch-up
write each batch's own result (:class:`tidewater.sinks.batches.BatchTable`),
which readers combine: any pass, latest observation, first arrival.
"""
