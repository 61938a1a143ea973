"""tidewater: Spark jobs for clinical reporting and API ingestion.

The package turns landed JSON API responses into validated tables, loads them
by full refresh, keyed append, upsert or streaming catch-up, computes
join-and-aggregate reports and threshold gates, and exports results as CSV,
JSON Lines, database tables or search-index documents.

Layout:
    sources    readers: Parquet tables, delimited files, JSON Lines, JDBC, HTTP
    sinks      writers: CSV reports, versioned snapshot tables, search documents
    functions  column functions: JSON envelopes, literals, flattening
    operators  table operators: dense ids, keyed loads, column rules, joins
    plans      the batch jobs, one function per job
    streaming  the Structured Streaming jobs

``python -m tidewater`` lists the jobs; ``python -m tidewater <job> <folder>``
runs one over the Parquet tables of a folder and prints its first rows.
"""

__version__ = "0.1.0"
