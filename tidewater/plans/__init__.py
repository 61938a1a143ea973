"""Batch jobs. Each job has a DataFrame function (tables in, table out) and a
``run_*`` function taking ``(spark, tables_dir)`` that reads the Parquet tables
of that folder, performs the job's writes and returns its result."""
