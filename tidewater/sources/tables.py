"""Named Parquet tables in one folder, read lazily with their stored schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import path_join


class Tables:
    """Access ``<folder>/<name>.parquet`` as DataFrames.

    Reading is lazy, so Catalyst prunes columns and pushes filters into each
    scan of the job that uses it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return path_join(self.folder, f"{name}.parquet")

    def stream_path(self, name: str) -> str:
        """A pattern for file streams, which refuse a plain path to one file;
        it matches a table stored as one file or as a folder of part files."""
        return self.path(name)[:-1] + "[t]"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def sql(self, query: str, tables: list[str]) -> DataFrame:
        """Rows of a caller's SQL query over the named tables.

        Each table is registered as a temporary view under its own name, so
        the query is planned by Catalyst like any DataFrame job (filters and
        column pruning reach the scans).
        """
        for name in tables:
            self.read(name).createOrReplaceTempView(name)
        return self.spark.sql(query)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
