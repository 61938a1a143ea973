"""Read a database table, or a caller's query, in parallel key ranges over JDBC.

Spark splits ``[lower, upper]`` of a numeric, date or timestamp column into
``num_partitions`` ranges and reads them concurrently; ``fetchsize`` sets
the rows per round trip. A query is wrapped as a derived table so it can be
split the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, table: str | None = None, query: str | None = None,
                 partition_column: str | None = None, lower=None, upper=None,
                 num_partitions: int | None = None, fetchsize: int = 10000,
                 properties: dict[str, str] | None = None) -> dict[str, str]:
    """The reader options for a table or query, split by ``partition_column``."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) AS q"
    opts = {"url": url, "dbtable": source, "fetchsize": str(fetchsize), **(properties or {})}
    if partition_column is not None:
        if lower is None or upper is None or not num_partitions:
            raise ValueError("a partition column needs lower, upper and num_partitions")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower),
                     "upperBound": str(upper), "numPartitions": str(num_partitions)})
    return opts


def column_bounds(spark: SparkSession, url: str, source: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple:
    """Smallest and largest value of ``column`` (one tiny query)."""
    row = (spark.read.format("jdbc")
           .options(url=url, query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {source}",
                    **(properties or {}))
           .load().first())
    return row["lo"], row["hi"]


def read_database(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
                  partition_column: str | None = None, num_partitions: int | None = None,
                  lower=None, upper=None, fetchsize: int = 10000,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` or the rows of ``query`` in parallel ranges.

    Bounds default to the column's smallest and largest values. Rows outside
    the bounds are still read (by the first and last ranges).
    """
    if partition_column is not None and (lower is None or upper is None):
        source = table if table is not None else f"({query}) AS q"
        lower, upper = column_bounds(spark, url, source, partition_column, properties)
        if lower is None:  # no value to split by
            partition_column = num_partitions = None
    opts = jdbc_options(url, table, query, partition_column, lower, upper, num_partitions, fetchsize,
                        properties)
    return spark.read.format("jdbc").options(**opts).load()


def write_database(df: DataFrame, url: str, table: str, mode: str = "append", batchsize: int = 10000,
                   properties: dict[str, str] | None = None) -> None:
    """Write rows with batched inserts; ``mode`` as for any DataFrame writer."""
    (df.write.format("jdbc")
     .options(url=url, dbtable=table, batchsize=str(batchsize), **(properties or {}))
     .mode(mode).save())
