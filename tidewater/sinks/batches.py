"""A Parquet table to which every micro-batch of a stream adds its own result.

A batch writes only what it found, into a folder named after its stream and its
number, so its cost doesn't grow with the table, and a batch replayed after a
failure replaces its own folder. A stream with a new checkpoint has a new name
and adds to the table. Readers combine the results of all batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.session import is_missing_table, path_join


class BatchTable:
    """``combine`` reduces the rows of several batches to one per key; it must
    give the same result whatever the batches were and however often applied."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 combine: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.combine = combine
        self.rows_read = 0  # input rows of the last streaming run applied to this table

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write one batch's result to ``folder``, replacing an earlier attempt."""
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path_join(self.root, folder))

    def read(self) -> DataFrame:
        """The combined rows of all batches; an empty table before the first."""
        try:
            rows = self.spark.read.schema(self.schema).parquet(self.root)
        except AnalysisException as err:
            if is_missing_table(err):
                return self.spark.createDataFrame([], self.schema)
            raise
        return self.combine(rows.select(*self.schema.fieldNames())).select(*self.schema.fieldNames())

    def compact(self, root: str) -> BatchTable:
        """Write the combined rows as one batch of a new table at ``root``.

        To be called between two runs of a stream; the next run continues with
        its checkpoint on the new table. The old folders stay for readers.
        """
        new = BatchTable(self.spark, root, self.schema, self.combine)
        new.write(self.read(), "stream=compacted/batch=0")
        return new
