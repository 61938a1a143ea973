"""Running totals over a whole table, however large or skewed it is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tidewater.llm.tables import saved


def running_total(df: DataFrame, order_by: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of the integer column ``value`` over all earlier rows.

    Rows come in the order of ``order_by``, which should tell them apart: ranges
    of it are sorted and summed side by side, and only one total per range is
    added up in one place. The result is stored, so later steps agree on it.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            own = batch.column(value).to_numpy()
            ends = total + np.cumsum(own, dtype=np.int64)
            yield (batch.append_column("_inside", pa.array(ends - own, pa.int64()))
                   .append_column("_range", pa.array(np.full(len(own), part, np.int32))))
            total = int(ends[-1]) if len(ends) else total

    more = [StructField("_inside", LongType()), StructField("_range", IntegerType())]
    ranges = saved(df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).mapInArrow(
        sums, StructType([*df.schema.fields, *more])), f"running-{name.replace('_', '-')}")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("_range").agg(F.sum(value).alias("_total")).select(
        "_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return ranges.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_offset") + F.col("_inside")).alias(name))
