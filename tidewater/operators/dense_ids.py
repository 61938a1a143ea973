"""Gap-free row numbers in a global order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpointed

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_dense_id(df: DataFrame, order_by: list[str], id_col: str = "id", start: int = 1,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in ``order_by`` order.

    ``order_by`` must be a unique key so the numbering is repeatable. Rows are
    range-partitioned (``num_partitions`` ranges, or as many as the shuffle
    settings give) and sorted within partitions; the partition index and
    the row index inside it then come from ``monotonically_increasing_id``.
    The tagged rows are checkpointed to the shared folder so both uses below
    see one fixed assignment, even after an executor loss. Only the per
    partition counts (one row per partition) pass through a small window to
    become offsets, which are broadcast back.
    """
    # Without an explicit count adaptive execution may merge neighbouring
    # ranges, which keeps the global order.
    ranged = (df.repartitionByRange(num_partitions, *order_by) if num_partitions
              else df.repartitionByRange(*order_by))
    tagged = (ranged.sortWithinPartitions(*order_by)
              .withColumn("__mid", F.monotonically_increasing_id()))
    tagged = checkpointed(tagged)
    tagged = (tagged.withColumn("__part", F.shiftright("__mid", _ROW_BITS))
              .withColumn("__row", F.col("__mid").bitwiseAND((1 << _ROW_BITS) - 1)))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    out = tagged.join(F.broadcast(offsets), "__part")
    return (out.withColumn(id_col, (F.col("__offset") + F.col("__row") + F.lit(start)).cast("bigint"))
            .drop("__mid", "__part", "__row", "__offset"))
