"""Neighbouring rows and gaps in long sequences, without one task per sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = 10_000


def with_neighbour(df: DataFrame, key: str, order: str, bucket: Column, value: Column, name: str,
                   following: bool = False) -> DataFrame:
    """Adds ``name``: the ``value`` of the row before (or ``following``) in the same sequence.

    It is a struct with the field ``value``, NULL at the sequence's end, so a
    NULL value can be told from none. ``order`` is unique within a ``key``,
    which may be a struct with NULL fields. ``bucket`` never falls along
    ``order``: rows are compared within buckets, and only one row per bucket
    goes on to find neighbours in other ones, so a sequence that holds much of
    the table is spread over tasks.
    """
    shift, edge = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    rows = df.withColumn("_bucket", bucket).withColumn("_value", F.struct(value.alias("value")))
    near = rows.withColumn("_near", shift("_value").over(Window.partitionBy(key, "_bucket").orderBy(order)))
    edges = rows.groupBy(key, "_bucket").agg(edge("_value", order).alias("_edge"))
    far = edges.select(key, "_bucket", shift("_edge").over(Window.partitionBy(key).orderBy("_bucket")).alias("_far"))
    return near.join(far, [key, "_bucket"]).select(*df.columns, F.coalesce("_near", "_far").alias(name))


def explode_range(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """One row per whole number from ``first`` to ``last``; none where ``last`` is smaller.

    Long ranges are cut into chunks first, so no row holds all of its numbers.
    """
    ranges = df.withColumn("_first", first.cast("long")).withColumn("_last", last.cast("long")).where("_first <= _last")
    chunks = ranges.withColumn("_from", F.explode(F.sequence("_first", "_last", F.lit(_CHUNK).cast("long"))))
    return chunks.withColumn(name, F.explode(F.sequence("_from", F.least(F.col("_from") + _CHUNK - 1, "_last")))).drop(
        "_first", "_last", "_from")
