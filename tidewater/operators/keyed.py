"""Keyed selection and loads: first or last row per key, conflicts, keyed append."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: list[str], order_by: list[str], columns: list[str],
                 latest: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (or greatest) ``order_by``.

    ``min_by``/``max_by`` on a struct aggregate partially before the shuffle,
    so a key holding a large share of rows is reduced map-side instead of
    landing whole on one task.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    order = F.struct(*[F.col(c) for c in order_by])
    pick = F.max_by(payload, order) if latest else F.min_by(payload, order)
    return df.groupBy(*keys).agg(pick.alias("__row")).select(
        *keys, *[F.col(f"__row.{c}").alias(c) for c in columns if c not in keys])


def keys_in_conflict(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Keys that make a strict append fail.

    A key conflicts when two or more rows of the batch carry it, or when the
    target already holds it. Returns ``key, n_rows, in_target`` for the
    conflicting keys only.
    """
    per_key = batch.groupBy(key).agg(F.count("*").alias("n_rows"))
    in_target = target.select(key).distinct().withColumn("in_target", F.lit(True))
    return (per_key.join(in_target, key, "left")
            .withColumn("in_target", F.coalesce("in_target", F.lit(False)))
            .where((F.col("n_rows") > 1) | F.col("in_target")))


def new_keys_only(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose key the target lacks (a keyed append's new rows)."""
    return batch.join(target.select(key), key, "left_anti")


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates."""
    if not batches:
        raise ValueError("no batches")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out
