"""Join helpers that keep hot and NULL keys off a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_nullsafe(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       right_cols: list[str], salt_buckets: int = 4096) -> DataFrame:
    """Left join on one BIGINT key where rows with a NULL key are spread out.

    NULL keys never match, but a shuffle join would hash all of them to one
    partition. Here the join key is the pair (key is NULL, key or salt): a
    NULL row gets a deterministic salt from its own values, so such rows are
    scattered over ``salt_buckets`` partitions and still match nothing, in a
    single pass over ``left``.
    """
    selected = right.select(F.lit(False).alias("__rn"), F.col(right_key).cast("bigint").alias("__rk"),
                            *right_cols)
    key = F.col(left_key)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salt_buckets))
    keyed = left.select("*", key.isNull().alias("__ln"), F.coalesce(key.cast("bigint"), salt).alias("__lk"))
    cond = (keyed["__ln"] == selected["__rn"]) & (keyed["__lk"] == selected["__rk"])
    return keyed.join(selected, cond, "left").drop("__ln", "__lk", "__rn", "__rk")
