"""Labelled rows to learn from: folds by document id, and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def about(rows: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` rows (all, if fewer), chosen by a hash of ``doc_id``."""
    share = _STEPS * limit // max(rows.count(), 1)
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) < share)


def sampled_rows(rows: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` rows (all, if fewer), each drawn on its own.

    The hash takes in the row's number, so rows that share an id or a text, or
    have none, are sampled like any others.
    """
    share = _STEPS * limit // max(rows.count(), 1)
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    return numbered.where(F.pmod(F.xxhash64("_row"), F.lit(_STEPS)) < share).drop("_row")


def labelled_sample(texts: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``limit`` labelled documents.

    Rows without a label are left out; a document labelled twice has the
    higher label. The sample's ids are few enough to be broadcast.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label"))
    return texts.join(F.broadcast(about(known, limit)), "doc_id")
