"""Positions of pattern matches in a text, with column functions alone.

A span is a struct of ``start`` and ``end`` (code points, ``end`` exclusive), the
matched text ``found`` and the text just ``before`` it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_CHARS = 16
_BLOCK = 256
SPANS = "array<struct<start: int, end: int, found: string, before: string>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running_sums(sizes: Column) -> Column:
    """For each number of an array the sum up to and including it.

    Sums are taken within blocks first and then over the blocks, since an array
    that grows by one costs a copy each time.
    """
    def sums(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array(F.lit(0).cast("long")), lambda done, n: F.concat(
            done, F.array(F.element_at(done, -1) + n)))

    starts = F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(_BLOCK))
    blocks = F.transform(starts, lambda start: sums(F.slice(sizes, start, _BLOCK)))
    return _bound(blocks, lambda inside: F.flatten(F.zip_with(
        inside, F.slice(sums(F.transform(inside, lambda b: F.element_at(b, -1))), 1, F.size(inside)),
        lambda block, before: F.transform(F.slice(block, 2, _BLOCK), lambda n: n + before))))


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, in order.

    The pieces between matches and the matches themselves add up to the text,
    which gives every position. A pattern must not match the empty string.
    """
    def placed(pairs: Column) -> Column:
        ends = running_sums(F.transform(pairs, lambda p: (F.char_length(p["gap"]) + F.char_length(p["found"])).cast("long")))
        return F.zip_with(pairs, ends, lambda p, end: F.struct(
            (end - F.char_length(p["found"])).cast("int").alias("start"), end.cast("int").alias("end"),
            p["found"].alias("found"), F.right(p["gap"], F.lit(CONTEXT_CHARS)).alias("before")))

    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    # The piece after the last match has no match beside it.
    found = _bound(F.filter(pairs, lambda p: p["found"].isNotNull()), placed)
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(F.array().cast(SPANS))


def kinds(found: dict[str, Column]) -> Column:
    """Spans of several kinds in one array; ``rank`` is a kind's place in ``found``."""
    def of_kind(rank: int, kind: str, column: Column) -> Column:
        return F.transform(column, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind")))

    return F.concat(*(of_kind(rank, kind, column) for rank, (kind, column) in enumerate(found.items())))


def joined(found: Column, *order: str) -> Column:
    """``kind:start:end`` of each span, sorted by the fields ``order`` and joined by commas."""
    keyed = F.transform(found, lambda s: F.struct(
        *(s[name].alias(name) for name in order), s["end"].alias("last"),
        F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["text"]), ",")


def digest(text: Column) -> Column:
    """SHA-256 of a string in lower-case hex digits."""
    return F.sha2(text.cast("binary"), 256)


def exploded(scanned: DataFrame, candidates: str, base: str = "base") -> DataFrame:
    """One row per span of the array ``candidates``: ``row``, its fields, and ``overlaps``.

    That says whether it shares a character with any span of ``base``. Both are
    put in order of their start, so even a text with many spans of both kinds
    takes one pass: a span is met by an earlier one that ends after its start,
    or by a later one that starts before its end.
    """
    none = F.lit(None).cast(scanned.schema[candidates].dataType.elementType)
    of = lambda array, is_base: F.transform(array, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(is_base).alias("is_base"), (none if is_base else s).alias("span")))
    rows = scanned.where(F.size(candidates) > 0).select("row", F.explode(F.concat(of(base, True), of(candidates, False))).alias("s")).select("row", "s.*")
    before = Window.partitionBy("row").orderBy("start", F.desc("is_base")).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("is_base")).rowsBetween(Window.unboundedPreceding, 0)
    met = (F.coalesce(F.max(F.when(F.col("is_base"), F.col("end"))).over(before) > F.col("start"), F.lit(False))
           | F.coalesce(F.min(F.when(F.col("is_base"), F.col("start"))).over(after) < F.col("end"), F.lit(False)))
    return rows.withColumn("overlaps", met).where("NOT is_base").select("row", "span.*", "overlaps")
