"""Drop lines that an earlier document already holds.

Lines are compared by a 128-bit hash of their normalised key. The hashes are
range-partitioned and sorted by document and position, each key's stream names
its first document, and the outcome is a small keep bitmap per document; no
text moves until a caller applies the bitmaps.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import saved, texts_of
from tidewater.sources.tables import Tables

BLANKS = " \t\n\x0b\f\r"
MIN_KEY_CHARS = 10
HOT_KEYS = 100
HOT_PARTS = 64


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A-Z as a-z, other letters as they are."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def line_hashes(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """One row per comparable line: two hashes of its key, document, position."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    keys = lines.select("doc_id", "pos", line_key(F.col("line")).alias("key"))
    return keys.where(F.char_length("key") >= min_chars).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "pos")


def repeated_lines(lines: DataFrame, hot_keys: int = HOT_KEYS, hot_parts: int = HOT_PARTS) -> DataFrame:
    """Document and position of each line whose key a smaller doc_id also holds.

    The most frequent keys are dealt over ``hot_parts`` ranges each. There a
    range's first document is only a candidate, so the few candidates of a key
    are compared once more. The choice of hot keys affects speed alone.
    """
    hot = [r.item for r in lines.agg(F.expr(f"approx_top_k(h1, {hot_keys}, 10000)").alias("top"))
           .select(F.inline("top")).collect()]
    is_hot = F.col("h1").isin(hot) if hot else F.lit(False)
    part = F.when(is_hot, F.pmod(F.xxhash64("doc_id"), F.lit(hot_parts))).otherwise(0)
    ranged = lines.withColumn("part", part).repartitionByRange("h1", "h2", "part")
    stream = Window.partitionBy("h1", "h2", "part").orderBy("doc_id", "pos")
    first = ranged.withColumn("first", F.min("doc_id").over(stream))
    later = first.where(F.col("doc_id") > F.col("first"))
    candidates = first.where(is_hot & (F.col("doc_id") == F.col("first")))
    lowest = candidates.withColumn(
        "lowest", F.min("doc_id").over(Window.partitionBy("h1", "h2").orderBy("doc_id", "pos")))
    return later.select("doc_id", "pos").union(
        lowest.where(F.col("doc_id") > F.col("lowest")).select("doc_id", "pos"))


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Per document that loses lines, its keep bitmap in compressed form.

    ``keep`` maps the number of a 64-line block to its bits, for blocks that
    lose a line; lines of other blocks all stay. Keys shorter than ``min_chars`` code points are
    never compared. A doc_id names one document: repeated rows of it share
    their bitmap. Rows without a doc_id keep all lines; an empty table gives an
    empty result.
    """
    lines = saved(line_hashes(texts_of(docs).where(F.col("doc_id").isNotNull()), min_chars), "line-hashes")
    dropped = repeated_lines(lines).repartition("doc_id")
    blocks = dropped.groupBy("doc_id", F.expr("int(pos div 64)").alias("block")).agg(
        F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, pos % 64)"))).alias("bits"))
    return blocks.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("keep"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Per row ``n_lines``, ``n_dropped``, the kept ``text``, and ``rest``.

    A document that loses every line stays with an empty text. ``rest`` is a
    struct of the input's further columns, whatever their names.
    """
    further = [name for name in docs.columns if name not in ("doc_id", "text")]
    rest = F.struct(*(F.col(f"`{name}`") for name in further)).alias("rest")
    joined = texts_of(docs, rest).join(bitmaps, "doc_id", "left")
    lines = F.split("text", "\n", -1)

    def stays(line: Column, i: Column) -> Column:
        bits = F.coalesce(F.try_element_at("keep", F.floor(i / 64).cast("int")), F.lit(-1).cast("long"))
        return F.call_function("shiftright", bits, i % 64).bitwiseAND(1) == 1

    dropped = F.aggregate(F.map_values("keep"), F.lit(0), lambda n, bits: n + 64 - F.bit_count(bits))
    return joined.select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("keep").isNull(), F.col("text"))
        .otherwise(F.array_join(F.filter(lines, stays), "\n")).alias("text"), "rest")


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and a digest of the text that stays."""
    docs = Tables(spark, tables_dir).documents
    kept = apply_bitmaps(docs, keep_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


# The same result as one query: a line goes when a smaller doc_id holds its key.
LINE_DEDUP_SQL = """
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS pos, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), marked AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS gone FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
