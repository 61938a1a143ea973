"""Mix sources to target weights by a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end, and that stream is
cut into blocks of equal length. The slots of the schedule are van der Corput
points: mapped through the sources' cumulative shares they name a source each,
and any stretch of the schedule holds the sources in nearly their target
shares. The n-th slot of a source takes the n-th block of its stream, which
starts again when it ends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.running import running_total
from tidewater.llm.tables import saved
from tidewater.sources.tables import Tables

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 8192
_CHUNK = 1 << 16


@dataclass
class Mix:
    """``documents`` with their source's figures, ``sources``, and the ``pieces`` in schedule order.

    A piece is ``n_words`` words of document ``row`` from ``first_word`` on,
    which stand in slot ``slot``.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def with_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds each source's ``number``, in code point order, and its ``target`` of words.

    The targets share the total of ``source_size`` by the ``weights``, which
    repeat; none is above ``repeats`` times its source's size, and what a source
    can't take goes to the others by weight. The limits that bind are found in
    rounds, each one aggregate over one row per source.
    """
    numbered = running_total(sources.withColumn("one", F.lit(1)), ["missing", "source"], "one", "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    limited = saved(numbered.drop("one").withColumn("weight", weight).withColumn(
        "most", F.col("source_size") * repeats), "mix-sources")
    total = limited.agg(F.sum("source_size")).first()[0] or 0
    full, open_weight = 0, limited.agg(F.sum("weight")).first()[0] or 0
    while True:
        level = (total - full) / open_weight if open_weight else 0.0
        bound = F.col("most") <= F.lit(level) * F.col("weight")
        now = limited.agg(F.coalesce(F.sum(F.when(bound, F.col("most"))), F.lit(0)),
                          F.coalesce(F.sum(F.when(~bound, F.col("weight"))), F.lit(0))).first()
        if tuple(now) == (full, open_weight):
            return limited.withColumn("target", F.least(
                F.col("most").cast("double"), F.lit(level) * F.col("weight"))).drop("weight", "most")
        full, open_weight = now


def reversed_bits(point: Column, bits: int) -> Column:
    """The van der Corput sequence in whole numbers: the lowest ``bits`` digits in reverse."""
    return F.conv(F.reverse(F.lpad(F.bin(point), bits, "0")), 2, 10).cast("long")


def schedule(sources: DataFrame) -> DataFrame:
    """``number``, ``block`` and ``slot`` of every block that the mix takes.

    A source with ``n`` blocks owns ``n`` neighbouring points of a power of two.
    Over that whole period the sequence visits each point once, so every source
    gets exactly its number of slots. Slots that no source owns are skipped.
    """
    placed = running_total(sources.select("number", "blocks"), ["number"], "blocks", "first")
    bits = max(1, int(placed.agg(F.sum("blocks")).first()[0] or 0).bit_length())
    # In two steps, so no row ever holds all points of a large source.
    chunks = placed.where("blocks > 0").select("number", "first", "blocks", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("blocks") - 1, F.lit(_CHUNK).cast("long"))).alias("chunk")).repartition("number", "chunk")
    points = chunks.select("number", "first", F.explode(F.sequence(
        F.col("first") + F.col("chunk"),
        F.col("first") + F.least(F.col("chunk") + _CHUNK, F.col("blocks")) - 1)).alias("point"))
    slots = points.select("number", "first", reversed_bits(F.col("point"), bits).alias("slot"), F.lit(1).alias("one"))
    return running_total(slots, ["number", "slot"], "one", "place").select(
        "number", (F.col("place") - F.col("first")).alias("block"), "slot")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS) -> Mix:
    """Which words of which document stand where in a mix of all sources.

    The mix has as many words as all documents together; no document is taken
    more than ``repeats`` times. A NULL source is a source of its own; NULL and
    empty texts have no words and no pieces; repeated rows are documents of
    their own; an empty table gives an empty mix. The order depends on ids and
    texts alone, so a rerun gives the same mix.
    """
    text = F.coalesce("text", F.lit(""))
    sized = saved(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").isNull().alias("missing"), F.col("source").cast("string").alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64("doc_id", text).alias("shuffled")), "mix-documents")
    placed = running_total(sized, ["missing", "source", "shuffled", "row"], "size", "start")
    sources = with_targets(placed.groupBy("missing", "source").agg(
        F.sum("size").alias("source_size"), F.min("start").alias("begin")), weights, repeats)
    sources = saved(sources.withColumn("words", F.round("target").cast("long")).withColumn(
        "blocks", F.ceil(F.col("words") / block_words)), "mix-targets")

    own = sources.withColumnRenamed("source", "name").drop("missing")
    documents = placed.join(own, F.col("source").eqNullSafe(F.col("name"))).drop("name", "missing", "shuffled")
    # Where each pass over the stream meets the document, up to the end of the target.
    first = F.col("start") - F.col("begin")
    passes = documents.where("size > 0").select(
        "row", "doc_id", "number", "size", "words",
        F.explode(F.array(*(first + F.col("source_size") * i for i in range(repeats)))).alias("a"))
    ended = passes.where("a < words").withColumn("b", F.least(F.col("a") + F.col("size"), F.col("words")))
    blocks = ended.withColumn("block", F.explode(F.expr(f"sequence(a div {block_words}, (b - 1) div {block_words})")))
    low = F.greatest(F.col("a"), F.col("block") * block_words)
    high = F.least(F.col("b"), (F.col("block") + 1) * block_words)
    pieces = blocks.select("row", "doc_id", "number", "block", (low - F.col("a")).alias("first_word"),
                           (high - low).alias("n_words"))
    return Mix(documents, sources, pieces.join(schedule(sources), ["number", "block"]).select(
        "slot", "row", "doc_id", "first_word", "n_words"))


def run_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and its source's size and target."""
    mix = mix_sources(Tables(spark, tables_dir).documents)
    taken = mix.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return mix.documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
