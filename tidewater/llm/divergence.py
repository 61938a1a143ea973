"""Audit how sources differ in their words, over a quadtree of the count matrix.

Per language, a matrix has a row for every source and a column for every term
that is common enough. Most of it is zero. A quadtree marks the quadrants that
hold any count; pairs of sources walk it together. Where both are empty, every
column adds the same known difference, so the quadrant is priced by its width;
only quadrants with counts are compared cell by cell. Terms are numbered from
the commonest down, which keeps counts together and zeros too.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.running import running_total
from tidewater.llm.tables import saved
from tidewater.llm.words import text_buffers
from tidewater.sources.tables import Tables

MIN_DOCS = 30
SMOOTHING = 5
UNIT = 1_000_000_000
TOP_TERMS = 50
TILE = 8
BLOCK_SOURCES = 256
BLOCK_TERMS = 4096
_HELD_TERMS = 500_000
_PIECE_BYTES = 1 << 20

# Letters are ASCII letters and all non-ASCII characters; A-Z count as a-z, anything else separates.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, about a megabyte at a time."""
    text, start = text.translate(_LETTERS), 0
    while start < len(text):
        end = text.find(b" ", start + _PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per group and term; an empty term stands for the group itself."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def flush() -> pa.RecordBatch:
        rows = [(*group, term.decode(), n, docs[group][term]) for group, own in counts.items() for term, n in own.items()]
        counts.clear()
        docs.clear()
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.string()] * 3 + [pa.int64()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        groups = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
        for row, end, data, offsets in text_buffers(batch.column("text")):
            for group, a, b in zip(groups[row:end], offsets, offsets[1:]):
                seen = {b""}
                counts[group][b""] += 0
                for terms in _terms(data[a:b].tobytes()):
                    counts[group].update(terms)
                    seen.update(terms)
                docs[group].update(seen)
            if sum(map(len, counts.values())) > _HELD_TERMS:
                yield flush()
    yield flush()


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in whole billionths, rounded down, plus one."""
    exact = lambda column: column.cast("decimal(19,0)")
    return F.call_function("div", exact(count + SMOOTHING) * F.lit(UNIT), exact(total + terms * SMOOTHING)) + 1


class CountQuadtree:
    """Sources' shares of a block of terms: tiles that hold counts, under levels of larger quadrants.

    ``empty`` is each source's share of a term that it lacks.
    """

    def __init__(self, empty: np.ndarray, width: int, row: np.ndarray, column: np.ndarray, value: np.ndarray):
        self.size, self.width = len(empty), width
        tall, wide = -(-self.size // TILE), -(-width // TILE)
        self.empty = np.pad(empty, (0, tall * TILE - self.size))
        filled = np.zeros((tall, wide), bool)
        filled[row // TILE, column // TILE] = True
        self.levels = [filled]
        while max(self.levels[-1].shape) > 1:
            below = self.levels[-1]
            below = np.pad(below, ((0, below.shape[0] % 2), (0, below.shape[1] % 2)))
            self.levels.append(below[::2, ::2] | below[1::2, ::2] | below[::2, 1::2] | below[1::2, 1::2])
        # One more tile per row of tiles stands for all of its empty ones.
        self.tile = np.where(filled, np.cumsum(filled).reshape(filled.shape) - 1 + tall, np.arange(tall)[:, None])
        blank = np.repeat(self.empty.reshape(tall, TILE, 1), TILE, axis=2)
        self.tiles = np.concatenate([blank, blank[np.nonzero(filled)[0]]])
        self.tiles[self.tile[row // TILE, column // TILE], row % TILE, column % TILE] = value

    def differences(self) -> np.ndarray:
        """For every pair of sources the sum of their shares' differences over all terms."""
        tall = len(self.levels[0])
        total = np.zeros((tall, tall, TILE, TILE), np.int64)
        both_empty = np.zeros((tall, tall), np.int64)
        a = b = c = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            filled, side = self.levels[level], TILE << level
            inside = (a < filled.shape[0]) & (b < filled.shape[0]) & (c < filled.shape[1]) & (a <= b)
            a, b, c = a[inside], b[inside], c[inside]
            counted = filled[a, c] | filled[b, c]
            priced = np.zeros((filled.shape[0],) * 2, np.int64)
            np.add.at(priced, (a[~counted], b[~counted]), np.minimum(self.width - c[~counted] * side, side))
            both_empty += np.kron(priced, np.ones((1 << level,) * 2, np.int64))[:tall, :tall]
            a, b, c = a[counted], b[counted], c[counted]
            if level:
                a, b, c = (np.concatenate([2 * x + step for step in steps]) for x, steps in (
                    (a, (0, 0, 0, 0, 1, 1, 1, 1)), (b, (0, 0, 1, 1, 0, 0, 1, 1)), (c, (0, 1) * 4)))
        last = np.arange(TILE) < self.width - TILE * np.arange(max(self.levels[0].shape[1], 1))[:, None]
        for i in range(0, len(a), 2048):
            x, y, z = a[i:i + 2048], b[i:i + 2048], c[i:i + 2048]
            apart = np.abs(self.tiles[self.tile[x, z]][:, :, None] - self.tiles[self.tile[y, z]][:, None])
            np.add.at(total, (x, y), (apart * last[z][:, None, None]).sum(-1))
        apart = np.abs(self.empty[:, None] - self.empty).reshape(tall, TILE, tall, TILE).transpose(0, 2, 1, 3)
        total += apart * both_empty[:, :, None, None]
        return total.transpose(0, 2, 1, 3).reshape(tall * TILE, -1)[:self.size, :self.size]


def _compare(block_sources: int):
    def compare(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        """Differences of all pairs that one block of terms and two blocks of sources hold."""
        lang, low, high, _ = key
        # Rows without a term give every source's share of missing terms.
        sources = cells[cells["place"] < 0].sort_values("number")
        numbers, width = sources["number"].to_numpy(), int(sources["width"].iloc[0])
        counts = cells[cells["place"] >= 0]
        found = np.zeros((len(numbers),) * 2, np.int64)
        if width:
            found = CountQuadtree(sources["p"].to_numpy(), width, np.searchsorted(numbers, counts["number"]),
                                  counts["place"].to_numpy(), counts["p"].to_numpy()).differences()
        a, b = np.triu_indices(len(numbers), 1)
        own = (numbers[a] // block_sources == low) & (numbers[b] // block_sources == high)
        return pd.DataFrame({"lang": lang, "a": numbers[a[own]], "b": numbers[b[own]], "value": found[a[own], b[own]]})
    return compare


def source_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> tuple[DataFrame, DataFrame]:
    """Per language and source: its figures, and its counts of the terms kept.

    Sources have ``number``, ``total`` (occurrences of kept terms), ``terms``
    (how many the language keeps) and ``missing``, the share of a term that a
    source lacks. Counts have ``term``, its number ``place`` from the commonest
    down, ``n`` and the share ``p``.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    counts = saved(docs.select(blank("lang"), blank("source"), blank("text")).mapInArrow(
        _count_terms, "lang string, source string, term string, n long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "source-terms")
    common = counts.where("term != ''").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("everywhere")).where(F.col("docs") >= min_docs)
    placed = running_total(common.select("lang", (-F.col("docs")).alias("rarity"), "term", "everywhere",
                                         F.lit(1).alias("one")), ["lang", "rarity", "term"], "one", "place")
    langs = placed.groupBy("lang").agg(F.count("*").alias("terms"), F.min("place").alias("first"),
                                       F.sum("everywhere").alias("lang_total"))
    kept = placed.join(langs, "lang").select("lang", "term", "everywhere", (F.col("place") - F.col("first")).alias("place"))
    cells = saved(counts.join(kept, ["lang", "term"]).select(
        "lang", "source", "term", "place", "n", "everywhere"), "source-cells")
    groups = counts.where("term = ''").select("lang", "source").join(
        cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(
        langs.drop("first"), "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    groups = saved(groups.withColumn("number", F.row_number().over(
        Window.partitionBy("lang").orderBy("source")).cast("long") - 1).withColumn("missing", F.when(
            F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)), "source-groups")
    return groups, cells.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))


def source_pairs(groups: DataFrame, counts: DataFrame, block_sources: int = BLOCK_SOURCES,
                 block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``lang``, two numbers of sources ``a`` < ``b``, and how far apart they are, ``value``.

    Work is dealt out by blocks of terms and pairs of blocks of sources, so a
    task holds at most two blocks of sources over one block of terms.
    """
    blocks = F.greatest(F.ceil(F.col("terms") / block_terms), F.lit(1))
    edges = groups.select("lang", "number", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"),
                          F.lit(-1).cast("long").alias("place"), F.col("missing").alias("p"), "terms").withColumn(
        "width", F.least(F.col("terms") - F.col("block") * block_terms, F.lit(block_terms))).drop("terms")
    cells = counts.select("lang", "number", F.floor(F.col("place") / block_terms).alias("block"),
                          (F.col("place") % block_terms).alias("place"), "p", F.lit(0).cast("long").alias("width"))
    last = groups.groupBy("lang").agg(F.floor(F.max("number") / block_sources).alias("last"))
    own, other = F.floor(F.col("number") / block_sources), F.explode(F.sequence(F.lit(0).cast("long"), F.col("last")))
    dealt = edges.unionByName(cells).join(F.broadcast(last), "lang").select("*", other.alias("other")).select(
        "lang", F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"), "block",
        "number", "place", "p", "width")
    return dealt.groupBy("lang", "low", "high", "block").applyInPandas(
        _compare(block_sources), "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS,
                      block_sources: int = BLOCK_SOURCES, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """How far each source is from every other of its language, and which terms it overuses.

    Rows with ``part`` pair give the summed difference of all shares from the
    source ``item``; rows with ``part`` term the ``top_terms`` terms whose share
    most exceeds the language's. ``rank`` counts from the highest ``value``, ties
    by ``item``. A NULL text, language or source is read as an empty one; a
    language without common terms has pairs of value 0; repeated rows count
    each time; an empty table gives an empty result.
    """
    groups, counts = source_terms(docs, min_docs)
    names = groups.select("lang", "number", "source")
    pairs = source_pairs(groups, counts, block_sources, block_terms)
    both = pairs.union(pairs.select("lang", "b", "a", "value"))
    of = lambda number, name: names.select("lang", F.col("number").alias(number), F.col("source").alias(name))
    apart = both.join(of("a", "source"), ["lang", "a"]).join(of("b", "item"), ["lang", "b"]).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")
    overused = F.col("p") - share(F.col("everywhere"), F.col("lang_total"), F.col("terms"))
    terms = counts.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                          overused.alias("value")).where("value > 0")
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return apart.withColumn("rank", order).unionByName(
        terms.withColumn("rank", order).where(F.col("rank") <= top_terms))


def run_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents."""
    return source_divergence(Tables(spark, tables_dir).documents)
