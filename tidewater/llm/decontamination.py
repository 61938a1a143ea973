"""Find documents that hold passages of a benchmark, tolerating changed words.

Spaced seeds hash nine consecutive words of which fixed masks ignore some, so
a hit survives a substitution at an ignored place. Benchmark and document
seeds are joined on the hash. Each pair that meets is then compared along every
alignment on which it has a seed in common. A bitmap of the benchmark's seeds,
of fixed size, keeps most documents out of the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import saved, texts_of
from tidewater.llm.words import Words, mix, words_of
from tidewater.sources.tables import Tables

# 1: the word counts, 0: any word may stand there. Wherever a fifth of the words
# of a passage of nine or more is changed, one of these masks still fits.
MASKS = ("101001011", "001101110", "110110001", "100101101")
MIN_WORDS = 13
MIN_EQUAL = 0.8
SHORT_WORDS = 5
FILTER_BITS = 26
BLOCK_PAIRS = 1 << 20

OVERLAP_SCHEMA = "doc_id long, item_id long, first_word long, n_words long, n_equal long"
_SEEDED = "row long, id long, words array<long>, seeds array<struct<seed: long, place: int>>"


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The seed hash at each word from which the whole mask fits."""
    n = len(hashes) - len(mask) + 1
    total = np.full(max(n, 0), int(mask, 2), np.uint64)
    for place, counts in enumerate(mask):
        if counts == "1" and n > 0:
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[place:place + n]
    return mix(total)


class SeedFilter:
    """Which seeds the benchmark may have: two bits of a bitmap are set for each."""

    def __init__(self, bitmap: np.ndarray):
        self.bitmap = bitmap

    @staticmethod
    def bits(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shift = np.uint64(64 - FILTER_BITS)
        return found >> shift, (found * np.uint64(0xD6E8FEB86659FD93)) >> shift

    def __call__(self, found: np.ndarray) -> np.ndarray:
        one, other = ((self.bitmap[b >> np.uint64(6)] >> (b & np.uint64(63))) & np.uint64(1) for b in self.bits(found))
        return (one & other).astype(bool)


def seeds_of(words: Words, short: list[int], may_hit: SeedFilter | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, seed and place in the text of all seeds that may hit.

    They are in order of text, seed and place. Items with fewer words than a
    mask have one seed, over all of their words; with fewer than ``SHORT_WORDS``
    only a text of just these words has it.
    """
    parts = []
    for mask in [*MASKS, *("1" * n for n in short)]:
        found = seeds(words.hashes, mask)
        at = np.arange(len(found)) if may_hit is None else np.flatnonzero(may_hit(found))
        text = np.searchsorted(words.first, at, side="right") - 1
        inside = at + len(mask) <= words.first[text + 1]
        if len(mask) < (SHORT_WORDS if may_hit else len(MASKS[0])):
            inside &= words.first[text + 1] - words.first[text] == len(mask)
        parts.append((text[inside], found[at[inside]], (at - words.first[text])[inside]))
    text, found, place = (np.concatenate(column) for column in zip(*parts))
    order = np.lexsort((place, found, text))
    return text[order], found[order], place[order]


def seeded(texts: DataFrame, short: list[int], bitmap: np.ndarray | None = None) -> DataFrame:
    """``row``, ``id``, the hashes of all ``words`` and the ``seeds`` of texts that have any.

    With ``bitmap`` only seeds that the benchmark may have count.
    """
    shared = None if bitmap is None else texts.sparkSession.sparkContext.broadcast(bitmap)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may_hit = None if shared is None else SeedFilter(shared.value)
        for batch in batches:
            rows, ids = batch.column("row"), batch.column("id")
            for row, _, words in words_of(batch.column("text")):
                text, found, place = seeds_of(words, short, may_hit)
                kept, first = np.unique(text, return_index=True)
                ends = pa.array(np.append(first, len(text)), pa.int32())
                pairs = pa.StructArray.from_arrays([pa.array(found.view(np.int64)), pa.array(place.astype(np.int32))],
                                                   ["seed", "place"])
                own = [words.hashes[words.first[t]:words.first[t + 1]].view(np.int64) for t in kept]
                yield pa.RecordBatch.from_arrays(
                    [rows.take(pa.array(row + kept)), ids.take(pa.array(row + kept)), pa.array(own, pa.list_(pa.int64())),
                     pa.ListArray.from_arrays(ends, pairs)], ["row", "id", "words", "seeds"])
    return texts.mapInArrow(scan, _SEEDED)


def seed_bitmap(items: DataFrame) -> np.ndarray:
    """The filter's bitmap, put together in Spark; its size is fixed."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.unique(np.concatenate(SeedFilter.bits(batch.column("seed").to_numpy().view(np.uint64))))
            yield pa.RecordBatch.from_arrays(
                [pa.array((bits >> np.uint64(6)).astype(np.int64)),
                 pa.array((np.uint64(1) << (bits & np.uint64(63))).view(np.int64))], ["place", "bits"])
    found = items.select(F.explode("seeds.seed").alias("seed")).mapInArrow(scan, "place long, bits long").groupBy(
        "place").agg(F.bit_or("bits").alias("bits")).toPandas()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bitmap[found["place"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def shared_begins(text: pa.StructArray, item: pa.StructArray) -> np.ndarray:
    """Where in the text the item begins if any two places with the same seed are aligned.

    The pairs of places are listed in blocks. Seeds with very many pairs, as in
    texts that repeat a word, get their distances from a convolution instead,
    whose cost doesn't depend on the number of pairs.
    """
    (found, at), (wanted, place) = ((seeds.field("seed").to_numpy().view(np.uint64),
                                     seeds.field("place").to_numpy().astype(np.int64)) for seeds in (text, item))
    back = int(place.max())
    size = 1 << int(at.max() + back).bit_length()
    met = np.zeros(size, bool)
    low = np.searchsorted(found, wanted)
    pairs = np.searchsorted(found, wanted, side="right") - low
    _, seed = np.unique(wanted, return_inverse=True)
    many = np.bincount(seed, pairs)[seed] > 16 * size

    few = np.flatnonzero((pairs > 0) & ~many)
    for block in np.split(few, np.flatnonzero(np.diff(np.cumsum(pairs[few]) // BLOCK_PAIRS)) + 1):
        n = pairs[block]
        hits = np.arange(n.sum()) + np.repeat(low[block] - np.cumsum(n) + n, n)
        met[at[hits] - np.repeat(place[block], n) + back] = True
    for repeated in np.unique(wanted[many]):
        ours, theirs = np.zeros(size), np.zeros(size)
        ours[at[found == repeated]] = 1
        theirs[back - place[wanted == repeated]] = 1
        met |= np.fft.irfft(np.fft.rfft(ours) * np.fft.rfft(theirs), size) > 0.5
    return np.flatnonzero(met) - back


def longest_stretch(same: np.ndarray, min_equal: float) -> tuple[int, int, int]:
    """Start, length and equal words of the longest stretch with at least ``min_equal`` equal words."""
    gain = np.concatenate([[0.0], np.cumsum(same - min_equal)]) + 1e-9 * np.arange(len(same) + 1)
    starts = np.searchsorted(-np.minimum.accumulate(gain), -gain)
    stop = int(np.argmax(np.arange(len(gain)) - starts))
    start = int(starts[stop])
    return start, stop - start, int(same[start:stop].sum())


def best_overlap(text: np.ndarray, item: np.ndarray, begins: np.ndarray, min_words: int,
                 min_equal: float) -> tuple[int, int, int] | None:
    """The longest stretch of any of these alignments, if it has ``min_words``; of equal ones the first.

    Returns its first word in the text, its length and its equal words.
    Alignments that can't have a longer one, or whose equal words lie as in an
    earlier one, are not searched.
    """
    lows = np.maximum(0, begins)
    sizes = np.minimum(len(text), begins + len(item)) - lows
    order = np.lexsort((begins, -sizes))
    best, longest, first, seen = None, min_words, len(text), set()
    for begin, low, size in zip(begins[order].tolist(), lows[order].tolist(), sizes[order].tolist()):
        if size < longest or size == longest and begin > first:
            break
        same = text[low:low + size] == item[low - begin:low - begin + size]
        if np.count_nonzero(same) < max(1, (min_equal - 1e-8) * longest) or (key := hash(same.tobytes())) in seen:
            continue
        seen.add(key)
        start, n_words, n_equal = longest_stretch(same, min_equal)
        if n_words > longest or n_words == longest and begin < first:
            best, longest, first = (low + start, n_words, n_equal), n_words, begin
    return best


def _extended(min_words: int, min_equal: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = [batch.column(name) for name in ("doc_id", "item_id", "words", "item_words", "seeds", "item_seeds")]
            for doc_id, item_id, text, item, text_seeds, item_seeds in zip(*columns):
                found = best_overlap(text.values.to_numpy(), item.values.to_numpy(),
                                     shared_begins(text_seeds.values, item_seeds.values),
                                     min(min_words, len(item)), min_equal)
                if found:
                    rows.append((doc_id.as_py(), item_id.as_py(), *found))
            names = [field.split()[0] for field in OVERLAP_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], names)
    return scan


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS,
                       min_equal: float = MIN_EQUAL) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    A passage is at least ``min_words`` words (or the whole of a shorter item)
    aligned without gaps, of which at least ``min_equal`` are equal, whichever
    they are; the longest one is reported. None is missed if ``min_words`` is at
    least 9 and ``min_equal`` at least 0.8. Items with fewer words than a mask must
    occur word for word, and those with fewer than ``SHORT_WORDS`` must be all of
    the text.
    Rows that repeat give their row again; NULL and empty texts match nothing;
    an empty table on either side gives an empty result.
    """
    numbered = lambda texts, name: texts.select(F.monotonically_increasing_id().alias("row"), F.col(name).alias("id"), "text")
    items = saved(seeded(numbered(benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")), "item_id"),
        list(range(1, len(MASKS[0])))), "benchmark-seeds")
    short = [r.n for r in items.select(F.size("words").alias("n")).where(F.col("n") < len(MASKS[0])).distinct().collect()]
    texts = saved(seeded(numbered(texts_of(docs), "doc_id"), sorted(short), seed_bitmap(items)), "seeded-documents")

    spread = lambda rows, row: rows.select(F.col("row").alias(row), F.explode(F.array_distinct("seeds.seed")).alias("seed"))
    pairs = spread(texts, "row").join(spread(items, "item"), "seed").select("row", "item").distinct()
    aligned = pairs.join(texts.select("row", F.col("id").alias("doc_id"), "words", "seeds"), "row").join(
        items.select(F.col("row").alias("item"), F.col("id").alias("item_id"), F.col("words").alias("item_words"),
                     F.col("seeds").alias("item_seeds")), "item")
    return aligned.select("doc_id", "item_id", "words", "item_words", "seeds", "item_seeds").mapInArrow(
        _extended(min_words, min_equal), OVERLAP_SCHEMA)


def run_benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shared passage of the documents and the benchmark table."""
    tables = Tables(spark, tables_dir)
    return benchmark_overlaps(tables.documents, tables.benchmark)
