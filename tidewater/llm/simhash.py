"""Near-duplicate documents by SimHash fingerprints within a few bits.

Fingerprints that differ in at most ``max_bits`` bits agree on one of
``max_bits + 1`` bit blocks, which routes them to a common task. There they are
sorted by Gray rank and indexed as a hierarchy: a node holds the bits that all
fingerprints below it share, less those its parent holds, and a search adds up
differences from the root and leaves a node once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.tables import saved, texts_of
from tidewater.sources.tables import Tables

SHINGLE_WORDS = 3
MAX_BITS = 3
FANOUT = 32
MAX_GROUP = 20_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if more than half of the shingles' hashes set it.

    Words are split at ASCII blanks, A-Z count as a-z; a text with fewer words
    than a shingle is one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    counts, total = np.zeros(64, np.int64), 0
    while len(part := np.fromiter(islice(hashes, 1 << 16), np.uint64)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its fingerprint as a signed 64-bit number, for every row."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "print"])
    return texts_of(docs).mapInArrow(scan, "doc_id long, print long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray sequence."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchy of shared bit patterns over fingerprints in Gray order."""

    def __init__(self, prints: np.ndarray, fanout: int = FANOUT):
        self.order = np.argsort(gray_rank(prints), kind="stable")
        self.fanout = fanout
        ones = zeros = prints[self.order]
        levels = [(ones, np.full(len(ones), ~np.uint64(0)))]
        while len(ones) > fanout:
            cuts = np.arange(0, len(ones), fanout)
            ones, zeros = np.bitwise_and.reduceat(ones, cuts), np.bitwise_or.reduceat(zeros, cuts)
            levels.append((ones, ~(ones ^ zeros)))
        # Top level first; below it a node tests only bits its parent does not hold.
        self.levels = []
        above = None
        for pattern, mask in reversed(levels):
            own = mask if above is None else mask & ~np.repeat(above, fanout)[:len(mask)]
            self.levels.append((pattern, own))
            above = mask

    def within(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """All (query, fingerprint) positions at most ``max_bits`` bits apart."""
        pattern, mask = self.levels[0]
        query = np.repeat(np.arange(len(queries)), len(pattern))
        node = np.tile(np.arange(len(pattern)), len(queries))
        apart = np.zeros(len(node), np.uint8)
        for level, (pattern, mask) in enumerate(self.levels):
            if level:
                size = len(pattern)
                node = (node[:, None] * self.fanout + np.arange(self.fanout)).ravel()
                query, apart = np.repeat(query, self.fanout), np.repeat(apart, self.fanout)
                real = node < size
                query, node, apart = query[real], node[real], apart[real]
            apart = apart + np.bitwise_count((queries[query] ^ pattern[node]) & mask[node])
            near = apart <= max_bits
            query, node, apart = query[near], node[near], apart[near]
        return query, self.order[node]


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair; ``root`` maps every member to its smallest one."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (up := root[root] != root).any():
            root[up] = root[root[up]]


def group_links(prints: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each fingerprint, the position of the first one it is linked with by steps."""
    root = np.arange(len(prints))
    index = GrayIndex(prints)
    step = max(1, (1 << 22) // len(prints))
    for start in range(0, len(prints), step):
        query, found = index.within(prints[start:start + step], max_bits)
        root = _join_roots(root, query + start, found)
    return root


def _links(max_bits: int):
    def link(route: np.ndarray, group: np.ndarray, prints: np.ndarray, docs: np.ndarray):
        cuts = np.flatnonzero((np.diff(route) != 0) | (np.diff(group) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(route)]):
            if end - start > 1:
                by_doc = np.argsort(docs[start:end], kind="stable") + start
                root = group_links(prints[by_doc], max_bits)
                linked = root != np.arange(len(root))
                yield docs[by_doc][linked], docs[by_doc][root[linked]]

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            last = (rest["route"] == rest["route"].iloc[-1]) & (rest["group"] == rest["group"].iloc[-1])
            whole, rest = rest[~last], rest[last]
            yield pairs(whole)
        if rest is not None:
            yield pairs(rest)

    def pairs(frame: pd.DataFrame) -> pd.DataFrame:
        if not len(frame):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        found = list(link(frame["route"].to_numpy(), frame["group"].to_numpy(),
                          frame["print"].to_numpy().view(np.uint64), frame["doc"].to_numpy()))
        a, b = ([f[i] for f in found] + [np.zeros(0, np.int64)] for i in (0, 1))
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})
    return scan


def _split_bits(free: int, parts: int) -> list[int]:
    """Masks that deal the set bits of ``free`` into ``parts`` blocks."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    size = -(-len(bits) // parts)
    return [sum(bits[i:i + size]) for i in range(0, len(bits), size)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, max_group: int = MAX_GROUP) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` has distinct fingerprints ``print`` with a document ``doc`` each.
    Within a group only links to its smallest document appear, never all
    pairs. A group beyond ``max_group`` fingerprints is routed again by blocks
    of its remaining bits, which loses no pair.
    """
    links, rows = None, prints.select("doc", "print", F.lit(0).alias("route"))
    fixed = [0]
    while True:
        finer = [[known | block for block in _split_bits(~known & (1 << 64) - 1, max_bits + 1)] for known in fixed]
        masks = [mask for row in finer for mask in row]
        numbers, blocks = iter(range(len(masks))), []
        for row in finer:
            blocks.append(F.array(*(F.struct(F.lit(next(numbers)).alias("route"), F.lit(_signed(mask)).alias("mask"))
                                    for mask in row)))
        routed = rows.select("doc", "print", F.explode(F.get(F.array(*blocks), "route")).alias("to")).select(
            "doc", "print", "to.route", F.col("print").bitwiseAND(F.col("to.mask")).alias("group"))
        sizes = routed.groupBy("route", "group").agg(F.count("*").alias("size"))
        large = saved(sizes.where(F.col("size") > max_group).select("route", "group"), "large-groups")
        splits = not large.isEmpty() and min(bin(~m & (1 << 64) - 1).count("1") for m in masks) > 2 * max_bits
        small = routed.join(large, ["route", "group"], "left_anti") if splits else routed
        found = small.repartition("route", "group").sortWithinPartitions("route", "group").mapInPandas(
            _links(max_bits), "a long, b long")
        links = found if links is None else links.union(found)
        if not splits:
            return links
        rows, fixed = routed.join(large, ["route", "group"], "left_semi").select("doc", "print", "route"), masks


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    max_group: int = MAX_GROUP) -> DataFrame:
    """Per row its ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is named after the smallest doc_id that can be reached over
    links of at most ``max_bits`` bits. NULL, empty and blank texts have
    fingerprint zero and link like any other; repeated rows appear again; a
    row without a doc_id keeps its fingerprint but takes the name of its
    component from rows that have one. An empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy("print").agg(F.min("doc_id").alias("doc")).where("doc IS NOT NULL"), "prints")
    components = connected_components(near_links(distinct, max_bits, max_group))
    names = distinct.join(components, distinct["doc"] == components["node"]).select(
        "print", F.col("component").alias("linked"))
    named = distinct.join(names, "print", "left").select(
        "print", F.coalesce("linked", "doc").alias("component_id"))
    return prints.join(named, "print", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def run_simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(Tables(spark, tables_dir).documents)
