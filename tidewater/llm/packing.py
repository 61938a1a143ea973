"""Pack tokenised documents into training sequences of equal size.

Each document is cut into whole sequences and a tail; the tails of a block of
documents are dealt to sequences by multiway differencing (Karmarkar-Karp):
the two most uneven partial partitions are merged again and again, the fullest
windows of one with the emptiest of the other. If a window then exceeds the
capacity, the block is dealt again to one window more.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.encoding import encoder, tokenizer_text
from tidewater.llm.tables import saved, texts_of
from tidewater.sources.tables import Tables

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 4096
TAIL_PIECE = 1024
END_ID = 2
BLOCK_PIECES = 1000
_SLICE_CHARS = 1 << 20

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = PIECES + ", sequence_id long, offset long"


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each size when all are dealt to ``windows`` near-equal sums."""
    if windows == 1:
        return np.zeros(len(sizes), np.int64)
    heap, merges = [], []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        heap.append((-int(size), i, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a, sums_a), (_, b, sums_b) = heapq.heappop(heap), heapq.heappop(heap)
        sums = sums_a + sums_b[::-1]
        order = np.argsort(sums, kind="stable")
        sums = sums[order] - sums[order[0]]
        heapq.heappush(heap, (-int(sums[-1]), len(sizes) + len(merges), sums))
        merges.append((a, b, order))
    # From the last merge down, each part learns which window its slots became.
    slots = {len(sizes) + len(merges) - 1: np.arange(windows)}
    for k in range(len(merges) - 1, -1, -1):
        a, b, order = merges[k]
        own = np.empty(windows, np.int64)
        own[order] = slots.pop(len(sizes) + k)
        slots[a], slots[b] = own, own[::-1]
    return np.array([slots[i][-1] for i in range(len(sizes))], np.int64)


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size, none above ``capacity``, with few windows."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        dealt = differencing(sizes, windows)
        if np.bincount(dealt, sizes).max() <= capacity:
            return dealt
        windows += 1


def cuts(tokens: int, capacity: int, tail_piece: int) -> list[int]:
    """Where the pieces of a document begin, and its end: whole sequences, then the tail."""
    whole = tokens // capacity * capacity
    return [*range(0, whole, capacity), *range(whole, tokens, tail_piece), tokens]


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, tail_piece: int = TAIL_PIECE,
                 end_id: int = END_ID) -> DataFrame:
    """Each document's pieces with a checksum of their ids, before they are placed."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            ends = np.cumsum(pc.utf8_length(texts).to_numpy(), dtype=np.int64) // _SLICE_CHARS
            rows = []
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
                ids, bounds = encode(texts.take(pa.array(part)).to_pylist())
                for i, first, last in zip(part, bounds, bounds[1:]):
                    own = np.append(ids[first:last], np.uint32(end_id)).astype("<u4")
                    begin = cuts(len(own), capacity, tail_piece)
                    rows += [(doc_ids[i], a, b - a, zlib.crc32(own[a:b]), len(own))
                             for a, b in zip(begin, begin[1:])]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             [field.split()[0] for field in PIECES.split(", ")])
    return texts_of(docs).mapInArrow(scan, PIECES)


def _place(capacity: int):
    def place(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        length = pieces["length"].to_numpy()
        whole = int((length == capacity).sum())
        window = np.arange(len(pieces))
        if whole < len(pieces):
            window[whole:] = whole + pack(length[whole:], capacity)
        pieces["sequence_id"] = (int(key[0]) << 32) + window
        pieces = pieces.sort_values(["sequence_id", "doc_id", "start"], ignore_index=True)
        before = pieces["length"].cumsum() - pieces["length"]
        pieces["offset"] = before - before.groupby(pieces["sequence_id"]).transform("min")
        return pieces.drop(columns="block")
    return place


def packed_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, tail_piece: int = TAIL_PIECE,
                  end_id: int = END_ID, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Every document's pieces with their place in a training sequence.

    A piece is ``length`` ids of a document from ``start`` on; it stands at
    ``offset`` of sequence ``sequence_id``. A document's ids end with
    ``end_id``, so NULL and empty texts have that one alone. Tails are cut
    every ``tail_piece`` ids and dealt in blocks of about ``block_pieces``
    pieces, so no task handles more and only a block's last window is not
    full. Repeated rows are packed again; an empty table gives no sequence.
    """
    pieces = saved(token_pieces(docs, definition, capacity, tail_piece, end_id), "token-pieces")
    blocks = max(1, -(-pieces.count() // block_pieces))
    block = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", F.lit(1)), F.lit(blocks))
    return pieces.withColumn("block", block).groupBy("block").applyInPandas(_place(capacity), PACKED)


def sequences(docs: DataFrame, packed: DataFrame, definition: str, end_id: int = END_ID) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and its ``ids``, from placed pieces."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    places = packed.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("places"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        for batch in batches:
            out = []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
                ids = [*encode([text])[0].tolist(), end_id]
                out += [(p["sequence_id"], p["offset"], ids[p["start"]:p["start"] + p["length"]]) for p in own]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("sequence_id", "offset", "ids"), row)) for row in out],
                pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.list_(pa.int64()))]))
    parts = texts_of(docs).join(places, "doc_id").mapInArrow(
        scan, "sequence_id long, offset long, ids array<long>")
    return parts.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])).alias("ids"))


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in sequences of 4096 tokens."""
    return packed_pieces(Tables(spark, tables_dir).documents, tokenizer_text(TOKENIZER))
