"""Exact top-k search by inner product over a bit-sliced index.

Components are quantised to integers and stored as bit slices: one bitmap per
attribute and binary digit, with a bit for each row. A query's score is built
for all rows of a block at once by adding slices with bitmap arithmetic; the
best rows are then picked from the score's most significant slice downward,
and those near the boundary are settled by their exact scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import saved
from tidewater.sources.tables import Tables

TOP = 5
LEVELS = 256
QUERY_STEP = 50
BLOCK_ROWS = 32_768
BLOCK_QUERIES = 8192
DROPPED_DIGITS = 3


def quantised(vectors: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``vec_id`` and ``values``, floor(levels * x) per component.

    Rows without an id or a vector, or with a NULL or non-finite component, are left out.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * levels)).alias("values"))


def add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of two numbers per row, each given as slices from the lowest digit up."""
    total, carry = np.empty_like(a), np.zeros_like(a[0])
    for digit in range(len(a)):
        half = a[digit] ^ b[digit]
        total[digit] = half ^ carry
        carry = (a[digit] & b[digit]) | (half & carry)
    return total


def add_all(numbers: np.ndarray, width: int) -> np.ndarray:
    """Two numbers per row with the same sum as ``numbers``, found without carrying.

    Numbers get a digit more in each round until they have ``width``, which
    must hold the sum.
    """
    while len(numbers) > 2:
        n, thirds = len(numbers), len(numbers) // 3
        a, b, c = numbers[:thirds], numbers[thirds:2 * thirds], numbers[2 * thirds:3 * thirds]
        half = a ^ b
        carry = (a & b) | (half & c)
        old = numbers.shape[1]
        size = min(width, old + 1)
        fewer = np.zeros((n - thirds, size, numbers.shape[2]), np.uint64)
        np.bitwise_xor(half, c, out=fewer[:thirds, :old])
        fewer[thirds:2 * thirds, 1:] = carry[:, :size - 1]
        fewer[2 * thirds:, :old] = numbers[3 * thirds:]
        numbers = fewer
    return numbers


class BitSlicedIndex:
    """Bit slices of a block of integer vectors with ascending ids.

    The lowest ``dropped`` digits are left out. That bounds each score from
    both sides, and the rows whose bounds reach the top are settled exactly.
    """

    def __init__(self, ids: np.ndarray, values: np.ndarray, dropped: int = DROPPED_DIGITS):
        self.ids, self.values, self.dropped = ids, values, dropped
        shifted = (values - values.min()).T >> dropped
        self.digits = max(1, int(shifted.max()).bit_length())
        room = -len(ids) % 64
        self.rows = self._bitmap(np.pad(np.ones(len(ids), bool), (0, room)))
        self.slices = np.stack([self._bitmap(np.pad((shifted >> digit & 1).astype(bool), ((0, 0), (0, room))))
                                for digit in range(self.digits)], axis=1)

    @staticmethod
    def _bitmap(bits: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(np.uint64)

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Slices of a number per row that orders rows as their inner product does.

        Weights are sums of few signed powers of two. A negative one adds the
        complement of an attribute instead, which changes every row's number by
        the same amount.
        """
        weight = np.abs(query)
        half, more = weight >> 1, weight + (weight >> 1)
        plus, minus = more & (half ^ more), half & (half ^ more)
        width = (int((plus | minus).sum()) << self.digits).bit_length() + 1
        parts = [np.zeros((1, width, len(self.rows)), np.uint64)]
        for digit in range(int((plus | minus).max(initial=0)).bit_length()):
            chosen = np.flatnonzero((plus | minus) >> digit & 1)
            if len(chosen):
                negative = (minus[chosen] >> digit & 1).astype(bool) ^ (query[chosen] < 0)
                flip = np.where(negative, ~np.uint64(0), np.uint64(0))
                few = add_all(self.slices[chosen] ^ flip[:, None, None], self.digits + len(chosen).bit_length())
                parts.append(np.zeros((len(few), width, len(self.rows)), np.uint64))
                size = min(few.shape[1], width - digit)
                parts[-1][:, digit:digit + size] = few[:, :size]
        few = add_all(np.concatenate(parts), width)
        return few[0] if len(few) == 1 else add(*few)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best rows but the query's own, ties by id."""
        others = self.rows.copy()
        for own in range(*np.searchsorted(self.ids, [query_id, query_id + 1])):
            others[own // 64] &= ~np.uint64(1 << own % 64)
        scores = self.scores(query)
        # The k-th highest number, digit by digit from the most significant slice.
        kth, maybe, above = 0, others, 0
        for digit in range(len(scores) - 1, -1, -1):
            high = maybe & scores[digit]
            count = int(np.bitwise_count(high).sum())
            if above + count >= k:
                maybe, kth = high, kth | 1 << digit
            else:
                maybe, above = maybe & ~scores[digit], above + count
        # All rows that the dropped digits could lift to it.
        least = max(0, kth - int(np.abs(query).sum()))
        more, equal = np.zeros_like(others), others
        for digit in range(len(scores) - 1, -1, -1):
            if least >> digit & 1:
                equal = equal & scores[digit]
            else:
                more, equal = more | (equal & scores[digit]), equal & ~scores[digit]
        rows = np.flatnonzero(np.unpackbits((more | equal).view(np.uint8), bitorder="little"))
        exact = self.values[rows] @ query
        best = np.argsort(-exact, kind="stable")[:k]
        return self.ids[rows[best]], exact[best]


def _search(k: int):
    def search(block: pd.DataFrame) -> pd.DataFrame:
        found = []
        queries, rows = block[block["is_query"]], block[~block["is_query"]].sort_values("vec_id", kind="stable")
        width = rows["values"].str.len()
        for size, own in rows.groupby(width):
            asked = queries[queries["values"].str.len() == size]
            if size and len(asked):
                index = BitSlicedIndex(own["vec_id"].to_numpy(), np.stack(own["values"].to_list()))
                for query_id, values in zip(asked["vec_id"], asked["values"]):
                    ids, scores = index.top(query_id, np.asarray(values), k)
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    return search


def top_k(queries: DataFrame, candidates: DataFrame, k: int = TOP, block_rows: int = BLOCK_ROWS,
          block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query, exactly.

    Both inputs have ``vec_id`` and integer ``values``. Every block of queries
    meets every block of candidates in a task of its own, whose memory the two
    block sizes bound; only the best ``k`` of each block go on. Ties go to the
    smaller id; a query never finds its own id; vectors of another length than
    the query's are no candidates; repeated rows are separate candidates.
    """
    n_rows, n_queries = candidates.count(), queries.count()
    row_blocks, query_blocks = -(-n_rows // block_rows) or 1, -(-n_queries // block_queries) or 1
    share = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    rows = candidates.withColumn("row_block", share(row_blocks)).withColumn("query_block", every(query_blocks))
    asked = queries.withColumn("query_block", share(query_blocks)).withColumn("row_block", every(row_blocks))
    pairs = rows.withColumn("is_query", F.lit(False)).unionByName(asked.withColumn("is_query", F.lit(True)))
    best = pairs.repartition(4 * row_blocks * query_blocks, "row_block", "query_block").groupBy(
        "row_block", "query_block").applyInPandas(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_exact_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings by inner product of every fiftieth one."""
    vectors = saved(quantised(Tables(spark, tables_dir).embeddings), "quantised")
    return top_k(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)


# The same result by comparing each query with all rows.
EXACT_TOP_K_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           CAST(list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2])) AS BIGINT) AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
