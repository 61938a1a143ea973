"""Score documents by their most toxic passages.

Labelled documents give every word, and every word beginning, a log-odds
score under a Dirichlet prior: above 0 for toxic words, below for clean ones.
One linear scan finds all maximal segments with a positive sum, however long;
extreme-value theory says how unlikely a segment of that sum is in a clean text
of that length, and the evidence of all segments is calibrated to a probability.
Both are fitted on labelled documents that the words' scores haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.labels import fold, labelled_sample
from tidewater.llm.tables import saved, texts_of
from tidewater.llm.words import Words, mix, words_of
from tidewater.sources.tables import Tables

SAMPLE_DOCS = 20_000
PRIOR = 20.0
LEAST = 0.1
DRIFT = -1.0
CALIBRATION_FOLDS = 4
_WHOLE = 1 << 20
BEGINNINGS = (4, 6, 7, 9)
FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.5


def terms_of(words: Words) -> list[np.ndarray]:
    """Per word its own hash, then that of each beginning (0 where it is the whole word)."""
    size = words.ends - words.starts
    return [words.hashes, *(np.where(size > n, words.prefixes(n) ^ np.uint64(n), np.uint64(0))
                            for n in BEGINNINGS)]


@dataclass
class ToxicityModel:
    """Scored terms sorted by hash, the extreme-value constants, and the calibration."""

    terms: np.ndarray
    scores: np.ndarray
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0
    drift: float = DRIFT

    def word_scores(self, words: Words) -> np.ndarray:
        """The strongest score among each word's terms, 0 where none is known, plus the drift."""
        found = np.zeros(len(words.hashes))
        if len(self.terms):
            for hashes in terms_of(words):
                at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
                score = np.where(self.terms[at] == hashes, self.scores[at], 0)
                found = np.where(np.abs(score) > np.abs(found), score, found)
        return found + self.drift

    def evidence(self, sums: np.ndarray, n_words: int) -> float:
        """Total of -log(E) over a text's segments, E being how many segments of
        such a sum chance puts into ``n_words`` clean words; at least 0 for each."""
        by_chance = np.log(self.scale * max(n_words, 1))
        return float(np.maximum(self.decay * sums - by_chance, 0).sum())

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * np.log1p(evidence), -30, 30)))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments with a positive sum, as (start, end, sum), in linear time.

    No segment can be extended or cut to a higher sum, and none overlap.
    """
    before = np.concatenate([[0.0], np.cumsum(scores)])
    starts, ends, lows, highs, lower = [], [], [], [], []
    for i in np.flatnonzero(scores > 0).tolist():
        start, low, high = i, before[i], before[i + 1]
        while True:
            # The nearest earlier segment that begins on a lower sum; ``lower``
            # skips those already known to begin on a higher one.
            j = len(starts) - 1
            while j >= 0 and lows[j] >= low:
                j = lower[j]
            if j < 0 or highs[j] >= high:
                break
            start, low = starts[j], lows[j]
            for column in (starts, ends, lows, highs, lower):
                del column[j:]
        for column, value in zip((starts, ends, lows, highs, lower), (start, i + 1, low, high, j)):
            column.append(value)
    return [(a, b, float(high - low)) for a, b, low, high in zip(starts, ends, lows, highs)]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the lowest of two hashes over any three words in a row, which most near copies share.

    Unrelated texts with a phrase in common may agree in one, hardly in both.
    """
    for batch in batches:
        lowest = np.zeros((2, batch.num_rows), np.int64)
        for row, end, words in words_of(batch.column("text")):
            h = words.hashes
            threes = h.copy()
            threes[:-2] = mix(h[:-2] + h[1:-1] * np.uint64(3) + h[2:] * np.uint64(5))
            for k, hashes in enumerate((threes, mix(threes ^ np.uint64(0x5BD1E995)))):
                for i in range(row, end):
                    own = hashes[words.first[i - row]:max(words.first[i - row] + 1, words.first[i - row + 1] - 2)]
                    lowest[k, i] = own.min().view(np.int64) if len(own) else 0
        yield batch.append_column("one", pa.array(lowest[0])).append_column("other", pa.array(lowest[1]))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per term the weight of the toxic and the clean documents that hold it; term 0 counts documents.

    Every slice of texts gives counts of its own, so no more than a slice's terms are held.
    """
    for batch in batches:
        label, weight = batch.column("label").to_numpy(), batch.column("weight").to_numpy()
        for row, end, words in words_of(batch.column("text")):
            terms = np.concatenate(terms_of(words))
            doc = np.tile(np.repeat(np.arange(row, end), np.diff(words.first)), len(BEGINNINGS) + 1)
            order = np.lexsort((terms, doc))
            terms, doc = terms[order], doc[order]
            new = np.concatenate([[True], (np.diff(doc) != 0) | (terms[1:] != terms[:-1])])[:len(terms)]
            new &= terms != 0
            terms, doc = np.append(terms[new], np.zeros(end - row, np.uint64)), np.append(doc[new], np.arange(row, end))
            term, place = np.unique(terms, return_inverse=True)
            toxic, clean = (np.bincount(place, weight[doc] * (label[doc] == kind), len(term)) for kind in (1, 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(term.view(np.int64)), pa.array(toxic.astype(np.int64)), pa.array(clean.astype(np.int64))],
                ["term", "toxic", "clean"])


def log_odds(toxic: Column, clean: Column, toxic_docs: float, clean_docs: float, prior: float) -> Column:
    """How much a term raises the log-odds of toxic, given ``prior`` documents that hold it by chance."""
    share = toxic_docs / (toxic_docs + clean_docs)
    return F.log((toxic + prior * share) / (clean + prior * (1 - share))) - F.log(F.lit(share / (1 - share)))


def _segment_sums(model: ToxicityModel):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, sizes = [], []
            for row, end, words in words_of(batch.column("text")):
                scores = model.word_scores(words)
                for first, last in zip(words.first, words.first[1:]):
                    sums.append([s for _, _, s in maximal_segments(scores[first:last])])
                    sizes.append(int(last - first))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("weight"), pa.array(sizes, pa.int64()),
                 pa.array(sums, pa.list_(pa.float64()))], ["label", "weight", "n_words", "sums"])
    return scan


def weighted_sample(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``text``, ``label``, ``weight`` and ``fold`` of about ``sample_docs`` labelled documents.

    Near copies with the same label share the weight of one document, so that
    the words of a text copied a thousand times don't pass for toxic ones. They
    also share a fold.
    """
    signed = saved(labelled_sample(texts_of(docs), labels, "toxic", sample_docs).mapInArrow(
        _signatures, "doc_id long, text string, label int, one long, other long"), "toxicity-signatures")
    group = ["label", "one", "other"]
    copies = signed.groupBy(group).agg(F.count("*").alias("copies"))
    return saved(signed.join(copies, group).select(
        "text", "label", F.ceil(_WHOLE / F.col("copies")).alias("weight"),
        F.pmod(F.xxhash64("one", "other"), F.lit(CALIBRATION_FOLDS)).alias("fold")), "toxicity-sample")


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learn from about ``sample_docs`` labelled documents (``labels.toxic`` is 0 or 1).

    The sample bounds the number of terms; those whose score is within ``LEAST``
    of 0 count as 0. Without a toxic and a clean example to learn from, every
    document is scored as clean.
    """
    sample = weighted_sample(docs, labels, sample_docs)
    counts = saved(sample.where("fold > 0").mapInArrow(_term_counts, "term long, toxic long, clean long").groupBy(
        "term").agg((F.sum("toxic") / _WHOLE).alias("toxic"), (F.sum("clean") / _WHOLE).alias("clean")), "toxicity-terms")
    toxic, clean = (counts.where("term = 0").select("toxic", "clean").first() or (0, 0))
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0, np.float32), intercept=-5.0)
    scored = counts.where("term != 0").select(
        "term", log_odds(F.col("toxic"), F.col("clean"), toxic, clean, PRIOR).cast("float").alias("score"))
    known = scored.where(F.abs("score") >= LEAST).toPandas()
    terms = known["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(terms)
    model = ToxicityModel(terms[order], known["score"].to_numpy(np.float32)[order])

    rows = sample.where("fold = 0").mapInArrow(
        _segment_sums(model), "label int, weight long, n_words long, sums array<double>").collect()
    by_chance = [(s, r.weight / _WHOLE) for r in rows if not r.label for s in r.sums]
    n_segments = sum(w for _, w in by_chance)
    model.decay = (n_segments + 1) / (sum(s * w for s, w in by_chance) + 1)
    model.scale = (n_segments + 1) / (sum(r.n_words * r.weight / _WHOLE for r in rows if not r.label) + 1)
    evidence = np.array([model.evidence(np.array(r.sums), r.n_words) for r in rows])
    model.slope, model.intercept = _logistic(np.log1p(evidence), np.array([r.label for r in rows], float),
                                             np.array([r.weight / _WHOLE for r in rows]))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised, weighted logistic regression (Newton steps)."""
    design, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (weight * (p - y)) + 0.01 * weights
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        weights = weights - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(weights[0]), float(weights[1])


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row ``doc_id``, ``score`` from 0 to 1, and the most toxic passage.

    Repeated rows are scored each time; an empty table gives an empty result.

    ``passage_start`` and ``passage_words`` count words; they are NULL where no
    word is toxic, as in NULL and empty texts, which get the lowest score.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence, starts, lengths = [], [], []
            for _, _, words in words_of(batch.column("text")):
                scores = model.word_scores(words)
                for first, last in zip(words.first, words.first[1:]):
                    found = maximal_segments(scores[first:last])
                    start, end, _ = max(found, key=lambda s: s[2], default=(None, None, 0))
                    evidence.append(model.evidence(np.array([s for _, _, s in found]), int(last - first)))
                    starts.append(start)
                    lengths.append(None if start is None else end - start)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.probability(np.array(evidence, float))),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
                ["doc_id", "score", "passage_start", "passage_words"])
    return texts_of(docs).mapInArrow(
        scan, "doc_id long, score double, passage_start long, passage_words long")


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from four fifths of the labelled ones."""
    tables = Tables(spark, tables_dir)
    model = fit_toxicity(tables.documents, tables.labels.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT))
    return toxicity_scores(tables.documents, model).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passage_start", "passage_words")
