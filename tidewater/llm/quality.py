"""Score text quality from trusted examples and unlabelled web text.

Positive-unlabelled learning needs no examples of bad text. The share of good
text among the unlabelled is estimated first; a linear model of text statistics
then minimises the non-negative estimate of the classification risk. Every
document takes part as unlabelled text: its statistics are stored once, and each
step of the fit adds them up in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.labels import fold, labelled_sample, sampled_rows
from tidewater.llm.tables import saved, texts_of
from tidewater.llm.words import Words, text_buffers
from tidewater.sources.tables import Tables

SAMPLE_DOCS = 20_000
FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.7
STEPS = 12
TOLERANCE = 0.02
DECAY = 1e-3

# Character classes whose share of a text is a feature; other bytes are letters.
CLASSES = ("\n", " ", ".,;:", "!?", "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "|", "#$%&*@^~=+<>{}[]\\/_",
           "\"'()-")
N_FEATURES = len(CLASSES) + 4
_CLASS = np.full(256, len(CLASSES), np.uint8)
for _number, _characters in enumerate(CLASSES):
    _CLASS[list(_characters.encode())] = _number


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of character classes, word length, repetition, size."""
    rows = []
    for _, _, data, offsets in text_buffers(texts):
        n, size = len(offsets) - 1, np.diff(offsets)
        doc = np.repeat(np.arange(n), size)
        shares = np.bincount(doc * (len(CLASSES) + 1) + _CLASS[data], minlength=n * (len(CLASSES) + 1))
        shares = shares.reshape(n, -1)[:, :-1] / np.maximum(size, 1)[:, None]
        words = Words(data, offsets)
        n_words = np.diff(words.first)
        owner = np.repeat(np.arange(n), n_words)
        # Three words in a row that the text holds again.
        threes = words.hashes.copy()
        threes[:-2] += words.hashes[1:-1] * np.uint64(3) + words.hashes[2:] * np.uint64(5)
        threes = threes ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(threes)
        again = np.zeros(len(threes), bool)
        again[order[1:]] = threes[order[1:]] == threes[order[:-1]]
        twice = np.zeros(len(threes), bool)
        twice[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
        per_word = 1 / np.maximum(n_words, 1)
        rows.append(np.column_stack([
            np.sqrt(shares), np.bincount(owner, again, minlength=n) * per_word,
            np.bincount(owner, twice, minlength=n) * per_word,
            np.bincount(owner, words.ends - words.starts, minlength=n) * per_word / 10, np.log1p(n_words) / 10]))
    return np.concatenate(rows) if rows else np.zeros((0, N_FEATURES))


@dataclass
class QualityModel:
    """A logistic model of standardised features and their squares."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def design(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.centre) / self.spread, -8, 8)
        return np.column_stack([x, x * x / 8, np.ones(len(x))])

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.design(features) @ self.weights, -30, 30)))


@dataclass
class Risk:
    """Mean logistic loss of texts taken for bad ones, with its first and second derivatives."""

    loss: float
    slope: np.ndarray
    curve: np.ndarray


def risk_as_bad(design: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Total loss of some texts taken for bad ones, and its derivatives."""
    score = design @ weights
    p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return np.logaddexp(0, score).sum(), design.T @ p, (design * (p * (1 - p))[:, None]).T @ design


def fit_nonnegative(positive: np.ndarray, unlabelled: Callable[[np.ndarray], Risk], prior: float, start: np.ndarray,
                    steps: int = STEPS, decay: float = DECAY) -> np.ndarray:
    """Weights that minimise the non-negative positive-unlabelled logistic risk (Newton steps).

    ``unlabelled`` gives the risk of all unlabelled texts as bad ones. That less
    the positives' share of it estimates the risk on truly bad texts. Where a
    step drives the estimate below zero the model overfits; that step is halved
    until it doesn't, and is the last one.
    """
    good = positive.mean(0)
    weights, allowed, least, limited = start, start, None, False
    for _ in range(steps):
        risk = unlabelled(weights)
        bad = risk.loss - prior * np.logaddexp(0, positive @ weights).mean()
        # A good text's loss as a good one is its loss as a bad one less its score.
        total = risk.loss - prior * good @ weights + decay * weights @ weights / 2
        if least is not None and (bad < 0 or total > least + 1e-12):
            weights, limited = (weights + allowed) / 2, limited or bad < 0
            continue
        allowed, least = weights, total
        if limited:
            break
        step = np.linalg.solve(risk.curve + decay * np.eye(len(weights)), risk.slope - prior * good + decay * weights)
        if np.abs(step).max() < TOLERANCE:
            break
        weights = weights - step
    return allowed


def prior_cuts(positive: np.ndarray) -> np.ndarray:
    """Ascending scores at which the positives and all documents are compared."""
    return np.unique(np.quantile(positive, np.linspace(0, 0.9, 91)))


def class_prior(positive: np.ndarray, cuts: np.ndarray, counts: np.ndarray) -> float:
    """Upper estimate of the share of positives among all documents.

    ``counts[i]`` documents score at least ``cuts[i - 1]`` and less than ``cuts[i]``.

    Among the texts above any threshold at most all are positive, so that share
    of the unlabelled over that of the positives bounds the prior; the lowest
    bound counts, each raised by its sampling error.
    """
    p = np.array([(positive >= c).mean() for c in cuts])
    u = counts[::-1].cumsum()[::-1][1:] / counts.sum()
    error = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(counts.sum()) + 1 / np.sqrt(len(positive)))
    best = np.argmin((u + error) / p)
    return float(np.clip(u[best] / p[best], 0.01, 0.99))


def _features(texts: DataFrame) -> DataFrame:
    """The features of each text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([_lists(text_features(batch.column("text")))], ["features"])
    return texts.select("text").mapInArrow(scan, "features array<float>")


def _lists(rows: np.ndarray) -> pa.Array:
    ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
    return pa.ListArray.from_arrays(ends, pa.array(rows.astype(np.float32).ravel()))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(-1, N_FEATURES).astype(float)


def summed(features: DataFrame, totals: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``totals``, an array of ``size`` numbers per batch, over all rows of ``features``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size)
        for batch in batches:
            found += totals(_matrix(batch))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(found)], ["place", "total"])
    found = np.zeros(size)
    for row in features.mapInArrow(scan, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        found[row.place] = row.total
    return found


def all_unlabelled(features: DataFrame, model: QualityModel, n: int) -> Callable[[np.ndarray], Risk]:
    """The risk of all ``n`` texts as bad ones, for any weights, by one pass over their features."""
    def risk(weights: np.ndarray) -> Risk:
        size = len(weights)
        flat = lambda x: np.concatenate([np.ravel(part) for part in risk_as_bad(model.design(x), weights)])
        found = summed(features, flat, 1 + size + size * size) / n
        return Risk(found[0], found[1:size + 1], found[size + 1:].reshape(size, size))
    return risk


def count_scores(features: DataFrame, model: QualityModel, cuts: np.ndarray) -> np.ndarray:
    """How many of all texts score below the first cut, between each two, and from the last on."""
    return summed(features, lambda x: np.bincount(
        np.searchsorted(cuts, model.design(x) @ model.weights, "right"), minlength=len(cuts) + 1), len(cuts) + 1)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Learn from about ``sample_docs`` good documents and, as unlabelled text, from all documents.

    Of ``labels`` only rows with ``quality`` 1 are used. Without a good example
    every text scores 0.5.
    """
    texts = texts_of(docs)
    good = labelled_sample(texts, labels.where("quality = 1"), "quality", sample_docs)
    # A labelled id may stand for many rows.
    positive = [r.features for r in _features(sampled_rows(good, sample_docs)).collect()]
    model = QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(2 * N_FEATURES + 1), 0.5)
    if not positive:
        return model
    positive = np.array(positive)
    model.centre, model.spread = positive.mean(0), positive.std(0) + 0.02
    features = saved(_features(texts), "quality-features")
    p, unlabelled = model.design(positive), all_unlabelled(features, model, features.count())
    model.weights = fit_nonnegative(p, unlabelled, model.prior, model.weights)
    cuts = prior_cuts(known := p @ model.weights)
    model.prior = class_prior(known, cuts, count_scores(features, model, cuts))
    model.weights = fit_nonnegative(p, unlabelled, model.prior, model.weights)
    return model


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per row ``doc_id`` and ``score`` from 0 to 1.

    NULL texts score as empty ones, repeated rows each time; an empty table
    gives an empty result.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(text_features(batch.column("text"))))],
                ["doc_id", "score"])
    return texts_of(docs).mapInArrow(scan, "doc_id long, score double")


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from three quarters of the labelled ones."""
    tables = Tables(spark, tables_dir)
    model = fit_quality(tables.documents, tables.labels.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT))
    return quality_scores(tables.documents, model).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
