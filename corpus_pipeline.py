"""Clean a document table and pack it for training, stage by stage.

Each stage reads what its predecessor wrote and applies one operator to all of
it; every stage but the last returns the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import benchmark_overlaps
from tidewater.llm.encoding import tokenizer_text
from tidewater.llm.line_dedup import apply_bitmaps, keep_bitmaps
from tidewater.llm.packing import TOKENIZER, packed_pieces
from tidewater.llm.simhash import near_duplicates
from tidewater.llm.tables import saved
from tidewater.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_scores
from tidewater.sources.tables import Tables


def _without(docs: DataFrame, rejected: DataFrame, job: str) -> DataFrame:
    """``docs`` less those listed in ``rejected``; rows without a doc_id stay."""
    return docs.join(saved(rejected.select("doc_id").distinct(), job), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted to all labels, doesn't reject."""
    model = fit_toxicity(docs, Tables(spark, sf_dir).labels)
    return _without(docs, toxicity_scores(docs, model).where(F.col("score") >= THRESHOLD), "toxic")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; ``n_chars`` follows the text."""
    kept = apply_bitmaps(docs, keep_bitmaps(docs))
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return kept.select(*(new.get(name, F.col("rest")[name]).alias(name) for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return _without(docs, near_duplicates(docs).where("doc_id != component_id"), "near-duplicates")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return _without(docs, benchmark_overlaps(docs, Tables(spark, sf_dir).benchmark), "contaminated")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each remaining document's place in training sequences."""
    return packed_pieces(docs, tokenizer_text(TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each result written once and read by the next."""
    docs = Tables(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
