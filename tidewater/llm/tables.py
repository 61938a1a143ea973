"""Shared steps of the text operators: input shape and materialised tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import new_run_dir


def texts_of(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id`` and ``text`` (and ``more``) alone, a NULL text read as empty.

    Every operator starts here, so further columns of the input, whatever
    their names, never meet the operator's own.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"), *more)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once into the shared run folder and read it back.

    Used where several later steps need a result that is costly to compute
    and narrow to store. The copy survives lost executors, and the planner
    knows its true size.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
