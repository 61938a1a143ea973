"""Search-index documents: one JSON document per row with a stable id.

Documents are sent in batches from the executors (``foreachPartition``) to a
caller-supplied client, or written as a bulk newline-delimited file (an
action line naming index and id, then the document) when no client is
given. Because every document carries its id, a rerun replaces documents
instead of duplicating them, and Spark's task retries are harmless.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from tidewater.functions.records import iso_utc, row_json

Batch = list[tuple[str, str, str]]  # (index, doc_id, doc)


def bulk_lines(index: F.Column, doc_id: F.Column, doc: F.Column) -> F.Column:
    """The two bulk-file lines of one document."""
    action = F.to_json(F.struct(F.struct(index.alias("_index"), doc_id.alias("_id")).alias("index")))
    return F.concat_ws("\n", action, doc)


def table_documents(df: DataFrame, index: str, columns: list[str], id_col: str) -> DataFrame:
    """One document per row of ``df``: ``index, doc_id, doc``.

    Only ``columns`` enter the document. ``doc_id`` is the text of
    ``id_col``, so a rerun replaces documents. Values serialise as JSON:
    dates as ``yyyy-MM-dd``, timestamps as ISO-8601 UTC, decimals as exact
    numbers, NULL as null.
    """
    fields = []
    for c in columns:
        dtype = df.schema[c].dataType
        ref = F.col(c)
        if isinstance(dtype, TimestampType):
            ref = iso_utc(ref)
        elif isinstance(dtype, DateType):
            ref = F.date_format(ref, "yyyy-MM-dd")
        fields.append(ref.alias(c))
    return df.select(F.lit(index).alias("index"), F.col(id_col).cast("string").alias("doc_id"),
                     row_json(*fields).alias("doc"))


def index_documents(docs: DataFrame, client: Callable[[Batch], None] | None = None,
                    bulk_path: str | None = None, batch_size: int = 500,
                    file_documents: int = 200_000) -> DataFrame:
    """Index ``docs`` (columns index, doc_id, doc) and return them.

    With ``client``, each partition calls ``client(batch)`` with at most
    ``batch_size`` documents at a time. Otherwise bulk files are written to
    ``bulk_path`` (replacing previous ones), each holding at most
    ``file_documents`` documents: about 100 MB of patients. A loader may cut
    them after any even number of lines.
    """
    if client is not None:
        def send(rows: Iterable) -> None:
            batch: Batch = []
            for row in rows:
                batch.append((row["index"], row["doc_id"], row["doc"]))
                if len(batch) >= batch_size:
                    client(batch)
                    batch = []
            if batch:
                client(batch)

        docs.select("index", "doc_id", "doc").foreachPartition(send)
    elif bulk_path is not None:
        (docs.select(bulk_lines(F.col("index"), F.col("doc_id"), F.col("doc")).alias("value"))
         .write.mode("overwrite").option("maxRecordsPerFile", str(file_documents)).text(bulk_path))
    else:
        raise ValueError("give a client or a bulk_path")
    return docs


def escaped_id(*parts: F.Column) -> F.Column:
    """Parts joined by ``/`` so that different parts never give the same id.

    In all but the last one ``%`` and ``/`` become ``%25`` and ``%2F``.
    """
    escape = lambda part: F.replace(F.replace(part, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F"))
    return F.concat_ws("/", *map(escape, parts[:-1]), parts[-1])


_ACTION_START = '{"index":'


def read_bulk(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a bulk file: ``doc_id`` and its two lines, ``action`` and ``doc``.

    A record ends where a line begins with an index action, so both lines of a
    document stay together however the file is split.
    """
    records = spark.read.option("lineSep", "\n" + _ACTION_START).text(path)
    whole = F.when(F.startswith("value", F.lit(_ACTION_START)), F.col("value")).otherwise(
        F.concat(F.lit(_ACTION_START), "value"))
    lines = records.select(F.split(whole, "\n").alias("lines"))
    action = F.col("lines")[0]
    return lines.select(F.get_json_object(action, "$.index._id").alias("doc_id"), action.alias("action"),
                        F.col("lines")[1].alias("doc"))


class HttpBulkClient:
    """Posts batches to a search engine's ``_bulk`` endpoint (index action per
    document, so an existing id is replaced). Picklable for use on executors."""

    def __init__(self, url: str, timeout: float = 30.0, headers: dict[str, str] | None = None):
        self.url = url.rstrip("/") + "/_bulk"
        self.timeout = timeout
        self.headers = {"Content-Type": "application/x-ndjson", **(headers or {})}

    def __call__(self, batch: Batch) -> None:
        lines = []
        for index, doc_id, doc in batch:
            lines.append(json.dumps({"index": {"_index": index, "_id": doc_id}}))
            lines.append(doc)
        body = ("\n".join(lines) + "\n").encode("utf-8")
        req = urllib.request.Request(self.url, data=body, headers=self.headers, method="POST")
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            answer = json.loads(resp.read().decode("utf-8"))
        if answer.get("errors"):
            raise RuntimeError("bulk request reported errors")
