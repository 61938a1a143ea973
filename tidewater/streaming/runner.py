"""File-stream sources and the exactly-once micro-batch runner."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.types import StructType

from tidewater.sinks.versioned import VersionedTable


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (partition folders such as
    ``ingest_date=2025-01-01`` become a column)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_id(batch: DataFrame) -> str:
    """Id of the stream a micro-batch belongs to; it lasts as long as the checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


def batch_folder(batch: DataFrame, batch_id: int) -> str:
    """The folder, below a table's own, for what one micro-batch writes."""
    return f"stream={stream_id(batch)}/batch={batch_id}"


def apply_once(table: VersionedTable, merge: Callable[[DataFrame, DataFrame, int], DataFrame]):
    """A ``foreachBatch`` function committing ``merge(current, batch, batch_id)``
    once per batch id; a replayed batch id is skipped.

    A stream with a new checkpoint reads its source from the start, so its
    first batch meets an empty table.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(batch)
        last = table.last_commit()
        continued = last is not None and last["stream"] == stream
        if continued and batch_id <= last["batch_id"]:
            return
        current = table.read() if continued else table.empty()
        table.commit(merge(current, batch, batch_id), batch_id, stream)
    return apply


class _InputRows(StreamingQueryListener):
    """Adds up the input rows of every micro-batch of one query."""

    def __init__(self):
        self.rows: dict[str, int] = {}
        self.ended: dict[str, threading.Event] = {}

    def ended_event(self, run_id: str) -> threading.Event:
        return self.ended.setdefault(run_id, threading.Event())

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        run_id = str(event.progress.runId)
        self.rows[run_id] = self.rows.get(run_id, 0) + event.progress.numInputRows

    def onQueryTerminated(self, event) -> None:
        self.ended_event(str(event.runId)).set()


def run_available(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> int:
    """Process all input available now, in micro-batches, then stop.

    ``output_mode`` is "update" for a streaming aggregation. Returns the
    number of input rows this run read (0 when the checkpoint shows
    everything was processed before).
    """
    counter, streams = _InputRows(), stream.sparkSession.streams
    streams.addListener(counter)
    query = (stream.writeStream.foreachBatch(apply)
             .outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    try:
        query.awaitTermination()
        # Events arrive in order, so the last one follows all progress.
        counter.ended_event(str(query.runId)).wait(timeout=60)
    finally:
        streams.removeListener(counter)
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return counter.rows.get(str(query.runId), 0)


def start_continuous(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str,
                     interval: str = "1 minute"):
    """Start a long-running query that applies new input every ``interval``.

    Returns the ``StreamingQuery``; stopping and restarting it with the same
    checkpoint resumes where it left off.
    """
    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval)
            .start())
