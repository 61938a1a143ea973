"""The streaming jobs: disease counts, run gates, city snapshot, user catch-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, MapType,
                               StringType, StructField, StructType, TimestampType)

from tidewater.functions.envelope import USER_COLUMNS, accepted_users, user_envelopes
from tidewater.operators.keyed import pick_per_key
from tidewater.plans import cities, models
from tidewater.plans.users import ARRIVAL, QUARANTINE_SCHEMA, USER_VERDICTS_CTE
from tidewater.session import checkpointed, new_run_dir, path_join
from tidewater.sinks.batches import BatchTable
from tidewater.sinks.versioned import VersionedTable
from tidewater.sources.tables import Tables
from tidewater.streaming.runner import apply_once, batch_folder, file_stream, run_available

DISEASE_COUNT_SCHEMA = StructType([
    StructField("disease_id", LongType()),
    StructField("disease_name", StringType()),
    StructField("n_links", LongType()),
])
RUN_LABEL_SCHEMA = StructType([StructField("run_id", LongType()), StructField("passed", BooleanType())])
USER_STATE_SCHEMA = StructType(
    [StructField(c, StringType()) for c in USER_COLUMNS]
    + [StructField("ingest_date", DateType()), StructField("fetched_at", TimestampType()),
       StructField("request_id", LongType())])


# ------------------------------------------------------------------ disease counts

def upsert_by_key(key: str):
    """Merge function replacing the rows of the keys present in the batch
    (a NULL key is a key like any other). Re-applying a batch changes nothing."""
    def merge(current: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        kept = current.join(batch.select(F.col(key).alias("__k")),
                            current[key].eqNullSafe(F.col("__k")), "left_anti")
        return kept.unionByName(batch.select(*current.columns))
    return merge


def disease_link_totals(links: DataFrame, diseases: DataFrame) -> DataFrame:
    """Running link totals per disease as a stateful streaming aggregation.

    The stream of links is joined with the static disease table (unknown and
    NULL ids fall into one NULL group) and counted per disease; the state
    store in the checkpoint holds one count per disease, a set bounded by the
    disease table, so no watermark is needed and late links are never lost.
    """
    d = diseases.select(F.col("id").alias("__id"), F.col("name").alias("disease_name"))
    joined = links.join(d, links["disease_id"] == d["__id"], "left")
    return joined.groupBy(F.col("__id").alias("disease_id"), "disease_name").agg(
        F.count(F.lit(1)).alias("n_links"))


def stream_disease_counts(spark: SparkSession, source: str, diseases: DataFrame, table_root: str,
                          checkpoint: str,
                          max_files_per_trigger: int | None = None) -> VersionedTable:
    """Keep per-disease link totals for the Parquet files under ``source``.

    The aggregation runs in update mode: each micro-batch emits the new
    totals of the diseases it touched, which are upserted into the table at
    ``table_root``. ``checkpoint`` holds the files read and the aggregation
    state, so a rerun reads only new files and continues the totals.
    """
    table = VersionedTable(spark, table_root, DISEASE_COUNT_SCHEMA)
    schema = StructType([StructField("patient_id", LongType()), StructField("disease_id", LongType())])
    stream = file_stream(spark, source, schema, max_files_per_trigger)
    totals = disease_link_totals(stream, diseases)
    table.rows_read = run_available(totals, apply_once(table, upsert_by_key("disease_id")), checkpoint,
                                    output_mode="update")
    return table


DISEASE_COUNTS_STREAMING_SQL = """
SELECT d.id AS disease_id, d.name AS disease_name, count(*) AS n_links
FROM patient_disease pd LEFT JOIN disease d ON d.id = pd.disease_id
GROUP BY d.id, d.name
"""


def run_disease_counts_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the link table of ``tables_dir`` into per-disease totals."""
    t = Tables(spark, tables_dir)
    root = new_run_dir(spark, "disease_counts_streaming")
    table = stream_disease_counts(spark, t.stream_path("patient_disease"), t.disease,
                                  path_join(root, "counts"), path_join(root, "checkpoint"))
    return table.read()


# ------------------------------------------------------------------ run gates

def any_passed(flags: DataFrame) -> DataFrame:
    """Once accurate, a run is always accurate."""
    return flags.groupBy("run_id").agg(F.max("passed").alias("passed"))


def labels_of(table: BatchTable) -> DataFrame:
    return table.read().select(
        "run_id", F.when(F.col("passed"), models.ACCURATE).otherwise(models.INACCURATE).alias("label"))


def stream_run_labels(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                      threshold: float = 0.5,
                      max_files_per_trigger: int | None = None) -> BatchTable:
    """Add the pass flags of the runs in the files under ``source`` to the
    table at ``table_root`` (read them with :func:`labels_of`)."""
    table = BatchTable(spark, table_root, RUN_LABEL_SCHEMA, any_passed)

    def apply(batch: DataFrame, batch_id: int) -> None:
        flags = batch.select("run_id", models.passes(F.col("accuracy"), threshold).alias("passed"))
        table.write(any_passed(flags), batch_folder(batch, batch_id))

    schema = StructType([StructField("run_id", LongType()), StructField("accuracy", DoubleType())])
    table.rows_read = run_available(file_stream(spark, source, schema, max_files_per_trigger), apply, checkpoint)
    return table


def run_gate_runs_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "gate_runs_streaming")
    table = stream_run_labels(spark, Tables(spark, tables_dir).stream_path("model_scores"),
                              path_join(root, "labels"), path_join(root, "checkpoint"))
    return labels_of(table)


# ------------------------------------------------------------------ city snapshot

def stream_city_snapshot(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> BatchTable:
    """Add the latest observation per (country, city) of the responses in the
    files under ``source`` to the table at ``table_root``."""
    table = BatchTable(spark, table_root, cities.SNAPSHOT_SCHEMA, cities.latest_per_city)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.write(cities.latest_per_city(cities.city_observations(batch)), batch_folder(batch, batch_id))

    schema = StructType([
        StructField("request_id", LongType()), StructField("ingest_date", DateType()),
        StructField("fetched_at", TimestampType()),
        StructField("params", MapType(StringType(), StringType())),
        StructField("status", IntegerType()), StructField("body", StringType())])
    table.rows_read = run_available(file_stream(spark, source, schema, max_files_per_trigger), apply, checkpoint)
    return table


def run_city_refresh_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "city_refresh_streaming")
    table = stream_city_snapshot(spark, Tables(spark, tables_dir).stream_path("city_responses"),
                                 path_join(root, "snapshot"), path_join(root, "checkpoint"))
    return table.read().select(*cities.SNAPSHOT_COLUMNS)


# ------------------------------------------------------------------ user catch-up

def land_by_ingest_date(responses: DataFrame, landing: str, num_partitions: int | None = None) -> None:
    """Land responses in one folder per ingest date (``ingest_date=YYYY-MM-DD``).

    Range partitioning on (ingest_date, request_id) gives each task a
    contiguous slice of days, so a folder is written by few tasks, while a
    day holding a large share of the rows is still split across tasks.
    """
    spark = responses.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (responses.repartitionByRange(parts, "ingest_date", "request_id")
     .write.mode("append").partitionBy("ingest_date").parquet(landing))


def first_users(accepted: DataFrame) -> DataFrame:
    """Per email the earliest accepted response in arrival order."""
    return pick_per_key(accepted, ["email"], ARRIVAL, USER_STATE_SCHEMA.fieldNames())


RESPONSE_SCHEMA = StructType([
    StructField("request_id", LongType()), StructField("fetched_at", TimestampType()),
    StructField("status", IntegerType()), StructField("body", StringType()),
    StructField("ingest_date", DateType())])


def stream_users_catchup(spark: SparkSession, landing: str, table_root: str, quarantine_root: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> BatchTable:
    """Ingest date folders under ``landing`` into the users table, keeping the
    earliest accepted response per email. Rejected responses of each batch go
    to a folder of their own under ``quarantine_root``."""
    table = BatchTable(spark, table_root, USER_STATE_SCHEMA, first_users)

    def apply(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(batch, batch_id)
        env = checkpointed(user_envelopes(batch, keep_body=True))
        rejected = env.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())
        rejected.write.mode("overwrite").parquet(path_join(quarantine_root, folder))
        table.write(first_users(accepted_users(env)), folder)

    stream = file_stream(spark, landing, RESPONSE_SCHEMA, max_files_per_trigger)
    table.rows_read = run_available(stream, apply, checkpoint)
    return table


INGEST_USERS_CATCHUP_SQL = USER_VERDICTS_CTE + """
SELECT first_name, last_name, country, username, password, email FROM firsts
"""


def run_ingest_users_catchup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the responses by ingest date, then ingest them as a stream into an
    empty users target; return the target."""
    root = new_run_dir(spark, "ingest_users_catchup")
    landing = path_join(root, "landing")
    land_by_ingest_date(Tables(spark, tables_dir).user_responses, landing)
    table = stream_users_catchup(spark, landing, path_join(root, "users"), path_join(root, "quarantine"),
                                 path_join(root, "checkpoint"))
    return table.read().select(*USER_COLUMNS)
