"""One air-quality table for all countries, refreshed a country at a time.

Every refresh writes its own folder, and a state record names the refresh that
is in force for each country. Replacing a country's rows, even by none, so
touches no other country's files, and a refused refresh touches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DateType, IntegerType, LongType, StringType, StructField, StructType)

from tidewater.functions.envelope import city_elements, city_envelopes
from tidewater.operators.contracts import first_violation
from tidewater.plans.cities import CITY_ELEMENTS_CTE, load_rules
from tidewater.session import checkpointed, new_run_dir
from tidewater.sinks.versioned import JointTables
from tidewater.sources.tables import Tables

SHARED_SCHEMA = StructType([
    StructField("requested_country", StringType()),
    StructField("refreshed_on", DateType()),
    StructField("request_id", LongType()),
    StructField("pos", IntegerType()),
    StructField("city", StringType()),
    StructField("country", StringType()),
    StructField("count", IntegerType()),
    StructField("parameters", ArrayType(StringType())),
])
IN_FORCE_SCHEMA = StructType(SHARED_SCHEMA.fields[:2])


def shared_tables(spark: SparkSession, root: str) -> JointTables:
    """``rows`` of all refreshes that once held, and which refresh is ``in_force`` per country."""
    return JointTables(spark, root, {"rows": SHARED_SCHEMA}, {"in_force": IN_FORCE_SCHEMA})


def valid_refreshes(responses: DataFrame) -> DataFrame:
    """``requested_country`` and ``refreshed_on`` of the refreshes whose responses and rows are all right."""
    per_day = [F.col("requested_country"), F.col("ingest_date").alias("refreshed_on")]
    envelopes = city_envelopes(responses)
    refused = envelopes.groupBy(*per_day).agg(F.max(F.col("reason").isNotNull()).alias("refused"))
    broken = city_elements(envelopes).groupBy(*per_day).agg(
        F.max(first_violation(load_rules()).isNotNull()).alias("refused"))
    return refused.union(broken).groupBy("requested_country", "refreshed_on").agg(
        F.max("refused").alias("refused")).where("NOT refused").drop("refused")


def refresh_shared(responses: DataFrame, tables: JointTables) -> None:
    """Apply all refreshes newer than the one in force for their country, in order of their day.

    A refresh is one day's responses for one requested country (NULL is a
    country of its own). Every valid refresh replaces its country's rows, so
    only the newest valid one of each country is written. Nothing new, nothing
    written.
    """
    before = tables.read("in_force")
    newest = valid_refreshes(responses).groupBy("requested_country").agg(F.max("refreshed_on").alias("refreshed_on"))
    both = before.withColumn("new", F.lit(False)).union(newest.withColumn("new", F.lit(True)))
    # On the same day the one in force stays.
    latest = checkpointed(both.groupBy("requested_country").agg(
        F.max(F.struct("refreshed_on", ~F.col("new"))).alias("latest")).select(
        "requested_country", "latest.refreshed_on", (~F.col("latest.col2")).alias("new")))
    new = latest.where("new")
    if new.isEmpty():
        return
    wanted = new.select(F.col("requested_country").alias("asked"), F.col("refreshed_on").alias("ingest_date"))
    chosen = responses.join(F.broadcast(wanted), (F.col("params")["country"].eqNullSafe(F.col("asked")))
                            & (responses["ingest_date"] == wanted["ingest_date"]), "left_semi")
    rows = city_elements(city_envelopes(chosen)).withColumn("refreshed_on", F.col("ingest_date")).withColumn(
        "count", F.col("count").cast("int"))
    tables.commit({"rows": rows, "in_force": latest})


def shared_cities(tables: JointTables) -> DataFrame:
    """The table as it stands: of every country the rows of its refresh in force."""
    force = tables.read("in_force").select(F.col("requested_country").alias("asked"), F.col("refreshed_on").alias("day"))
    return tables.read("rows").join(force, F.col("requested_country").eqNullSafe(F.col("asked"))
                                    & (F.col("refreshed_on") == F.col("day")), "left_semi")


REFRESH_AIR_QUALITY_SHARED_SQL = CITY_ELEMENTS_CTE + """
, refused AS (SELECT requested_country, ingest_date FROM v WHERE reason IS NOT NULL
              UNION SELECT requested_country, ingest_date FROM el
              WHERE city IS NULL OR country IS NULL OR count IS NULL OR count NOT BETWEEN -2147483648 AND 2147483647),
valid AS (SELECT requested_country, max(ingest_date) AS refreshed_on FROM v
          WHERE NOT EXISTS (SELECT 1 FROM refused f WHERE f.ingest_date = v.ingest_date
                            AND f.requested_country IS NOT DISTINCT FROM v.requested_country)
          GROUP BY 1)
SELECT el.requested_country, refreshed_on, request_id, pos, city, country, CAST(count AS INTEGER) AS count, parameters
FROM el JOIN valid ON el.ingest_date = refreshed_on AND el.requested_country IS NOT DISTINCT FROM valid.requested_country
"""


def run_refresh_air_quality_shared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every landed refresh to a fresh table and return it."""
    tables = shared_tables(spark, new_run_dir(spark, "refresh_air_quality_shared"))
    refresh_shared(Tables(spark, tables_dir).city_responses, tables)
    return shared_cities(tables)
