"""Landing audit: what arrived per API and ingest day, and how much of it loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.envelope import city_envelopes, user_envelopes
from tidewater.functions.records import utc_date
from tidewater.sources.tables import Tables


def landing_audit(responses: DataFrame, envelopes: DataFrame, source: str) -> DataFrame:
    """Per ingest day: landed rows, distinct requests, repeated landings,
    late requests (landed after the UTC day they were fetched) and rejected
    requests.

    Landing counts come from the narrow key columns without parsing; the
    rejection count comes from the classified envelopes. Both are reduced to
    one row per day before they are joined.
    """
    per_request = (responses.groupBy("request_id", "ingest_date", "fetched_at")
                   .agg(F.count(F.lit(1)).alias("copies")))
    landed = per_request.groupBy("ingest_date").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_requests"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("n_repeated_rows"),
        F.count(F.when(F.col("ingest_date") > utc_date(F.col("fetched_at")), 1)).alias("n_late"))
    rejected = (envelopes.where(F.col("reason").isNotNull()).groupBy("ingest_date")
                .agg(F.count(F.lit(1)).alias("n_rejected")))
    return (landed.join(rejected, "ingest_date", "left")
            .select(F.lit(source).alias("source"), "ingest_date", "n_rows", "n_requests", "n_repeated_rows",
                    "n_late", F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected")))


def response_landing_audit(user_responses: DataFrame, city_responses: DataFrame) -> DataFrame:
    users = landing_audit(user_responses, user_envelopes(user_responses), "users")
    cities = landing_audit(city_responses, city_envelopes(city_responses, keep_results=False), "cities")
    return users.unionByName(cities)


def _audit_sql(table: str, source: str, reason_sql: str) -> str:
    return f"""
SELECT '{source}' AS source, r.ingest_date, sum(r.copies) AS n_rows, count(*) AS n_requests,
       sum(r.copies - 1) AS n_repeated_rows,
       count(*) FILTER (WHERE r.ingest_date > CAST(r.fetched_at AT TIME ZONE 'UTC' AS DATE)) AS n_late,
       count(*) FILTER (WHERE {reason_sql}) AS n_rejected
FROM (SELECT request_id, ingest_date, fetched_at, any_value(body) AS body, count(*) AS copies
      FROM {table} GROUP BY request_id, ingest_date, fetched_at) r
GROUP BY r.ingest_date"""


_ENVELOPE_CASES = ("WHEN r.body IS NULL THEN true WHEN NOT json_valid(r.body) THEN true "
                   "WHEN json_type(r.body) <> 'OBJECT' THEN true "
                   "WHEN json_type(r.body, '$.results') IS NULL THEN true "
                   "WHEN json_type(r.body, '$.results') <> 'ARRAY' THEN true ")
_REJECTED_ENVELOPE = "CASE " + _ENVELOPE_CASES + "ELSE false END"
_REJECTED_USER = ("CASE " + _ENVELOPE_CASES + "WHEN json_array_length(r.body, '$.results') = 0 THEN true "
                  + "".join(f"WHEN json_extract_string(r.body, '$.results[0].{path}') IS NULL THEN true "
                            for path in ("name.first", "name.last", "location.country", "login.username",
                                         "login.password", "email"))
                  + "ELSE false END")

RESPONSE_LANDING_AUDIT_SQL = (_audit_sql("user_responses", "users", _REJECTED_USER) + "\nUNION ALL"
                              + _audit_sql("city_responses", "cities", _REJECTED_ENVELOPE) + "\n")


def run_response_landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return response_landing_audit(t.user_responses, t.city_responses)
