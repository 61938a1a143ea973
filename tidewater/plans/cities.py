"""Air-quality city responses: validation, loads, snapshots and exports.

Each landed response holds one page of cities for a requested country
(``params['country']``). A response is accepted when its body is a JSON
object whose ``results`` key holds an array; an empty array is accepted and
yields no rows. Result elements keep their text exactly (``007`` stays
text); ``count`` is an integer and ``parameters`` a text list.

The air-quality target table has ``id`` (dense, in (request_id, pos)
order), ``city``, ``country``, ``count`` (32-bit) and ``parameters``; city,
country and count are required.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from tidewater.functions.envelope import city_elements, city_envelopes, exact_integer
from tidewater.functions.literals import decode_array_literal, encode_array_literal
from tidewater.functions.records import iso_utc, row_json
from tidewater.operators.contracts import (INT32_MAX, INT32_MIN, LoadRejected, first_violation, refuse_if_any,
                                           violations)
from tidewater.operators.dense_ids import with_dense_id
from tidewater.operators.keyed import pick_per_key
from tidewater.session import checkpointed, new_run_dir, path_join
from tidewater.sinks.files import write_csv
from tidewater.sinks.search import escaped_id, index_documents, read_bulk
from tidewater.sinks.versioned import VersionedTable
from tidewater.sources.files import read_csv
from tidewater.sources.tables import Tables

AIR_QUALITY_SCHEMA = StructType([
    StructField("id", LongType(), False),
    StructField("city", StringType(), False),
    StructField("country", StringType(), False),
    StructField("count", IntegerType(), False),
    StructField("parameters", ArrayType(StringType()), True),
])
SNAPSHOT_SCHEMA = StructType([
    StructField("country", StringType()),
    StructField("city", StringType()),
    StructField("count", LongType()),
    StructField("parameters", ArrayType(StringType())),
    StructField("fetched_at", TimestampType()),
    StructField("request_id", LongType()),
    StructField("pos", IntegerType()),
])
SNAPSHOT_COLUMNS = ["country", "city", "count", "parameters", "fetched_at", "request_id"]
STAGING_SCHEMA = StructType([
    StructField("city", StringType()),
    StructField("country", StringType()),
    StructField("count", LongType()),
    StructField("parameters_literal", StringType()),
])


def load_rules():
    """Column rules of the air-quality table, in reporting order."""
    count = F.col("exact_count")
    return [
        ("city_null", F.col("city").isNull()),
        ("country_null", F.col("country").isNull()),
        ("count_null", count.isNull()),
        ("count_range", count.isNotNull() & ((count < INT32_MIN) | (count > INT32_MAX))),
    ]


# ------------------------------------------------------------------ reference SQL
CITY_ELEMENTS_CTE = """
WITH r AS (SELECT DISTINCT request_id, ingest_date, fetched_at, params['country'] AS requested_country, body
           FROM city_responses),
v AS (SELECT *, CASE WHEN body IS NULL THEN 'null_body'
       WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'invalid_json'
       WHEN json_type(body, '$.results') IS NULL THEN 'no_results'
       WHEN json_type(body, '$.results') <> 'ARRAY' THEN 'null_results' END AS reason,
      CASE WHEN json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
           THEN CAST(json_array_length(body, '$.results') AS INTEGER) END AS n_results
      FROM r),
p AS (SELECT request_id, ingest_date, fetched_at, requested_country, body,
             CAST(unnest(range(n_results)) AS INTEGER) AS pos
      FROM v WHERE reason IS NULL),
el0 AS (SELECT request_id, ingest_date, fetched_at, requested_country, pos,
               json_extract(body, '$.results[' || pos || ']') AS e FROM p),
el AS (SELECT request_id, ingest_date, fetched_at, requested_country, pos,
              json_extract_string(e, '$.city') AS city,
              json_extract_string(e, '$.country') AS country,
              TRY_CAST(json_extract_string(e, '$.count') AS BIGINT) AS count,
              CAST(json_extract(e, '$.parameters') AS VARCHAR[]) AS parameters
       FROM el0),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country, city
             ORDER BY fetched_at DESC, request_id DESC, pos DESC) AS rn
           FROM el WHERE city IS NOT NULL AND country IS NOT NULL) WHERE rn = 1)
"""


# ------------------------------------------------------------------ envelope and elements

def city_envelope_check(responses: DataFrame) -> DataFrame:
    env = city_envelopes(responses, keep_results=False)
    return env.select("request_id", "ingest_date",
                      F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("verdict"),
                      "reason", "n_results")


CITY_ENVELOPE_CHECK_SQL = CITY_ELEMENTS_CTE + """
SELECT request_id, ingest_date, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS verdict,
       reason, n_results FROM v
"""


def run_city_envelope_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_envelope_check(Tables(spark, tables_dir).city_responses)


def city_records(responses: DataFrame) -> DataFrame:
    """Result elements of accepted responses, deduplicated by (request_id, pos)."""
    return city_elements(city_envelopes(responses))


def city_records_explode(responses: DataFrame) -> DataFrame:
    return city_records(responses).select(
        "request_id", "pos", "requested_country", "city", "country", "count", "parameters")


CITY_RECORDS_EXPLODE_SQL = CITY_ELEMENTS_CTE + """
SELECT request_id, pos, requested_country, city, country, count, parameters FROM el
"""


def run_city_records_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_records_explode(Tables(spark, tables_dir).city_responses)


def city_load_contract(responses: DataFrame) -> DataFrame:
    return city_records(responses).select("request_id", "pos", violations(load_rules()).alias("violations"))


CITY_LOAD_CONTRACT_SQL = CITY_ELEMENTS_CTE + """
SELECT request_id, pos, list_filter([
  CASE WHEN city IS NULL THEN 'city_null' END, CASE WHEN country IS NULL THEN 'country_null' END,
  CASE WHEN count IS NULL THEN 'count_null' END,
  CASE WHEN count < -2147483648 OR count > 2147483647 THEN 'count_range' END],
  lambda x: x IS NOT NULL) AS violations
FROM el
"""


def run_city_load_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_load_contract(Tables(spark, tables_dir).city_responses)


def city_quarantine(responses: DataFrame) -> DataFrame:
    """Rejected responses (pos NULL) and unloadable elements, each with its reason.

    One pass: an outer explode gives rejected responses a single row with a
    NULL position, and element rules apply to the exploded rows.
    """
    env = city_envelopes(responses)
    rows = env.select("request_id", F.col("reason").alias("__env"),
                      F.posexplode_outer("results").alias("pos", "__el"))
    el = F.col("__el")
    fields = rows.select(
        "request_id", F.col("pos").cast("int").alias("pos"), "__env",
        F.try_variant_get(el, "$.city", "string").alias("city"),
        F.try_variant_get(el, "$.country", "string").alias("country"),
        exact_integer(el, "$.count").alias("exact_count"))
    reason = F.coalesce(F.col("__env"), F.when(F.col("pos").isNotNull(), first_violation(load_rules())))
    return (fields.select("request_id", "pos", reason.alias("reason"))
            .where(F.col("reason").isNotNull()).distinct())


CITY_QUARANTINE_SQL = CITY_ELEMENTS_CTE + """
SELECT request_id, CAST(NULL AS INTEGER) AS pos, reason FROM v WHERE reason IS NOT NULL
UNION ALL
SELECT request_id, pos, CASE WHEN city IS NULL THEN 'city_null' WHEN country IS NULL THEN 'country_null'
  WHEN count IS NULL THEN 'count_null' ELSE 'count_range' END
FROM el WHERE city IS NULL OR country IS NULL OR count IS NULL
   OR count < -2147483648 OR count > 2147483647
"""


def run_city_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table and return it."""
    out = new_run_dir(spark, "city_quarantine")
    city_quarantine(Tables(spark, tables_dir).city_responses).write.parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------------ full refresh

def air_quality_candidates(responses: DataFrame, country: str) -> DataFrame:
    """Elements of accepted responses requested for ``country`` (the filter
    runs before any body is parsed)."""
    wanted = responses.where(F.col("params").getItem("country") == F.lit(country))
    return city_elements(city_envelopes(wanted))


def refresh_air_quality(spark: SparkSession, responses: DataFrame, table: VersionedTable,
                        quarantine_path: str, country: str = "PT", strict: bool = False) -> DataFrame:
    """Fully replace the air-quality table from accepted responses for ``country``.

    The candidates are landed (checkpointed) and validated before anything
    is replaced. Rows breaking a column rule go to ``quarantine_path`` with
    their reason; with ``strict`` any such row also raises :class:`LoadRejected`
    and the previous version stays in force. Loaded rows get ids 1, 2, ...
    in (request_id, pos) order, so a rerun reproduces rows and ids.
    """
    candidates = checkpointed(air_quality_candidates(responses, country).withColumn(
        "reason", first_violation(load_rules())))
    bad = candidates.where(F.col("reason").isNotNull())
    bad = bad.select("request_id", "pos", "reason")
    if strict:
        refuse_if_any(bad, "rows that break the column rules", quarantine_path)
    else:
        bad.write.mode("overwrite").parquet(quarantine_path)
    good = candidates.where(F.col("reason").isNull()).select(
        "request_id", "pos", "city", "country", F.col("count").cast("int").alias("count"), "parameters")
    numbered = with_dense_id(good, ["request_id", "pos"]).select(*AIR_QUALITY_SCHEMA.fieldNames())
    last = table.last_batch_id()
    table.commit(numbered, 0 if last is None else last + 1)
    return table.read()


REFRESH_AIR_QUALITY_SQL = CITY_ELEMENTS_CTE + """
SELECT row_number() OVER (ORDER BY request_id, pos) AS id, city, country, CAST(count AS INTEGER) AS count,
       parameters
FROM el WHERE requested_country = 'PT' AND city IS NOT NULL AND country IS NOT NULL AND count IS NOT NULL
  AND count BETWEEN -2147483648 AND 2147483647
"""

REFRESH_AIR_QUALITY_STRICT_SQL = CITY_ELEMENTS_CTE + """
, c AS (SELECT * FROM el WHERE requested_country = 'PT')
SELECT row_number() OVER (ORDER BY request_id, pos) AS id, city, country, CAST(count AS INTEGER) AS count,
       parameters
FROM c WHERE NOT EXISTS (SELECT 1 FROM c WHERE city IS NULL OR country IS NULL OR count IS NULL
                         OR count NOT BETWEEN -2147483648 AND 2147483647)
"""


def run_refresh_air_quality(spark: SparkSession, tables_dir: str, country: str = "PT") -> DataFrame:
    root = new_run_dir(spark, "refresh_air_quality")
    table = VersionedTable(spark, path_join(root, "air_quality"), AIR_QUALITY_SCHEMA)
    return refresh_air_quality(spark, Tables(spark, tables_dir).city_responses, table,
                               path_join(root, "quarantine"), country)


def run_refresh_air_quality_strict(spark: SparkSession, tables_dir: str, country: str = "PT") -> DataFrame:
    """Strict refresh into a fresh table; on refusal the (empty) previous
    version is returned unchanged."""
    root = new_run_dir(spark, "refresh_air_quality_strict")
    table = VersionedTable(spark, path_join(root, "air_quality"), AIR_QUALITY_SCHEMA)
    try:
        return refresh_air_quality(spark, Tables(spark, tables_dir).city_responses, table,
                                   path_join(root, "quarantine"), country, strict=True)
    except LoadRejected:
        return table.read()


# ------------------------------------------------------------------ array literals and staging

def parameters_literal_encode(responses: DataFrame) -> DataFrame:
    return city_records(responses).select(
        "request_id", "pos", encode_array_literal(F.col("parameters")).alias("parameters_literal"))


PARAMETERS_LITERAL_ENCODE_SQL = CITY_ELEMENTS_CTE + """
SELECT request_id, pos,
  CASE WHEN parameters IS NULL THEN NULL ELSE '{' || array_to_string(list_transform(parameters,
    lambda x: coalesce('"' || replace(replace(x, '\\', '\\\\'), '"', '\\"') || '"', 'NULL')), ',') || '}'
  END AS parameters_literal
FROM el
"""


def run_parameters_literal_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parameters_literal_encode(Tables(spark, tables_dir).city_responses)


def parameters_literal_decode(literals: DataFrame) -> DataFrame:
    """``request_id, pos, parameters_literal`` to ``request_id, pos, parameters``."""
    return literals.select("request_id", "pos",
                           decode_array_literal(F.col("parameters_literal")).alias("parameters"))


PARAMETERS_LITERAL_DECODE_SQL = CITY_ELEMENTS_CTE + """
SELECT request_id, pos, parameters FROM el
"""


def staged_city_rows(responses: DataFrame) -> DataFrame:
    """Loadable staging rows: elements with city, country and count present."""
    return (city_records(responses)
            .where(F.col("city").isNotNull() & F.col("country").isNotNull() & F.col("count").isNotNull())
            .select("city", "country", "count", "parameters"))


def write_city_staging(rows: DataFrame, path: str) -> None:
    """Headerless ``city;country;count;parameters`` with array literals."""
    write_csv(rows.select("city", "country", "count",
                          encode_array_literal(F.col("parameters")).alias("parameters_literal")),
              path, header=False, sep=";")


def read_city_staging(spark: SparkSession, path: str) -> DataFrame:
    staged = read_csv(spark, path, STAGING_SCHEMA, header=False, sep=";")
    return staged.select("city", "country", "count",
                         decode_array_literal(F.col("parameters_literal")).alias("parameters"))


CITY_STAGING_ROUNDTRIP_SQL = CITY_ELEMENTS_CTE + """
SELECT city, country, count, parameters FROM el
WHERE city IS NOT NULL AND country IS NOT NULL AND count IS NOT NULL
"""


def run_city_staging_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "city_staging")
    write_city_staging(staged_city_rows(Tables(spark, tables_dir).city_responses), out)
    return read_city_staging(spark, out)


def load_staged_cities(spark: SparkSession, staging: str, table: VersionedTable, rejects_path: str) -> DataFrame:
    """Replace the air-quality table with the rows of a headerless staging file.

    Lines are read by position; one that lacks or adds a field fails the read.
    Rows that break a column rule raise :class:`LoadRejected`. In both cases
    the table keeps its version. A file written in parallel has no line
    order, so ids follow (country, city, count, parameters); rows equal in all
    four are interchangeable.
    """
    staged = read_city_staging(spark, staging).withColumn("exact_count", F.col("count"))
    checked = checkpointed(staged.withColumn("reason", first_violation(load_rules())))
    bad = checked.where(F.col("reason").isNotNull()).drop("exact_count")
    refuse_if_any(bad, "staged rows that break the column rules", rejects_path)
    rows = checked.select("city", "country", F.col("count").cast("int").alias("count"), "parameters")
    last = table.last_batch_id()
    table.commit(with_dense_id(rows, ["country", "city", "count", "parameters"]), 0 if last is None else last + 1)
    return table.read()


AIR_QUALITY_STAGING_LOAD_SQL = CITY_ELEMENTS_CTE + """
SELECT row_number() OVER (ORDER BY country, city, count, parameters NULLS FIRST) AS id, city, country,
       CAST(count AS INTEGER) AS count, parameters
FROM el WHERE city IS NOT NULL AND country IS NOT NULL AND count BETWEEN -2147483648 AND 2147483647
"""


def run_air_quality_staging_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage all loadable city rows, then load the file into a fresh table."""
    root = new_run_dir(spark, "air_quality_staging_load")
    staging = path_join(root, "staging")
    rows = staged_city_rows(Tables(spark, tables_dir).city_responses)
    write_city_staging(rows.where(F.col("count").between(INT32_MIN, INT32_MAX)), staging)
    table = VersionedTable(spark, path_join(root, "air_quality"), AIR_QUALITY_SCHEMA)
    return load_staged_cities(spark, staging, table, path_join(root, "rejects"))


# ------------------------------------------------------------------ snapshots

def city_observations(responses: DataFrame) -> DataFrame:
    return (city_records(responses)
            .where(F.col("city").isNotNull() & F.col("country").isNotNull())
            .select("country", "city", "count", "parameters", "fetched_at", "request_id", "pos"))


def latest_per_city(observations: DataFrame) -> DataFrame:
    """One row per (country, city): the greatest (fetched_at, request_id, pos).

    ``max_by`` reduces each partition before the shuffle, so a city observed
    in a large share of pages does not load one task with all of them.
    """
    return pick_per_key(observations, ["country", "city"], ["fetched_at", "request_id", "pos"],
                        ["count", "parameters", "fetched_at", "request_id", "pos"], latest=True)


def upsert_snapshot(table: VersionedTable, updates: DataFrame, batch_id: int) -> None:
    """Merge ``updates`` into the snapshot, the later observation winning per
    key. Re-applying the same updates leaves the table unchanged."""
    merged = latest_per_city(table.read().unionByName(updates.select(*SNAPSHOT_SCHEMA.fieldNames())))
    table.commit(merged, batch_id)


def city_latest_snapshot(responses: DataFrame) -> DataFrame:
    return latest_per_city(city_observations(responses)).select(*SNAPSHOT_COLUMNS)


CITY_LATEST_SNAPSHOT_SQL = CITY_ELEMENTS_CTE + """
SELECT country, city, count, parameters, fetched_at, request_id FROM latest
"""


def run_city_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all observations into a snapshot table and return its rows."""
    table = VersionedTable(spark, path_join(new_run_dir(spark, "city_snapshot"), "snapshot"), SNAPSHOT_SCHEMA)
    updates = latest_per_city(city_observations(Tables(spark, tables_dir).city_responses))
    upsert_snapshot(table, updates, 0)
    return table.read().select(*SNAPSHOT_COLUMNS)


def snapshot_documents(snapshot: DataFrame, index: str = "air_quality", doc_id: Column | None = None) -> DataFrame:
    """Search documents of the snapshot: compact JSON body, id ``country/city`` unless another is given."""
    doc = row_json(F.col("city"), F.col("country"), F.col("count"), F.col("parameters"),
                   iso_utc(F.col("fetched_at")).alias("fetched_at"))
    return snapshot.select(F.lit(index).alias("index"),
                           (F.concat_ws("/", F.col("country"), F.col("city")) if doc_id is None else doc_id)
                           .alias("doc_id"), doc.alias("doc"))


def run_index_city_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the snapshot's bulk document file and return the documents."""
    out = new_run_dir(spark, "index_city_snapshots")
    docs = checkpointed(snapshot_documents(city_latest_snapshot(Tables(spark, tables_dir).city_responses)))
    index_documents(docs, bulk_path=out)
    return docs


INDEX_CITY_SNAPSHOTS_BULK_SQL = CITY_ELEMENTS_CTE + """
, d AS (SELECT replace(replace(country, '%', '%25'), '/', '%2F') || '/' || city AS doc_id,
               CAST(to_json(city) AS VARCHAR) AS city, CAST(to_json(country) AS VARCHAR) AS country,
               coalesce(CAST(count AS VARCHAR), 'null') AS count,
               coalesce(CAST(to_json(parameters) AS VARCHAR), 'null') AS parameters,
               strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS fetched_at
        FROM latest)
SELECT doc_id, '{"index":{"_index":"air_quality","_id":' || CAST(to_json(doc_id) AS VARCHAR) || '}}' AS action,
       '{"city":' || city || ',"country":' || country || ',"count":' || count || ',"parameters":' || parameters
       || ',"fetched_at":"' || fetched_at || '"}' AS doc
FROM d
"""


def run_index_city_snapshots_bulk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the snapshot as a bulk file whose ids no two cities share, and read it back."""
    out = new_run_dir(spark, "index_city_snapshots_bulk")
    docs = snapshot_documents(city_latest_snapshot(Tables(spark, tables_dir).city_responses),
                              doc_id=escaped_id(F.col("country"), F.col("city")))
    index_documents(docs, bulk_path=out)
    return read_bulk(spark, out)


# ------------------------------------------------------------------ coverage and checks

def city_parameter_coverage(responses: DataFrame) -> DataFrame:
    """Distinct cities per (requested country, parameter); a parameter listed
    twice by one element counts once."""
    rows = city_records(responses).where(F.col("city").isNotNull())
    per = rows.select(F.col("requested_country").alias("country"), "city",
                      F.explode(F.array_distinct("parameters")).alias("parameter"))
    return per.groupBy("country", "parameter").agg(F.count_distinct("city").alias("n_cities"))


CITY_PARAMETER_COVERAGE_SQL = CITY_ELEMENTS_CTE + """
SELECT country, parameter, count(DISTINCT city) AS n_cities FROM (
  SELECT requested_country AS country, city, unnest(list_distinct(parameters)) AS parameter
  FROM el WHERE city IS NOT NULL)
GROUP BY 1, 2
"""


def run_city_parameter_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_parameter_coverage(Tables(spark, tables_dir).city_responses)


def city_country_mismatch(responses: DataFrame, countries: DataFrame) -> DataFrame:
    """Elements whose country is NULL, differs from the requested one, or is
    not a known ISO code."""
    iso = countries.select(F.col("iso").alias("__iso")).distinct()
    rows = city_records(responses)
    tagged = rows.join(iso, rows["country"] == iso["__iso"], "left").withColumn(
        "known", F.col("__iso").isNotNull())
    return (tagged.where(F.col("country").isNull()
                         | ~F.col("country").eqNullSafe(F.col("requested_country"))
                         | ~F.col("known"))
            .select("request_id", "pos", "country", "requested_country", "known"))


CITY_COUNTRY_MISMATCH_SQL = CITY_ELEMENTS_CTE + """
SELECT request_id, pos, country, requested_country,
       coalesce(country IN (SELECT iso FROM country_info), false) AS known
FROM el
WHERE country IS NULL OR country IS DISTINCT FROM requested_country
   OR NOT coalesce(country IN (SELECT iso FROM country_info), false)
"""


def run_city_country_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return city_country_mismatch(t.city_responses, t.country_info)


def approx_count_quantiles_by_country(responses: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per requested country: exact number of non-null counts, and their
    approximate median and 90th percentile.

    The rank error is at most n/accuracy (0.1% of the group at the default,
    ten times inside a 1% tolerance); the summary kept per group and task
    grows with accuracy, not with the data, so it stays small for every
    country at once.
    """
    vals = city_records(responses).where(F.col("count").isNotNull())
    q = F.percentile_approx("count", [0.5, 0.9], accuracy)
    return (vals.groupBy(F.col("requested_country").alias("country"))
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
            .select("country", "n_values", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def run_approx_count_quantiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_count_quantiles_by_country(Tables(spark, tables_dir).city_responses)
