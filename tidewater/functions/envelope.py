"""Parse landed API responses and classify each envelope.

A landed response is ``(request_id, ingest_date, fetched_at, status, body)``;
repeats of a request are identical rows. Each body is parsed once into a
VARIANT (``try_parse_json``, NULL when the text is not valid JSON); fields are
then read from the binary variant by path, so no body is parsed twice and a
type mismatch in one field leaves only that field NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.contracts import first_violation

# Target column, and its path inside the first result of a user response.
USER_FIELDS = [
    ("first_name", "name.first"),
    ("last_name", "name.last"),
    ("country", "location.country"),
    ("username", "login.username"),
    ("password", "login.password"),
    ("email", "email"),
]
USER_COLUMNS = [name for name, _ in USER_FIELDS]

# Rejection reasons in the order they are tested.
ENVELOPE_REASONS = ["null_body", "invalid_json", "no_results", "null_results"]
USER_REASONS = ENVELOPE_REASONS + ["empty_results", "missing_field"]


# The parser stops after the first value of a text. So a body is parsed as the
# first element of an array whose second and last one is this marker.
_MARKER = "end of body"


def parse_body(body: Column) -> Column:
    """The body and the marker as one VARIANT array; NULL if that is no JSON."""
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_MARKER}"]')))


def _whole(doc: Column) -> Column:
    """Whether the parsed array holds one body and nothing beside it."""
    last = F.try_variant_get(doc, "$[1]", "string")
    return F.coalesce(last == _MARKER, F.lit(False)) & F.try_variant_get(doc, "$[2]", "variant").isNull()


def _is_object(doc: Column) -> Column:
    """Whether the body is a JSON object; only asked where it has no results, which needs one."""
    return F.schema_of_variant(F.try_variant_get(doc, "$[0]", "variant")).startswith("OBJECT")


def _accept_repeated_keys(responses: DataFrame) -> DataFrame:
    """JSON allows an object to repeat a key; Spark's VARIANT does so on request."""
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return responses


def exact_integer(value: Column, path: str) -> Column:
    """An integer field of a VARIANT as DECIMAL(38,0); NULL for any other value.

    Fractions and booleans are no integers. Integers beyond 64 bits keep their
    value; those with more than 38 digits become the largest number of 38
    digits, with their sign, so that range checks see them.
    """
    text = F.try_variant_get(value, path, "string")
    digits = F.char_length(F.regexp_replace(text, "^[+-]?0*", ""))
    # The parser turns long integers into floating-point numbers, which have no fraction at that size.
    size = F.try_variant_get(value, path, "double")
    most = lambda sign: F.lit(sign + "9" * 38).cast("decimal(38,0)")
    return (F.when(text.rlike(r"^[+-]?[0-9]+$") & (digits <= 38), text.cast("decimal(38,0)"))
            .when(size >= 1e38, most("")).when(size <= -1e38, most("-")))


def _envelope_rules(body: Column, doc: Column, results: Column, results_array: Column):
    return [
        ("null_body", body.isNull()),
        ("invalid_json", ~_whole(doc) | (results.isNull() & ~_is_object(doc))),
        ("no_results", results.isNull()),
        ("null_results", F.is_variant_null(results) | results_array.isNull()),
    ]


def city_envelopes(responses: DataFrame, keep_results: bool = True,
                   parse: Callable[[Column], Column] = parse_body) -> DataFrame:
    """Classify city responses.

    Columns: request_id, ingest_date, fetched_at, requested_country, reason
    (NULL when accepted) and n_results. With ``keep_results`` also ``results``
    (the array of element variants of accepted responses), ``params`` and
    ``n_found``, the listing's size as the response states it. Accepted means the
    body is a JSON object whose ``results`` key holds an array; an empty array
    is accepted. ``parse`` replaces :func:`parse_body` for responses
    that need unwrapping first.

    Without ``keep_results`` repeated landings are removed here. With it,
    that is left to :func:`city_elements`, which removes repeats after
    projecting the few element fields, so the shuffle never carries whole
    pages.
    """
    doc = F.col("__doc")
    results = F.try_variant_get(doc, "$[0].results", "variant")
    results_array = F.try_variant_get(doc, "$[0].results", "array<variant>")
    parsed = _accept_repeated_keys(responses).select(
        "request_id", "ingest_date", "fetched_at",
        F.col("params").getItem("country").alias("requested_country"), "params",
        "body", parse(F.col("body")).alias("__doc"))
    reason = first_violation(_envelope_rules(F.col("body"), doc, results, results_array))
    cols = [
        "request_id", "ingest_date", "fetched_at", "requested_country",
        reason.alias("reason"),
        F.when(reason.isNull(), F.size(results_array)).cast("int").alias("n_results"),
    ]
    if keep_results:
        found = exact_integer(doc, "$[0].meta.found").try_cast("bigint")
        return parsed.select(*cols, "params", F.when(reason.isNull(), found).alias("n_found"),
                             F.when(reason.isNull(), results_array).alias("results"))
    return parsed.select(*cols).distinct()


def city_elements(envelopes: DataFrame) -> DataFrame:
    """One row per result element of accepted city responses, in array order.

    Columns: request_id, pos (0-based), requested_country, city, country,
    count (BIGINT, NULL beyond its range), exact_count, parameters (ARRAY<STRING>, NULL when absent or null),
    fetched_at, ingest_date. Text is kept exactly as sent. Repeated landings
    of a request are identical, so they are removed by a hash ``distinct``
    after projection.
    """
    # Rejected responses carry NULL results. The outer explode plus a filter
    # on the generated position keeps Catalyst from inferring a size filter on
    # ``results`` below the projection, which would parse each body twice.
    exploded = envelopes.select(
        "request_id", "requested_country", "fetched_at", "ingest_date",
        F.posexplode_outer("results").alias("pos", "__el")).where(F.col("pos").isNotNull())
    el = F.col("__el")
    return exploded.select(
        "request_id", F.col("pos").cast("int").alias("pos"), "requested_country",
        F.try_variant_get(el, "$.city", "string").alias("city"),
        F.try_variant_get(el, "$.country", "string").alias("country"),
        exact_integer(el, "$.count").try_cast("bigint").alias("count"),
        exact_integer(el, "$.count").alias("exact_count"),
        F.try_variant_get(el, "$.parameters", "array<string>").alias("parameters"),
        "fetched_at", "ingest_date").distinct()


def is_classified(df: DataFrame) -> bool:
    """Whether ``df`` already holds classified user envelopes (see
    :func:`land_user_envelopes`) rather than raw responses."""
    return {"reason", "has_results", *USER_COLUMNS} <= set(df.columns)


def user_envelopes(responses: DataFrame, keep_body: bool = False,
                   parse: Callable[[Column], Column] = parse_body) -> DataFrame:
    """Classify user responses and flatten their first result; one row per request.

    Columns: request_id, ingest_date, fetched_at, [body], has_results (the body
    is an object with a non-empty results array), reason (NULL when
    accepted) and the six user fields read from the first result exactly as
    sent. Later results are ignored. With ``keep_body`` the raw body is kept
    for rejected responses only (NULL for accepted ones), so the dedupe
    shuffle carries bodies just for the few rows a quarantine needs.
    """
    if is_classified(responses):
        # Already classified; a landed table may hold a request twice.
        cols = ["request_id", "ingest_date", "fetched_at", "has_results", "reason", *USER_COLUMNS]
        if keep_body:
            cols.insert(3, "body")
        return responses.select(*cols).dropDuplicates(["request_id"])
    doc = F.col("__doc")
    results = F.try_variant_get(doc, "$[0].results", "variant")
    results_array = F.try_variant_get(doc, "$[0].results", "array<variant>")
    base = ["request_id", "ingest_date", "fetched_at"]
    parsed = _accept_repeated_keys(responses).select(*base, "body", parse(F.col("body")).alias("__doc"))
    fields = [F.try_variant_get(doc, f"$[0].results[0].{path}", "string").alias(name)
              for name, path in USER_FIELDS]
    staged = parsed.select(
        *base, "body",
        first_violation(_envelope_rules(F.col("body"), doc, results, results_array)).alias("__env"),
        F.size(results_array).alias("__n"),
        *fields)
    missing = None
    for name in USER_COLUMNS:
        cond = F.col(name).isNull()
        missing = cond if missing is None else (missing | cond)
    reason = (F.when(F.col("__env").isNotNull(), F.col("__env"))
              .when(F.col("__n") == 0, F.lit("empty_results"))
              .when(missing, F.lit("missing_field")))
    kept = [F.when(reason.isNotNull(), F.col("body")).alias("body")] if keep_body else []
    out = staged.select(
        *base, *kept,
        (F.col("__env").isNull() & (F.col("__n") > 0)).alias("has_results"),
        reason.alias("reason"), *USER_COLUMNS)
    # Repeated landings are identical rows. Deduplicating on request_id (not on
    # every column) also stops filters on ``reason`` from being pushed below
    # this point, where they would parse each body a second time.
    return out.dropDuplicates(["request_id"])


def accepted_users(envelopes: DataFrame) -> DataFrame:
    """Accepted user responses: request_id, ingest_date, fetched_at and the six fields."""
    return envelopes.where(F.col("reason").isNull()).select(
        "request_id", "ingest_date", "fetched_at", *USER_COLUMNS)


def land_user_envelopes(responses: DataFrame, path: str) -> None:
    """Classify responses once and land the result under ``path``, one folder
    per ingest day.

    Every user job accepts the landed table in place of raw responses (the
    classification is then not repeated), so a day of responses is parsed
    once however many reports read it. Bodies are kept for rejected
    responses only.
    """
    (user_envelopes(responses, keep_body=True)
     .repartitionByRange("ingest_date", "request_id")
     .write.mode("append").partitionBy("ingest_date").parquet(path))
