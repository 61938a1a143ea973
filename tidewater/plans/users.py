"""Ingestion of landed random-user API responses into the ``users`` table.

The target has six required text columns (first_name, last_name, country,
username, password, email) keyed by email (exact bytes). A response is
accepted when its body is a JSON object with a non-empty ``results`` array
whose first element carries all six fields; arrival order is
(ingest_date, fetched_at, request_id).

Loads offered: keep-first keyed append, strict append (all or nothing),
strict per-day catch-up, and upsert by latest response. Every load checks the
whole batch before it writes.

Every function taking ``responses`` also accepts the classified envelopes
landed by :func:`tidewater.functions.envelope.land_user_envelopes`, so a day
of responses can be parsed once and reported on many times.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from tidewater.functions.envelope import USER_COLUMNS, accepted_users, user_envelopes
from tidewater.operators.contracts import LoadRejected, refuse_if_any, violations
from tidewater.operators.keyed import keys_in_conflict, new_keys_only, pick_per_key
from tidewater.session import checkpointed, is_missing_table, new_run_dir, path_join
from tidewater.sinks.files import write_csv
from tidewater.sources.files import read_csv
from tidewater.sources.tables import Tables

QUARANTINE_SCHEMA = StructType([
    StructField("request_id", LongType()), StructField("ingest_date", DateType()),
    StructField("reason", StringType()), StructField("body", StringType())])
USERS_SCHEMA = StructType([StructField(c, StringType(), False) for c in USER_COLUMNS])
ARRIVAL = ["ingest_date", "fetched_at", "request_id"]

# ------------------------------------------------------------------ reference SQL
# Shared DuckDB definitions: distinct responses, their verdicts and fields.
_USER_FIELDS_SQL = """
  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.results[0].name.first') END AS first_name,
  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.results[0].name.last') END AS last_name,
  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.results[0].location.country') END AS country,
  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.results[0].login.username') END AS username,
  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.results[0].login.password') END AS password,
  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.results[0].email') END AS email"""

USER_VERDICTS_CTE = f"""
WITH r AS (SELECT DISTINCT request_id, ingest_date, fetched_at, body FROM user_responses),
f AS (SELECT request_id, ingest_date, fetched_at, body,
  CASE WHEN body IS NULL THEN 'null_body'
       WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'invalid_json'
       WHEN json_type(body, '$.results') IS NULL THEN 'no_results'
       WHEN json_type(body, '$.results') <> 'ARRAY' THEN 'null_results'
       WHEN json_array_length(body, '$.results') = 0 THEN 'empty_results'
  END AS env_reason,
  {_USER_FIELDS_SQL}
  FROM r),
v AS (SELECT *, CASE WHEN env_reason IS NOT NULL THEN env_reason
       WHEN first_name IS NULL OR last_name IS NULL OR country IS NULL OR username IS NULL
            OR password IS NULL OR email IS NULL THEN 'missing_field' END AS reason FROM f),
a AS (SELECT * FROM v WHERE reason IS NULL),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY email
             ORDER BY ingest_date, fetched_at, request_id) AS rn FROM a) WHERE rn = 1)
"""


# ------------------------------------------------------------------ envelope jobs

def user_envelope_check(responses: DataFrame) -> DataFrame:
    """Verdict and first failing reason for every distinct request."""
    env = user_envelopes(responses)
    return env.select("request_id", "ingest_date",
                      F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("verdict"),
                      "reason")


USER_ENVELOPE_CHECK_SQL = USER_VERDICTS_CTE + """
SELECT request_id, ingest_date, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS verdict, reason
FROM v
"""


def run_user_envelope_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_envelope_check(Tables(spark, tables_dir).user_responses)


def user_records_flatten(responses: DataFrame) -> DataFrame:
    """The first result of every response holding a non-empty results array,
    as one flat row; absent fields are NULL and the row is kept."""
    env = user_envelopes(responses)
    return env.where("has_results").select("request_id", "ingest_date", *USER_COLUMNS)


USER_RECORDS_FLATTEN_SQL = USER_VERDICTS_CTE + """
SELECT request_id, ingest_date, first_name, last_name, country, username, password, email
FROM v WHERE env_reason IS NULL
"""


def run_user_records_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_records_flatten(Tables(spark, tables_dir).user_responses)


def user_load_contract(responses: DataFrame) -> DataFrame:
    """For each flattened row, the target columns that would be NULL, in column order."""
    flat = user_records_flatten(responses)
    rules = [(c, F.col(c).isNull()) for c in USER_COLUMNS]
    return flat.select("request_id", violations(rules).alias("violations"))


USER_LOAD_CONTRACT_SQL = USER_VERDICTS_CTE + """
SELECT request_id, list_filter([
  CASE WHEN first_name IS NULL THEN 'first_name' END, CASE WHEN last_name IS NULL THEN 'last_name' END,
  CASE WHEN country IS NULL THEN 'country' END, CASE WHEN username IS NULL THEN 'username' END,
  CASE WHEN password IS NULL THEN 'password' END, CASE WHEN email IS NULL THEN 'email' END],
  lambda x: x IS NOT NULL) AS violations
FROM v WHERE env_reason IS NULL
"""


def run_user_load_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_load_contract(Tables(spark, tables_dir).user_responses)


def rejected_users(responses: DataFrame) -> DataFrame:
    """Rejected distinct requests with their reason and raw body."""
    env = user_envelopes(responses, keep_body=True)
    return env.where(F.col("reason").isNotNull()).select("request_id", "ingest_date", "reason", "body")


USER_QUARANTINE_SQL = USER_VERDICTS_CTE + """
SELECT request_id, ingest_date, reason, body FROM v WHERE reason IS NOT NULL
"""


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Add rejected responses to the quarantine; earlier loads stay, and a
    request that it already holds is not added again."""
    known = read_quarantine(rejected.sparkSession, path).select("request_id")
    rows = rejected.select(*QUARANTINE_SCHEMA.fieldNames())
    checkpointed(rows.join(known, "request_id", "left_anti")).write.mode("append").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return ensure_table(spark, path, QUARANTINE_SCHEMA)


def run_user_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table of rejected responses and return it."""
    out = new_run_dir(spark, "user_quarantine")
    write_quarantine(rejected_users(Tables(spark, tables_dir).user_responses), out)
    return read_quarantine(spark, out)


def rejected_responses_daily(responses: DataFrame) -> DataFrame:
    """Rejected distinct requests per ingest day and reason."""
    env = user_envelopes(responses)
    return (env.where(F.col("reason").isNotNull()).groupBy("ingest_date", "reason")
            .agg(F.count(F.lit(1)).alias("n_responses")))


REJECTED_RESPONSES_DAILY_SQL = USER_VERDICTS_CTE + """
SELECT ingest_date, reason, count(*) AS n_responses FROM v WHERE reason IS NOT NULL GROUP BY 1, 2
"""


def run_rejected_responses_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_responses_daily(Tables(spark, tables_dir).user_responses)


def accepted_users_all_days(responses: DataFrame) -> DataFrame:
    """Accepted users of every day, one row per accepted request, repeats kept."""
    return accepted_users(user_envelopes(responses)).select("request_id", "ingest_date", *USER_COLUMNS)


ACCEPTED_USERS_ALL_DAYS_SQL = USER_VERDICTS_CTE + """
SELECT request_id, ingest_date, first_name, last_name, country, username, password, email FROM a
"""


def run_accepted_users_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_users_all_days(Tables(spark, tables_dir).user_responses)


def approx_distinct_emails_daily(responses: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per ingest day, a sketch estimate of distinct accepted emails (exact
    while a day is small, about 0.8% relative standard error when large)."""
    acc = accepted_users(user_envelopes(responses))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("email", lg_config_k))
    return acc.groupBy("ingest_date").agg(estimate.cast("double").alias("n_emails_approx"))


def run_approx_distinct_emails_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_emails_daily(Tables(spark, tables_dir).user_responses)


# ------------------------------------------------------------------ keyed selections

def first_response_per_email(responses: DataFrame) -> DataFrame:
    """The earliest accepted response (arrival order) for each email."""
    return earliest_per_email(accepted_users(user_envelopes(responses)))


def earliest_per_email(accepted: DataFrame) -> DataFrame:
    """``request_id`` and the six fields of the earliest accepted row per email."""
    return pick_per_key(accepted, ["email"], ARRIVAL, ["request_id", *USER_COLUMNS]).select(
        "request_id", *USER_COLUMNS)


FIRST_RESPONSE_PER_EMAIL_SQL = USER_VERDICTS_CTE + """
SELECT request_id, first_name, last_name, country, username, password, email FROM firsts
"""


def run_first_response_per_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_response_per_email(Tables(spark, tables_dir).user_responses)


def new_accounts(responses: DataFrame, target: DataFrame) -> DataFrame:
    """Earliest accepted response per email the target lacks: what a keyed append adds."""
    return new_keys_only(first_response_per_email(responses), target, "email").select(
        "request_id", *USER_COLUMNS)


NEW_ACCOUNTS_SQL = USER_VERDICTS_CTE + """
SELECT request_id, first_name, last_name, country, username, password, email FROM firsts
WHERE email NOT IN (SELECT email FROM user_accounts)
"""


def run_new_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return new_accounts(t.user_responses, t.user_accounts)


def email_conflicts(responses: DataFrame, target: DataFrame) -> DataFrame:
    """Emails that would fail a strict load: repeated across accepted requests
    or already in the target."""
    acc = accepted_users(user_envelopes(responses))
    conflicts = keys_in_conflict(acc, target, "email")
    return conflicts.select("email", F.col("n_rows").alias("n_requests"), "in_target")


EMAIL_CONFLICTS_SQL = USER_VERDICTS_CTE + """
SELECT email, count(DISTINCT request_id) AS n_requests,
       email IN (SELECT email FROM user_accounts) AS in_target
FROM a GROUP BY email
HAVING count(DISTINCT request_id) > 1 OR email IN (SELECT email FROM user_accounts)
"""


def run_email_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return email_conflicts(t.user_responses, t.user_accounts)


def email_case_collisions(responses: DataFrame, target: DataFrame) -> DataFrame:
    """Emails of the target and accepted responses equal after trimming blanks
    and lower-casing, but different as stored."""
    acc = accepted_users(user_envelopes(responses)).select("email")
    texts = acc.unionByName(target.select("email")).distinct()
    normed = texts.withColumn("email_norm", F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")))
    return (normed.groupBy("email_norm")
            .agg(F.count(F.lit(1)).alias("n_variants"), F.sort_array(F.collect_list("email")).alias("variants"))
            .where(F.col("n_variants") > 1))


EMAIL_CASE_COLLISIONS_SQL = USER_VERDICTS_CTE + """
, texts AS (SELECT DISTINCT email FROM (SELECT email FROM a UNION ALL SELECT email FROM user_accounts))
SELECT email_norm, count(*) AS n_variants, list_sort(list(email)) AS variants
FROM (SELECT email, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm FROM texts)
GROUP BY email_norm HAVING count(*) > 1
"""


def run_email_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return email_case_collisions(t.user_responses, t.user_accounts)


# ------------------------------------------------------------------ target table

def ensure_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create an empty Parquet table at ``path`` unless one exists; return it.

    An existing table is read, never rewritten.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if not is_missing_table(err):
            raise
    # Appending also fills a folder that exists without any file.
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.read.parquet(path)


ENSURE_USERS_TABLE_SQL = """
SELECT first_name, last_name, country, username, password, email FROM user_accounts
"""


def run_ensure_users_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensure the users target exists; the landed ``user_accounts`` table is the
    existing target, so it is returned untouched."""
    return ensure_table(spark, Tables(spark, tables_dir).path("user_accounts"), USERS_SCHEMA).select(
        *USER_COLUMNS)


def _seed_target(spark: SparkSession, accounts: DataFrame, path: str) -> None:
    """Place the current target rows at a writable path for a load job."""
    accounts.select(*USER_COLUMNS).write.parquet(path)


def load_keep_first(spark: SparkSession, responses: DataFrame, target_path: str,
                    quarantine_path: str) -> DataFrame:
    """Keyed append keeping existing rows: create the target if absent,
    quarantine rejected responses, append the earliest accepted response of
    each email the target lacks. A rerun appends nothing."""
    target = ensure_table(spark, target_path, USERS_SCHEMA)
    env = checkpointed(user_envelopes(responses, keep_body=True))  # bodies parsed once
    write_quarantine(env.where(F.col("reason").isNotNull()), quarantine_path)
    firsts = earliest_per_email(accepted_users(env))
    additions = checkpointed(new_keys_only(firsts, target, "email").select(*USER_COLUMNS))
    additions.write.mode("append").parquet(target_path)
    return spark.read.parquet(target_path)


INGEST_USERS_KEEP_FIRST_SQL = USER_VERDICTS_CTE + """
SELECT first_name, last_name, country, username, password, email FROM user_accounts
UNION ALL
SELECT first_name, last_name, country, username, password, email FROM firsts
WHERE email NOT IN (SELECT email FROM user_accounts)
"""


def run_ingest_users_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = new_run_dir(spark, "ingest_users_keep_first")
    target = path_join(root, "users")
    _seed_target(spark, t.user_accounts, target)
    return load_keep_first(spark, t.user_responses, target, path_join(root, "quarantine"))


def keep_first_target(responses: DataFrame, target: DataFrame) -> DataFrame:
    """The target after a keep-first keyed append, computed in one pass.

    Target rows and accepted responses are unioned and one row is picked per
    email: a target row (priority 0) wins, else the earliest accepted
    response in arrival order. Each input is read once.
    """
    return _pick_with_target(responses, target, latest=False)


def _pick_with_target(responses: DataFrame, target: DataFrame, latest: bool) -> DataFrame:
    acc = accepted_users(user_envelopes(responses))
    nothing = [F.lit(None).cast(t) for t in ("date", "timestamp", "bigint")]
    current = target.select(*USER_COLUMNS, *[c.alias(n) for c, n in zip(nothing, ARRIVAL)],
                            F.lit(0).alias("__src"))
    incoming = acc.select(*USER_COLUMNS, *ARRIVAL, F.lit(1).alias("__src"))
    both = current.unionByName(incoming)
    # Keep-first takes the smallest (source, arrival): the target row, else the
    # earliest response. Upsert takes the greatest: the latest response, else
    # the target row.
    order = ["__src", *ARRIVAL]
    return pick_per_key(both, ["email"], order, USER_COLUMNS, latest=latest).select(*USER_COLUMNS)


def users_by_country(responses: DataFrame, target: DataFrame) -> DataFrame:
    """Users per country in the target after a keep-first load."""
    return keep_first_target(responses, target).groupBy("country").agg(F.count(F.lit(1)).alias("n_users"))


USERS_BY_COUNTRY_SQL = USER_VERDICTS_CTE + """
SELECT country, count(*) AS n_users FROM (
  SELECT country FROM user_accounts
  UNION ALL SELECT country FROM firsts WHERE email NOT IN (SELECT email FROM user_accounts))
GROUP BY country
"""


def run_users_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return users_by_country(t.user_responses, t.user_accounts)


def load_strict(spark: SparkSession, responses: DataFrame, target_path: str,
                conflicts_path: str) -> DataFrame:
    """Append every accepted response, or nothing.

    The whole batch is checked first: an email carried by two accepted
    requests or already in the target raises :class:`LoadRejected`, all
    conflicting emails are written to ``conflicts_path``, and the target is
    left as it was.
    """
    target = ensure_table(spark, target_path, USERS_SCHEMA)
    acc = checkpointed(accepted_users(user_envelopes(responses)))
    conflicts = keys_in_conflict(acc, target, "email")
    refuse_if_any(conflicts.select("email"), "conflicting emails", conflicts_path)
    acc.select(*USER_COLUMNS).write.mode("append").parquet(target_path)
    return spark.read.parquet(target_path)


INGEST_USERS_STRICT_SQL = USER_VERDICTS_CTE + """
, conflict AS (SELECT email FROM a GROUP BY email HAVING count(DISTINCT request_id) > 1
               UNION SELECT email FROM a WHERE email IN (SELECT email FROM user_accounts))
SELECT first_name, last_name, country, username, password, email FROM user_accounts
UNION ALL
SELECT first_name, last_name, country, username, password, email FROM a
WHERE NOT EXISTS (SELECT 1 FROM conflict)
"""


def run_ingest_users_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt a strict load into a copy of the target; return the target as it
    stands afterwards (unchanged when the batch was refused)."""
    t = Tables(spark, tables_dir)
    root = new_run_dir(spark, "ingest_users_strict")
    target = path_join(root, "users")
    _seed_target(spark, t.user_accounts, target)
    try:
        return load_strict(spark, t.user_responses, target, path_join(root, "conflicts"))
    except LoadRejected:
        return spark.read.parquet(target)


def merge_latest(target: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert: each email with accepted responses takes its latest response;
    other target rows stay. Applying it twice gives the same table.

    One pass: target rows (priority 0) and accepted responses (priority 1)
    are unioned and the greatest (priority, arrival) row is kept per email.
    """
    return _pick_with_target(responses, target, latest=True)


USER_ACCOUNTS_MERGE_SQL = USER_VERDICTS_CTE + """
, lasts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY email
             ORDER BY ingest_date DESC, fetched_at DESC, request_id DESC) AS rn2 FROM a) WHERE rn2 = 1)
SELECT first_name, last_name, country, username, password, email FROM user_accounts
WHERE email NOT IN (SELECT email FROM lasts)
UNION ALL
SELECT first_name, last_name, country, username, password, email FROM lasts
"""


def run_user_accounts_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged target to a new location and return it."""
    t = Tables(spark, tables_dir)
    out = path_join(new_run_dir(spark, "user_accounts_merge"), "users")
    merge_latest(t.user_accounts, t.user_responses).write.parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------------ staging file

def run_user_staging_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write accepted users to a headerless comma-separated file and load it
    back by position with an explicit schema."""
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "user_staging")
    staged = accepted_users(user_envelopes(t.user_responses)).select(*USER_COLUMNS)
    write_csv(staged, out, header=False, sep=",")
    return read_csv(spark, out, USERS_SCHEMA, header=False, sep=",")


USER_STAGING_ROUNDTRIP_SQL = USER_VERDICTS_CTE + """
SELECT first_name, last_name, country, username, password, email FROM a
"""


def load_staged_users(spark: SparkSession, staging: str, target_path: str, repeats_path: str) -> DataFrame:
    """Add the users of a headerless staging file, read by position, to the target.

    Emails that the target holds keep their row, so loading a file again
    changes nothing. A file that repeats an email raises
    :class:`LoadRejected`: its lines have no order to choose by.
    """
    target = ensure_table(spark, target_path, USERS_SCHEMA)
    staged = read_csv(spark, staging, USERS_SCHEMA, header=False, sep=",")
    repeated = staged.groupBy("email").count().where("count > 1").select("email")
    refuse_if_any(repeated, "emails that the file repeats", repeats_path)
    checkpointed(new_keys_only(staged, target, "email").select(*USER_COLUMNS)).write.mode("append").parquet(target_path)
    return spark.read.parquet(target_path)


def run_users_staging_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the earliest accepted response per email, then load the file into
    a copy of the current target."""
    t = Tables(spark, tables_dir)
    root = new_run_dir(spark, "users_staging_load")
    staging, target = path_join(root, "staging"), path_join(root, "users")
    write_csv(first_response_per_email(t.user_responses).select(*USER_COLUMNS), staging, header=False, sep=",")
    _seed_target(spark, t.user_accounts, target)
    return load_staged_users(spark, staging, target, path_join(root, "repeats"))


# ------------------------------------------------------------------ strict per-day catch-up

def resolve_strict_days(acc: DataFrame, target: DataFrame) -> DataFrame:
    """Decide, for each ingest day in order, whether its strict load succeeds.

    ``acc`` has one row per accepted request. A day is refused when an email
    repeats among its requests, is already in the target, or was loaded by an
    earlier accepted day. Days depend on each other only through shared
    emails, so one job reduces those to a bitmap per day of the days it
    shares an email with. The bitmaps, whose size the calendar bounds, then
    decide the days one after the other on the driver.

    Returns ``ingest_date, accepted`` for every day with accepted requests;
    requests without a day belong to none.
    """
    in_target = target.select("email").distinct().withColumn("__t", F.lit(True))
    marked = checkpointed(acc.where(F.col("ingest_date").isNotNull())
                          .groupBy("ingest_date", "email").agg(F.count("*").alias("n"))
                          .join(in_target, "email", "left")
                          .select("email", F.unix_date("ingest_date").alias("day"),
                                  ((F.col("n") > 1) | F.col("__t").isNotNull()).alias("blocked")))
    blocked = dict(marked.groupBy("day").agg(F.max("blocked")).collect())
    days_of_email = marked.groupBy("email", F.shiftright("day", 6).alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, pmod(day, 64))")).alias("days"))
    shared = defaultdict(dict)
    for row in marked.join(days_of_email, "email").groupBy("day", "block").agg(F.bit_or("days").alias("days")).collect():
        shared[row.day][row.block] = row.days

    accepted = defaultdict(int)
    verdicts = []
    for day in sorted(blocked):
        free = not blocked[day] and not any(accepted[block] & days for block, days in shared[day].items())
        if free:
            accepted[day // 64] |= 1 << day % 64
        verdicts.append((day, free))
    return acc.sparkSession.createDataFrame(verdicts, "day int, accepted boolean").select(
        F.date_from_unix_date("day").alias("ingest_date"), "accepted")


def load_strict_daily(responses: DataFrame, target: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strict per-day catch-up.

    Returns ``(final target with loaded_on, refused days report)``. Target
    rows that were already present have ``loaded_on`` NULL. The report has a
    row ``ingest_date, email`` for each conflicting email of a refused day.
    """
    acc = checkpointed(accepted_users(user_envelopes(responses)))
    # One row per day, so the joins below may broadcast it.
    days = F.broadcast(resolve_strict_days(acc, target))
    judged = acc.join(days, "ingest_date")
    loaded = judged.where("accepted").select(*USER_COLUMNS, F.col("ingest_date").alias("loaded_on"))
    final = target.select(*USER_COLUMNS, F.lit(None).cast("date").alias("loaded_on")).unionByName(loaded)

    first_loaded = final.groupBy("email").agg(
        F.min(F.coalesce("loaded_on", F.lit("0001-01-01").cast("date"))).alias("first_loaded"))
    requests = judged.where(~F.col("accepted")).groupBy("ingest_date", "email").agg(F.count("*").alias("n"))
    report = (requests.join(first_loaded, "email", "left")
              .where((F.col("n") > 1) | (F.col("first_loaded") < F.col("ingest_date")))
              .select("ingest_date", "email"))
    return final, report


def run_ingest_users_daily_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process each ingest day in order as a strict batch; write the refused
    days report and the final target; return the target."""
    t = Tables(spark, tables_dir)
    root = new_run_dir(spark, "ingest_users_daily_strict")
    final, report = load_strict_daily(t.user_responses, t.user_accounts)
    report.write.parquet(path_join(root, "refused_days"))
    final.write.parquet(path_join(root, "users"))
    return spark.read.parquet(path_join(root, "users"))
