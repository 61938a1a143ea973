"""Paged API listings: which pages are missing, and fetching them until none is.

A listing is what one set of request parameters other than ``page`` returns,
page by page. What has landed says what to request next, so a stopped fetch goes
on where it ended and a failed page is simply requested again.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.envelope import city_envelopes
from tidewater.operators.dense_ids import with_dense_id
from tidewater.operators.sequences import explode_range, with_neighbour
from tidewater.session import checkpointed, is_missing_table
from tidewater.sources.http import RESPONSE_DDL, Client, fetch_responses, land_responses, new_request_ids
from tidewater.sources.tables import Tables

PAGES_AT_FIRST = 4
FAILED_ROUNDS = 5
_BUCKET_PAGES = 10_000


def whole_number(text: Column) -> Column:
    """A positive whole number written in digits; NULL for any other text."""
    return F.when(text.rlike(r"^0*[1-9][0-9]*$"), text.try_cast("bigint"))


# ------------------------------------------------------------------ missing pages

def missing_city_pages(responses: DataFrame) -> DataFrame:
    """Pages that each day's listing of a country and page size still lacks.

    A response states how many cities the whole listing has, which gives its
    last page; pages up to there that no accepted response holds are missing.
    They are found between neighbouring pages, not by listing all numbers. Where
    no accepted response states a size, the failed pages are reported.
    """
    asked = city_envelopes(responses).select(
        "ingest_date", F.col("requested_country").alias("country"), whole_number(F.col("params")["limit"]).alias("page_limit"),
        whole_number(F.col("params")["page"]).alias("page"), F.col("reason").isNull().alias("landed"), "n_found")
    pages = checkpointed(asked.where("page_limit IS NOT NULL AND page IS NOT NULL").groupBy(
        F.struct("ingest_date", "country", "page_limit").alias("listing"), "page").agg(
        F.max("landed").alias("landed"), F.max("n_found").alias("n_found")))
    listings = pages.groupBy("listing").agg(F.max("n_found").alias("n_found")).withColumn(
        "last", F.expr("(n_found + listing.page_limit - 1) div listing.page_limit"))
    # Page 0 stands before the first page, so gaps at the start are found like any other.
    landed = pages.where("landed").select("listing", "page").union(listings.select("listing", F.lit(0).cast("long")))
    gaps = with_neighbour(landed, "listing", "page", F.floor(F.col("page") / _BUCKET_PAGES), F.col("page"), "next",
                          following=True).join(listings.where("last IS NOT NULL"), "listing")
    inside = explode_range(gaps.select("listing", F.col("page").alias("before"), "next", "last"), F.col("before") + 1,
                           F.least(F.coalesce(F.col("next.value") - 1, "last"), "last"), "page")
    failed = pages.where("NOT landed").join(listings.where("last IS NULL").select("listing"), "listing")
    return inside.select("listing.*", "page").union(failed.select("listing.*", "page"))


MISSING_CITY_PAGES_SQL = """
WITH r AS (
  SELECT ingest_date, params['country'] AS country, TRY_CAST(params['limit'] AS BIGINT) AS page_limit,
         TRY_CAST(params['page'] AS BIGINT) AS page,
         json_valid(body) IS TRUE
           AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.results') = 'ARRAY', false) AS landed,
         TRY_CAST(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.meta.found') AS BIGINT) AS n_found
  FROM city_responses
  WHERE regexp_full_match(params['limit'], '0*[1-9][0-9]*') AND regexp_full_match(params['page'], '0*[1-9][0-9]*')
), listings AS (
  SELECT ingest_date, country, page_limit, max(n_found) FILTER (WHERE landed) AS n_found FROM r GROUP BY ALL
), wanted AS (
  SELECT ingest_date, country, page_limit,
         unnest(range(1, CAST(ceil(n_found / page_limit) AS BIGINT) + 1)) AS page
  FROM listings WHERE n_found IS NOT NULL
  UNION ALL
  SELECT DISTINCT r.ingest_date, r.country, r.page_limit, r.page
  FROM r JOIN listings l ON r.ingest_date = l.ingest_date AND r.page_limit = l.page_limit
       AND r.country IS NOT DISTINCT FROM l.country
  WHERE l.n_found IS NULL
)
SELECT * FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM r WHERE landed AND r.ingest_date = w.ingest_date AND r.page_limit = w.page_limit
                  AND r.country IS NOT DISTINCT FROM w.country AND r.page = w.page)
"""


def run_missing_city_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_city_pages(Tables(spark, tables_dir).city_responses)


# ------------------------------------------------------------------ resumable fetch

def landed_pages(landed: DataFrame) -> DataFrame:
    """Per listing and page: ``attempts`` so far and, once it succeeded, its ``results``.

    A page succeeds with status 200 and a results array. ``listing`` is the
    request's parameters other than ``page``, as entries sorted by name.
    """
    answered = city_envelopes(landed.withColumn("body", F.when(F.col("status") == 200, F.col("body"))))
    return answered.select(_listing(F.col("params")).alias("listing"), F.col("params")["page"].cast("long").alias("page"),
                           "request_id", "results").groupBy("listing", "page").agg(
        F.count_distinct("request_id").alias("attempts"), F.max_by("results", F.when(
            F.col("results").isNotNull(), F.col("request_id"))).alias("results"))


def _listing(params: Column) -> Column:
    return F.array_sort(F.map_entries(F.map_filter(params, lambda name, _: name != "page")))


def next_requests(listings: DataFrame, landed: DataFrame, pages_at_first: int = PAGES_AT_FIRST) -> DataFrame:
    """The requests that bring every listing further: ``params`` and ``attempt``, from 1.

    The first successful page without results ends a listing, and only that.
    Until it is known, twice as many pages are requested as have landed, so a
    long listing takes few rounds.
    """
    pages = landed_pages(landed).select("listing", "page", "attempts", F.size("results").alias("n"),
                                        F.col("results").isNotNull().alias("done"))
    reached = pages.where("done").groupBy("listing").agg(
        F.min(F.when(F.col("n") == 0, F.col("page"))).alias("end"), F.max("page").alias("top"))
    wanted = listings.select(_listing(F.col("params")).alias("listing")).distinct().join(reached, "listing", "left")
    every = explode_range(wanted, F.lit(1), F.coalesce(F.col("end") - 1, F.greatest(
        F.lit(pages_at_first), F.col("top") * 2)), "page").select("listing", "page")
    open_ = every.join(pages, ["listing", "page"], "left").where("done IS NULL OR NOT done")
    return open_.select("listing", "page", F.map_concat(
        F.map_from_entries("listing"), F.create_map(F.lit("page"), F.col("page").cast("string"))).alias("params"),
        (F.coalesce("attempts", F.lit(0)) + 1).alias("attempt"))


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """The responses under ``landing``; none before the first has landed."""
    try:
        return spark.read.schema(RESPONSE_DDL).parquet(landing)
    except AnalysisException as err:
        if is_missing_table(err):
            return spark.createDataFrame([], RESPONSE_DDL)
        raise


def fetch_listings(listings: DataFrame, fetch: Callable[[DataFrame], DataFrame], landing: str,
                   failed_rounds: int = FAILED_ROUNDS, wait: float = 0.0) -> DataFrame:
    """Fetch every page of ``listings`` (a column ``params``) and return all landed responses.

    ``fetch`` turns requests (``request_id``, ``params``, ``attempt``) into
    responses, such as :func:`tidewater.sources.http.fetch_responses` with a
    client. Each round requests all open pages at once and lands the answers
    in one write. A page that has landed is never requested again, whether this
    run landed it or an earlier one. After ``failed_rounds`` rounds in a row
    without a success the fetch stops with an error; running it again resumes it.
    ``wait`` seconds, doubled each time, pass after such a round.
    """
    spark, failures = listings.sparkSession, 0
    while True:
        requests = checkpointed(next_requests(listings, read_landed(spark, landing)))
        if requests.isEmpty():
            return read_landed(spark, landing)
        numbered = with_dense_id(requests, ["listing", "page"], "request_id", new_request_ids())
        asked = numbered.select("request_id", "params", "attempt")
        land_responses(fetch(asked), landing)
        landed = read_landed(spark, landing).join(asked.select("request_id"), "request_id", "left_semi")
        failures = 0 if landed_pages(landed).where("results IS NOT NULL").limit(1).count() else failures + 1
        if failures >= failed_rounds:
            raise RuntimeError(f"{requests.count()} pages still fail; what has landed is in {landing}")
        if failures:
            time.sleep(wait * 2 ** (failures - 1))


def listed_cities(landed: DataFrame) -> DataFrame:
    """``country``, ``page``, its ``cities`` in order and the ``attempts`` it took, for pages with cities."""
    return landed_pages(landed).where(F.size("results") > 0).select(
        F.map_from_entries("listing")["country"].alias("country"), "page",
        F.transform("results", lambda city: F.try_variant_get(city, "$.city", "string")).alias("cities"), "attempts")


def city_listings(countries: DataFrame, limit: int = 100) -> DataFrame:
    """One listing per country code."""
    return countries.select(F.create_map(F.lit("country"), F.col("iso"), F.lit("limit"), F.lit(str(limit))).alias("params"))


def fetch_cities(spark: SparkSession, client_factory: Callable[[], Client], country: str, landing: str,
                 limit: int = 100, ingest_date: dt.date | None = None) -> DataFrame:
    """Call the city API for every page of one country that has not landed, and return all landed responses."""
    listing = city_listings(spark.createDataFrame([(country,)], "iso string"), limit)
    return fetch_listings(listing, lambda asked: fetch_responses(asked, client_factory, ingest_date), landing, wait=1.0)
