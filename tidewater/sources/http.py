"""Fetch JSON from an HTTP API on the executors and land the raw responses.

A request table (one row per call, with its query parameters) is turned
into responses by ``mapInPandas``: each task opens its own client and calls
it for its rows, so the partition count bounds the concurrency against the
API. Responses are landed as ``request_id, ingest_date, fetched_at, params,
status, body`` and parsed later; recomputing a parsed table never repeats a
call because parsing reads the landed copy.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSE_DDL = ("request_id bigint, ingest_date date, fetched_at timestamp, "
                "params map<string,string>, status int, body string")

Client = Callable[[dict], tuple[int, str | None]]


class HttpJsonClient:
    """GET ``base_url/endpoint`` with query parameters; returns (status, body).

    Transport errors, too many requests (429) and server errors (500 and above)
    are tried again up to ``retries`` times. Then a transport error gives status
    0 and a NULL body; HTTP errors keep their status and body text.
    """

    def __init__(self, base_url: str, endpoint: str = "", timeout: float = 30.0, retries: int = 2,
                 backoff: float = 1.0):
        self.url = base_url.rstrip("/") + ("/" + endpoint.lstrip("/") if endpoint else "")
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff

    def __call__(self, params: dict) -> tuple[int, str | None]:
        query = urllib.parse.urlencode(params or {})
        url = self.url + ("?" + query if query else "")
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                answer = err.code, err.read().decode("utf-8", errors="replace")
                if err.code != 429 and err.code < 500:
                    return answer
            except (urllib.error.URLError, TimeoutError):
                answer = 0, None
            if attempt < self.retries:
                time.sleep(self.backoff * (2 ** attempt))
        return answer


def new_request_ids() -> int:
    """The first of a run's request ids: nanoseconds since 1970.

    A call takes far longer than a nanosecond, so the ids of a later run begin
    beyond those of an earlier one, and landed responses never share an id.
    """
    return time.time_ns()


def repeated_requests(spark: SparkSession, n: int, first_request_id: int,
                      params: dict[str, str] | None = None, partitions: int | None = None) -> DataFrame:
    """``n`` identical calls (one user each), numbered from ``first_request_id``."""
    pairs = F.create_map(*[x for k, v in (params or {}).items() for x in (F.lit(k), F.lit(v))]) \
        if params else F.create_map().cast("map<string,string>")
    return spark.range(first_request_id, first_request_id + n, numPartitions=partitions).select(
        F.col("id").alias("request_id"), pairs.alias("params"))


def fetch_responses(requests: DataFrame, client_factory: Callable[[], Client],
                    ingest_date: dt.date | None = None) -> DataFrame:
    """Call the API once per request row on the executors.

    ``client_factory`` is called once per task, so clients holding sessions
    or credentials are built where they are used.
    """
    day = ingest_date or dt.datetime.now(dt.timezone.utc).date()

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            out = []
            for rid, params in zip(pdf["request_id"], pdf["params"]):
                p = dict(params) if params is not None else {}
                status, body = client(p)
                out.append((int(rid), day, pd.Timestamp.now(tz="UTC"), p, int(status), body))
            yield pd.DataFrame(out, columns=["request_id", "ingest_date", "fetched_at", "params",
                                             "status", "body"])

    return requests.select("request_id", "params").mapInPandas(call, RESPONSE_DDL)


def land_responses(responses: DataFrame, landing: str) -> None:
    """Append fetched responses under ``landing``, one folder per ingest date."""
    responses.write.mode("append").partitionBy("ingest_date").parquet(landing)


def fetch_users(spark: SparkSession, client_factory: Callable[[], Client], n: int, landing: str,
                ingest_date: dt.date | None = None,
                partitions: int | None = None) -> DataFrame:
    """Call the user API ``n`` times (one user per call) and land the responses.

    Returns the landed rows read back from ``landing``, so later steps never
    repeat a call.
    """
    requests = repeated_requests(spark, n, new_request_ids(), partitions=partitions)
    land_responses(fetch_responses(requests, client_factory, ingest_date), landing)
    return spark.read.parquet(landing)
