"""Codecs and connectors: CSV and JSON Lines round trips, array and Python
literals, wrappers, versioned tables, HTTP fetch with a stand-in client,
JDBC options. Values below are made up for the tests."""

import datetime as dt
import io
import json

import pytest
from pyspark.sql import functions as F

from tidewater.functions.literals import (ROW_WRAPPER_PREFIX, ROW_WRAPPER_SUFFIX, decode_array_literal,
                                          encode_array_literal, python_literal_to_json, strip_wrapper)
from tidewater.functions.records import flatten_columns, row_json
from tidewater.plans import listings
from tidewater.plans.records import parse_python_records, unwrap_payloads
from tidewater.sinks.files import write_csv, write_json_lines
from tidewater.sinks.versioned import VersionedTable
from tidewater.sources import http, jdbc
from tidewater.sources.files import read_csv, read_json_lines

TEXTS = ["007", "a;b", 'say "hi"', "  padded  ", "", None, "Zürich ✓", "x,y", "back\\slash", "\\N", "multi\nline"]


@pytest.mark.parametrize("sep,header", [(",", True), (";", False)])
def test_csv_round_trip_is_exact(spark, tmp_out, sep, header):
    rows = [(t, i, float(i) / 3, dt.datetime(2025, 1, 2, 3, 4, 5, 123456 + i)) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "s string, n bigint, x double, ts timestamp")
    write_csv(df, f"{tmp_out}/f", header=header, sep=sep)
    back = read_csv(spark, f"{tmp_out}/f", df.schema, header=header, sep=sep)
    assert sorted(back.collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)


def test_csv_headers_are_renamed_only_in_the_file(spark, tmp_out):
    df = spark.createDataFrame([("Flu", 3)], "disease_name string, n_patients bigint")
    write_csv(df, f"{tmp_out}/f", headers={"disease_name": "Name of Disease", "n_patients": "Number of Pacients"})
    first = spark.read.text(f"{tmp_out}/f").first()[0]
    assert first == "Name of Disease,Number of Pacients"


def test_json_lines_round_trip_keeps_text_and_nulls(spark, tmp_out):
    df = spark.createDataFrame([(t, "012", dt.datetime(2025, 1, 2, 3, 4, 5, 654321)) for t in TEXTS],
                               "s string, code string, ts timestamp")
    write_json_lines(df, f"{tmp_out}/j")
    back = read_json_lines(spark, f"{tmp_out}/j", df.schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


LISTS = [None, [], ["pm25"], ["a,b", 'q"uote', "{brace}", " lead", "back\\slash", "NULL"], [None, "x"], [""]]


def test_array_literals_round_trip(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(LISTS)], "i int, p array<string>")
    enc = df.select("i", "p", encode_array_literal(F.col("p")).alias("lit"))
    got = {r.i: r.lit for r in enc.collect()}
    assert got[0] is None and got[1] == "{}" and got[2] == '{"pm25"}'
    assert got[3] == '{"a,b","q\\"uote","{brace}"," lead","back\\\\slash","NULL"}'
    dec = enc.select("i", "p", decode_array_literal(F.col("lit")).alias("back"))
    assert all(r.p == r.back for r in dec.collect())


def test_decoder_reads_unquoted_elements(spark):
    df = spark.createDataFrame([('{pm25, o3,NULL}',)], "lit string")
    assert df.select(decode_array_literal(F.col("lit"))).first()[0] == ["pm25", "o3", None]


PY_RECORDS = [
    {"id": 1, "first_name": "Crohn's", "last_name": 'say "x"', "sex": None, "notes": "None", "smoker": True},
    {"id": 2, "first_name": "[x]", "last_name": "True", "sex": "F", "notes": "it's [x] \\ back\ttab\nline",
     "smoker": False},
    {"id": 3, "first_name": "both ' and \"", "last_name": "\x07bell", "sex": "M", "notes": None, "smoker": None},
]


def test_python_literals_become_json_without_touching_quoted_text(spark):
    df = spark.createDataFrame([(repr(r),) for r in PY_RECORDS], "text string")
    out = sorted(parse_python_records(df).collect(), key=lambda r: r.id)
    assert [r.asDict() for r in out] == PY_RECORDS
    conv = df.select(python_literal_to_json(F.col("text"))).collect()
    assert all(json.loads(r[0]) for r in conv)


def test_wrapper_is_stripped_only_when_whole(spark):
    payload = '{"id":7,"first_name":"[RealDictRow([(x","notes":")])]"}'
    rows = [(ROW_WRAPPER_PREFIX + payload + ROW_WRAPPER_SUFFIX,), (payload,), (ROW_WRAPPER_PREFIX + payload,), (None,)]
    out = unwrap_payloads(spark.createDataFrame(rows, "text string")).collect()
    assert (out[0].id, out[0].payload) == (7, payload)
    assert all(r.payload is None and r.id is None for r in out[1:])
    assert spark.range(1).select(strip_wrapper(F.lit("<>"), "<", ">")).first()[0] == ""


def test_flatten_and_row_json(spark):
    df = spark.createDataFrame([(1, ("A+", None), ["x"])],
                               "id bigint, profile struct<blood:string,smoker:boolean>, tags array<string>")
    flat = flatten_columns(df)
    assert flat.columns == ["id", "profile.blood", "profile.smoker", "tags"]
    assert flat.first()["tags"] == ["x"]
    doc = df.select(row_json(F.col("id"), F.col("profile"))).first()[0]
    assert json.loads(doc) == {"id": 1, "profile": {"blood": "A+", "smoker": None}}


def test_versioned_table_commits_and_skips_replays(spark, tmp_out):
    from tidewater.streaming.runner import apply_once
    table = VersionedTable(spark, f"{tmp_out}/t", spark.createDataFrame([], "k bigint, n bigint").schema)
    assert table.read().count() == 0 and table.last_batch_id() is None
    add = apply_once(table, lambda cur, batch, _: cur.unionByName(batch).groupBy("k").agg(F.sum("n").alias("n")))
    batch = spark.createDataFrame([(1, 2)], "k bigint, n bigint")
    add(batch, 0)
    add(batch, 0)
    add(batch, 1)
    assert [tuple(r) for r in table.read().collect()] == [(1, 4)] and table.last_batch_id() == 1


class FakeApi:
    """A stand-in for the user API: answers from a dict, one call per request."""

    def __call__(self, params):
        if params.get("fail"):
            return 503, None
        return 200, json.dumps({"results": [{"email": "someone@example.test"}], "info": params})


def test_fetch_lands_one_response_per_request(spark, tmp_out):
    reqs = http.repeated_requests(spark, 5, first_request_id=10, partitions=2)
    got = http.fetch_responses(reqs, FakeApi, ingest_date=dt.date(2025, 1, 2))
    http.land_responses(got, f"{tmp_out}/landing")
    back = spark.read.parquet(f"{tmp_out}/landing")
    assert sorted(r.request_id for r in back.collect()) == [10, 11, 12, 13, 14]
    assert {r.status for r in back.collect()} == {200}


def test_jdbc_options_split_ranges():
    opts = jdbc.jdbc_options("jdbc:postgresql://db/x", table="patient", partition_column="id", lower=1,
                             upper=1000, num_partitions=8)
    assert opts["dbtable"] == "patient" and opts["numPartitions"] == "8" and opts["lowerBound"] == "1"
    q = jdbc.jdbc_options("jdbc:postgresql://db/x", query="SELECT * FROM patient LIMIT 20")
    assert q["dbtable"] == "(SELECT * FROM patient LIMIT 20) AS q" and "partitionColumn" not in q
    with pytest.raises(ValueError):
        jdbc.jdbc_options("u", table="t", query="q")
    with pytest.raises(ValueError):
        jdbc.jdbc_options("u", table="t", partition_column="id")


def test_table_documents_serialise_dates_decimals_and_nulls(spark):
    from decimal import Decimal
    from tidewater.sinks.search import table_documents
    df = spark.createDataFrame(
        [(1, dt.date(2025, 1, 2), Decimal("12.50"), None, dt.datetime(2025, 1, 2, 3, 4, 5, 6))],
        "id bigint, d date, amount decimal(10,2), note string, ts timestamp")
    doc = table_documents(df, "things", ["d", "amount", "note", "ts"], "id").first()
    assert (doc["index"], doc["doc_id"]) == ("things", "1")
    assert json.loads(doc["doc"]) == {"d": "2025-01-02", "amount": 12.5, "note": None,
                                      "ts": "2025-01-02T03:04:05.000006Z"}


def test_steps_run_in_order_and_pandas_steps_stay_on_executors(spark):
    from tidewater.operators.steps import pandas_step, run_steps
    df = spark.range(5)
    out = run_steps(df, [lambda d: d.withColumn("x", F.col("id") * 2),
                         pandas_step(lambda p: p.assign(y=p["x"] + 1), "id bigint, x bigint, y bigint")])
    assert [tuple(r) for r in out.orderBy("id").collect()] == [(i, 2 * i, 2 * i + 1) for i in range(5)]


def test_fetch_and_land_jobs_parse_like_landed_tables(spark, tmp_out):
    from tidewater.functions.envelope import city_elements, city_envelopes, user_envelopes

    class FakeUserApi:
        """Stand-in user API: one made-up user per call."""

        def __call__(self, params):
            return 200, json.dumps({"results": [{"name": {"first": "Ana", "last": "Lee"},
                                                 "location": {"country": "Nowhere"},
                                                 "email": "ana@example.test",
                                                 "login": {"username": "007", "password": "pw"}}]})

    class FakeCityApi:
        """Stand-in city API: two made-up cities per page."""

        def __call__(self, params):
            page = int(params["page"])
            return 200, json.dumps({"results": [{"city": f"c{page}-{i}", "country": params["country"],
                                                 "count": i, "parameters": ["pm25"]} for i in range(2 * (page < 4))]})

    landed = http.fetch_users(spark, FakeUserApi, 4, f"{tmp_out}/users", partitions=2)
    landed = http.fetch_users(spark, FakeUserApi, 5, f"{tmp_out}/users", partitions=2)
    env = user_envelopes(landed).collect()
    assert len(env) == 9 and all(r.reason is None and r.username == "007" for r in env)
    cities = listings.fetch_cities(spark, FakeCityApi, "PT", f"{tmp_out}/cities")
    rows = city_elements(city_envelopes(cities)).collect()
    assert sorted(r.city for r in rows) == ["c1-0", "c1-1", "c2-0", "c2-1", "c3-0", "c3-1"]


def test_continuous_stream_resumes_from_checkpoint(spark, tmp_out):
    from tidewater.sinks.versioned import VersionedTable
    from tidewater.streaming.runner import apply_once, file_stream, start_continuous
    schema = spark.createDataFrame([], "k bigint").schema
    table = VersionedTable(spark, f"{tmp_out}/t", spark.createDataFrame([], "k bigint, n bigint").schema)
    merge = lambda cur, batch, _: (cur.unionByName(batch.groupBy("k").count().withColumnRenamed("count", "n"))
                                   .groupBy("k").agg(F.sum("n").alias("n")))
    spark.range(3).withColumnRenamed("id", "k").write.parquet(f"{tmp_out}/src/a")
    q = start_continuous(file_stream(spark, f"{tmp_out}/src/*", schema), apply_once(table, merge),
                         f"{tmp_out}/ckpt", "1 second")
    q.processAllAvailable()
    q.stop()
    spark.range(3).withColumnRenamed("id", "k").write.parquet(f"{tmp_out}/src/b")
    q = start_continuous(file_stream(spark, f"{tmp_out}/src/*", schema), apply_once(table, merge),
                         f"{tmp_out}/ckpt", "1 second")
    q.processAllAvailable()
    q.stop()
    assert sorted(map(tuple, table.read().collect())) == [(0, 2), (1, 2), (2, 2)]


def test_bulk_client_sends_index_actions_with_ids(monkeypatch):
    from tidewater.sinks import search

    sent = {}

    class _Answer:
        """Stands in for an HTTP response reporting no errors."""

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

        def read(self):
            return b'{"errors": false, "items": []}'

    def fake_urlopen(req, timeout=None):
        sent["url"], sent["body"], sent["headers"] = req.full_url, req.data.decode(), dict(req.header_items())
        return _Answer()

    monkeypatch.setattr(search.urllib.request, "urlopen", fake_urlopen)
    client = search.HttpBulkClient("http://search.invalid:9200/")
    client([("patients", "1", '{"id":1}'), ("patients", "2", '{"id":2,"note":null}')])
    lines = sent["body"].rstrip("\n").split("\n")
    assert sent["url"] == "http://search.invalid:9200/_bulk"
    assert [json.loads(x) for x in lines[0::2]] == [{"index": {"_index": "patients", "_id": "1"}},
                                                    {"index": {"_index": "patients", "_id": "2"}}]
    assert lines[1::2] == ['{"id":1}', '{"id":2,"note":null}']
    assert sent["body"].endswith("\n")


def test_http_client_statuses_and_retries(monkeypatch):
    import urllib.error

    calls = []

    class _Answer:
        """Stands in for a successful HTTP response."""
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

        def read(self):
            return b'{"results": []}'

    def fake_urlopen(url, timeout=None):
        calls.append(url)
        if "page=2" in url:
            raise urllib.error.HTTPError(url, 500, "error", {}, io.BytesIO(b'{"error": "x"}'))
        if "page=3" in url:
            raise urllib.error.URLError("unreachable")
        return _Answer()

    monkeypatch.setattr(http.urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(http.time, "sleep", lambda s: None)
    client = http.HttpJsonClient("http://api.invalid", "v2/cities", retries=2)
    assert client({"country": "PT", "page": "1"}) == (200, '{"results": []}')
    assert calls[-1] == "http://api.invalid/v2/cities?country=PT&page=1"
    assert client({"page": "2"}) == (500, '{"error": "x"}')
    before = len(calls)
    assert client({"page": "3"}) == (0, None)
    assert len(calls) - before == 3


def test_caller_query_over_tables_feeds_documents(spark, small_dir):
    from tidewater.sinks.search import table_documents
    from tidewater.sources.tables import Tables
    t = Tables(spark, small_dir)
    rows = t.sql("SELECT id, sex, country_code FROM patient WHERE sex = 'F'", ["patient"])
    docs = table_documents(rows, "female_patients", ["sex", "country_code"], "id").collect()
    assert docs and all(json.loads(d["doc"])["sex"] == "F" for d in docs)
    want = t.patient.where("sex = 'F'").count()
    assert len(docs) == want and len({d["doc_id"] for d in docs}) == want


def test_one_column_csv_keeps_all_rows_or_fails(spark, tmp_out):
    whole = spark.createDataFrame([("a",), ("",), (" b",)], "s string")
    write_csv(whole, f"{tmp_out}/whole", headers={"s": "Letter"})
    assert sorted(r.s for r in read_csv(spark, f"{tmp_out}/whole", whole.schema).collect()) == ["", " b", "a"]
    with pytest.raises(Exception, match="the only column"):
        write_csv(whole.union(spark.createDataFrame([(None,)], whole.schema)), f"{tmp_out}/null")
