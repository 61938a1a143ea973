"""Landed data as it really comes: tables in part files, odd JSON, repeated loads, clock changes.

All records and bodies here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of_spark
from tidewater.functions.envelope import city_elements, city_envelopes, land_user_envelopes, user_envelopes
from tidewater.functions.literals import python_literal_to_json
from tidewater.functions.records import iso_utc, utc_date
from tidewater.operators.contracts import LoadRejected
from tidewater.plans import cities, clinical, models, users
from tidewater.sinks.files import write_csv
from tidewater.sinks.versioned import VersionedTable
from tidewater.streaming import jobs

USER = {"name": {"first": "Ana", "last": "Lee"}, "location": {"country": "Nowhere"}, "email": "ana@example.test",
        "login": {"username": "007", "password": "pw"}}


def landed(spark, bodies, first=1, day=dt.date(2025, 1, 1)):
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(first + i, day, at, {"country": "PT"}, 200, b) for i, b in enumerate(bodies)],
        "request_id long, ingest_date date, fetched_at timestamp, params map<string,string>, status int, body string")


def test_streams_read_tables_stored_as_part_files(spark, small_dir, tmp_out):
    for name in ("patient_disease", "disease", "model_scores", "city_responses"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_out}/{name}.parquet")
    t = clinical.Tables(spark, small_dir)
    for stream, batch in (
            (jobs.run_gate_runs_streaming, models.label_runs(t.model_scores)),
            (jobs.run_city_refresh_streaming, cities.city_latest_snapshot(t.city_responses))):
        assert rows_of_spark(stream(spark, tmp_out)) == rows_of_spark(batch)
    assert rows_of_spark(jobs.run_disease_counts_streaming(spark, tmp_out)) == rows_of_spark(
        jobs.run_disease_counts_streaming(spark, small_dir))


@pytest.mark.parametrize("body, reason", [
    ('{"results":[]}', None), (' {"results":[],"results":[]} ', None), ('{"results":[]} x', "invalid_json"),
    ('{"results":[]}{"results":[]}', "invalid_json"), ('{"results":[]},{"a":1}', "invalid_json"),
    ('{"results":[]},"end of body"', "invalid_json"), ('{"results":[]}],[1', "invalid_json"), ("", "invalid_json"),
    (None, "null_body"), ('{"results":[', "invalid_json"), ('{"a":1}', "no_results"), ("[1]", "invalid_json")])
def test_a_body_is_one_json_object(spark, body, reason):
    assert city_envelopes(landed(spark, [body])).first().reason == reason


def test_counts_keep_their_reason_whatever_their_size(spark):
    counts = ["5", "99999999999999999999", "3000000000", "null", "5.7", "true"]
    body = '{"results":[%s]}' % ",".join('{"city":"a","country":"PT","count":%s}' % c for c in counts)
    rows = cities.city_load_contract(landed(spark, [body])).orderBy("pos").collect()
    assert [r.violations for r in rows] == [[], ["count_range"], ["count_range"], *[["count_null"]] * 3]
    got = city_elements(city_envelopes(landed(spark, [body]))).orderBy("pos").collect()
    assert [r["count"] for r in got] == [5, None, 3000000000, None, None, None]


def test_quarantine_keeps_earlier_loads(spark, tmp_out):
    target, quarantine = f"{tmp_out}/users", f"{tmp_out}/q"
    for first in (1, 10, 10):
        users.load_keep_first(spark, landed(spark, [None, json.dumps({"results": [USER]})], first), target, quarantine)
    assert sorted(r.request_id for r in users.read_quarantine(spark, quarantine).collect()) == [1, 10]
    users.write_quarantine(users.rejected_users(landed(spark, [])), f"{tmp_out}/none")
    assert users.read_quarantine(spark, f"{tmp_out}/none").count() == 0


def test_a_request_landed_twice_counts_once(spark, tmp_out):
    rows = landed(spark, [json.dumps({"results": [USER]})])
    for _ in range(2):
        land_user_envelopes(rows, tmp_out + "/landed")
    assert user_envelopes(spark.read.parquet(tmp_out + "/landed")).count() == 1


def test_utc_text_does_not_move_with_the_session_zone(spark):
    times = ["2025-03-09T02:30:00Z", "2025-03-09T07:30:00.000001Z", "2025-11-02T05:59:59.5Z", "1969-12-31T23:59:59Z"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.to_timestamp("value")
        rows = spark.createDataFrame([(t,) for t in times], "value string").select(
            iso_utc(ts).alias("text"), utc_date(ts).cast("string").alias("day")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [dt.datetime.fromisoformat(r.text) for r in rows] == [dt.datetime.fromisoformat(t) for t in times]
    assert [r.day for r in rows] == [t[:10] for t in times]


def test_python_literals_with_wide_escapes(spark):
    records = [{"a": "\U000e0001x\\U0001F600", "b": "\U0001f600"}, {"a": "plain"}]
    rows = spark.createDataFrame([(repr(r),) for r in records], "value string").select(
        python_literal_to_json(F.col("value")).alias("j")).collect()
    assert [json.loads(r.j) for r in rows] == records


def test_staged_files_with_bad_rows_change_nothing(spark, tmp_out):
    table = VersionedTable(spark, f"{tmp_out}/air", cities.AIR_QUALITY_SCHEMA)
    for name, count, works in (("good", 5, True), ("bad", 3_000_000_000, False)):
        rows = spark.createDataFrame([("b", "PT", 1, ["x"]), ("a;", "PT", count, None)],
                                     "city string, country string, count long, parameters array<string>")
        cities.write_city_staging(rows, f"{tmp_out}/{name}")
        if works:
            cities.load_staged_cities(spark, f"{tmp_out}/{name}", table, f"{tmp_out}/rejects")
        else:
            with pytest.raises(LoadRejected):
                cities.load_staged_cities(spark, f"{tmp_out}/{name}", table, f"{tmp_out}/rejects")
    assert [tuple(r) for r in table.read().orderBy("id").collect()] == [(1, "a;", "PT", 5, None), (2, "b", "PT", 1, ["x"])]
    user = ("Ana", "Lee", "Nowhere", "007", "pw", "ana@example.test")
    write_csv(spark.createDataFrame([user, user], users.USERS_SCHEMA), f"{tmp_out}/twice", header=False)
    with pytest.raises(LoadRejected):
        users.load_staged_users(spark, f"{tmp_out}/twice", f"{tmp_out}/users", f"{tmp_out}/repeats")
