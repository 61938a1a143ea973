"""Property tests: codecs round-trip arbitrary text exactly. Each example is a
batch of random values checked in one Spark job."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.literals import decode_array_literal, encode_array_literal
from tidewater.plans.records import parse_python_records
from tidewater.sinks.files import write_csv
from tidewater.sources.files import read_csv

# Printable text plus the characters the codecs must treat specially.
TEXT = st.text(alphabet=st.sampled_from(list(string.printable) + ["é", "ß", "中", " ", "'", '"', "\\"]),
               max_size=30)
LISTS = st.one_of(st.none(), st.lists(st.one_of(TEXT, st.none()), max_size=5))
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(LISTS, min_size=1, max_size=60))
def test_array_literal_round_trip(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, p array<string>")
    back = df.select("i", "p", decode_array_literal(encode_array_literal(F.col("p"))).alias("q"))
    for r in back.collect():
        assert r.p == r.q


@SLOW
@given(st.lists(st.tuples(TEXT, st.one_of(TEXT, st.none()), st.booleans() | st.none()), min_size=1,
                max_size=60))
def test_python_literal_round_trip(spark, values):
    records = [{"id": i, "first_name": a, "last_name": "x", "sex": None, "notes": b, "smoker": c}
               for i, (a, b, c) in enumerate(values)]
    df = spark.createDataFrame([(repr(r),) for r in records], "text string")
    got = sorted((r.asDict() for r in parse_python_records(df).collect()), key=lambda r: r["id"])
    assert got == records


@SLOW
@given(st.lists(st.one_of(TEXT, st.none()), min_size=1, max_size=60))
def test_csv_round_trip(spark, tmp_path_factory, values):
    out = str(tmp_path_factory.mktemp("csv"))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i bigint, s string")
    write_csv(df, out)
    back = read_csv(spark, out, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()), key=lambda r: r[0])


def _sequential_days(rows, taken):
    """Brute force: take days in order; refuse a day whose emails repeat or are taken."""
    loaded, taken = {}, set(taken)
    for day in sorted({d for d, _ in rows}):
        emails = [e for d, e in rows if d == day]
        if len(set(emails)) == len(emails) and not taken & set(emails):
            for e in emails:
                loaded[e] = day
            taken |= set(emails)
    return loaded


DAY_EMAIL = st.tuples(st.integers(1, 6), st.sampled_from(["a", "b", "c", "d", "e"]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DAY_EMAIL, min_size=1, max_size=14), st.sets(st.sampled_from(["a", "b", "c", "d", "e"]),
                                                              max_size=2))
def test_strict_days_equal_sequential_processing(spark, rows, accounts):
    import datetime as dt
    from tidewater.plans.users import USER_COLUMNS, resolve_strict_days
    acc = spark.createDataFrame(
        [(i, dt.date(2025, 1, d), e) for i, (d, e) in enumerate(rows)],
        "request_id bigint, ingest_date date, email string")
    target = spark.createDataFrame([tuple([e] * len(USER_COLUMNS)) for e in sorted(accounts)],
                                   ", ".join(f"{c} string" for c in USER_COLUMNS))
    days = {r["ingest_date"].day: r["accepted"] for r in resolve_strict_days(acc, target).collect()}
    want = _sequential_days(rows, accounts)
    assert set(days) == {d for d, _ in rows}
    for d, ok in days.items():
        emails = [e for dd, e in rows if dd == d]
        assert ok == all(want.get(e) == d for e in emails)


def test_strict_days_take_one_pass_however_long_the_chain(spark):
    import datetime as dt
    from tidewater.plans.users import USERS_SCHEMA, resolve_strict_days
    target = spark.createDataFrame([], USERS_SCHEMA)

    def resolve(n_days, group):
        # Day d shares one email with day d - 1, across the end of 1969.
        rows = [(dt.date(1969, 12, 1) + dt.timedelta(d), f"e{d + k}") for d in range(n_days) for k in (0, 1)]
        acc = spark.createDataFrame(rows, "ingest_date date, email string")
        spark.sparkContext.setJobGroup(group, group)
        days = sorted(map(tuple, resolve_strict_days(acc, target).collect()))
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        return [accepted for _, accepted in days], jobs

    # Adaptive execution splits a query into jobs as it goes, not always the same number.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        few, jobs_few = resolve(3, "three-days")
        many, jobs_many = resolve(130, "many-days")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert few == [True, False, True] and many == [True, False] * 65
    assert jobs_many == jobs_few
