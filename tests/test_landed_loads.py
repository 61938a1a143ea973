"""Link loads, city history, listings, shared refreshes, bulk files and unknown fields, case by case.

All rows and responses are made up for the tests.
"""

import datetime as dt
import json
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tidewater.functions.envelope import city_elements, city_envelopes, parse_body
from tidewater.operators.sequences import explode_range, with_neighbour
from tidewater.plans import cities, comorbidity, history, links, listings, shared_cities
from tidewater.sinks.search import escaped_id, index_documents, read_bulk
from tidewater.sinks.versioned import CommitLog
from tidewater.sources.http import RESPONSE_DDL, fetch_responses

T0 = dt.datetime(2025, 3, 1)


def landed(spark, rows):
    """City responses from (request, day, params, body or results)."""
    text = lambda body: body if body is None or isinstance(body, str) else json.dumps({"results": body})
    return spark.createDataFrame([(i, dt.date(2025, 1, day), T0 + dt.timedelta(hours=i), params, 200, text(body))
                                  for i, day, params, body in rows], RESPONSE_DDL)


# ------------------------------------------------------------------ links

def test_links_are_loaded_or_held(spark, tmp_out, monkeypatch):
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "id long")
    when = T0
    rows = [(1, 10, None, when, "a"), (1, 10, None, when, "a"), (1, 10, None, when, "A "), (1, 10, None, when, None),
            (None, 99, None, when, "a"), (2, 10, None, when, "a"), (1, None, None, when, "a")]
    data = spark.createDataFrame(rows, links.LINK_SCHEMA)
    tables = links.link_tables(spark, f"{tmp_out}/links")
    content = lambda: tuple(Counter(map(repr, tables.read(n).collect())) for n in ("links", "quarantine"))

    # A stop after the rows are written and before they are recorded leaves both tables empty.
    with monkeypatch.context() as stopped:
        stopped.setattr(CommitLog, "add", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            links.load_links(data, ids(1), ids(10), tables)
    assert content() == (Counter(), Counter())

    links.load_links(data, ids(1), ids(10), tables)
    assert tables.read("links").count() == 3
    assert {(r.patient_id, r.disease_id, tuple(r.reasons)) for r in tables.read("quarantine").collect()} == {
        (None, 99, ("null_patient", "unknown_disease")), (2, 10, ("unknown_patient",)), (1, None, ("null_disease",))}
    before = content()
    links.load_links(data, ids(1), ids(10), tables)
    assert content() == before and tables.n_commits() == 1

    # A patient who arrives later frees the link that waited.
    links.load_links(data.limit(0), ids(1, 2), ids(10), tables)
    assert tables.read("links").count() == 4 and tables.read("quarantine").count() == 2


# ------------------------------------------------------------------ sequences and history

def test_neighbours_are_found_across_buckets(spark):
    rows = [("a", i, None if i % 3 else i) for i in range(0, 60, 2)] + [("b", 7, 1), (None, 1, 2), (None, 30, 3)]
    df = spark.createDataFrame(rows, "k string, at long, v long").select(F.struct("k").alias("k"), "at", "v")
    for following in (False, True):
        got = {(r.k.k, r["at"]): r.n and (r.n.value,) for r in with_neighbour(
            df, "k", "at", F.floor(F.col("at") / 7), F.col("v"), "n", following).collect()}
        for key, at, _ in rows:
            others = [(o, v) for k, o, v in rows if k == key and (o > at if following else o < at)]
            assert got[key, at] == ((min(others) if following else max(others))[1:] if others else None)


def test_ranges_explode_in_chunks(spark):
    df = spark.createDataFrame([(1, 25_000), (5, 4), (7, 7)], "a long, b long")
    got = explode_range(df, F.col("a"), F.col("b"), "n").groupBy("a").agg(F.count("*"), F.min("n"), F.max("n")).collect()
    assert {tuple(r) for r in got} == {(1, 25_000, 1, 25_000), (7, 1, 7, 7)}


def test_a_value_that_returns_starts_a_new_period(spark):
    states = [(5, ["x"]), (5, ["x"]), (None, ["x"]), (None, ["x"]), (5, ["x"]), (5, ["x", None]), (5, [None, "x"]), (5, None)]
    rows = [("PT", "Faro", n, p, T0 + dt.timedelta(minutes=50 * i), i, 0) for i, (n, p) in enumerate(states)]
    rows += [("PT", "Faro", 9, None, rows[0][4], 0, 1), ("PT", "Faro", 5, ["x"], rows[0][4], 0, 2)]
    seen = spark.createDataFrame(rows, "country string, city string, count long, parameters array<string>, "
                                       "fetched_at timestamp, request_id long, pos int")
    got = sorted((r.valid_from, r["count"], r.parameters, r.valid_to) for r in history.city_history(seen).collect())
    starts = [rows[i][4] for i in (0, 2, 4, 5, 6, 7)]
    assert [(g[0], g[3]) for g in got] == list(zip(starts, [*starts[1:], None]))
    assert [g[1:3] for g in got] == [states[i] for i in (0, 2, 4, 5, 6, 7)]


# ------------------------------------------------------------------ listings

def test_missing_pages(spark):
    body = lambda found: json.dumps({"meta": {"found": found}, "results": []})
    page = lambda p, country="PT", limit="10": {"country": country, "limit": limit, "page": p}
    rows = [(1, 1, page("2"), body(55)), (2, 1, page("4"), body(51)), (3, 1, page("5"), None), (4, 1, page("9"), body(None)),
            (5, 1, page("0"), None), (6, 1, page("x"), None), (7, 1, {"limit": "10", "page": "1"}, body(11)),
            (8, 2, page("3"), None), (9, 2, page("3"), "{"), (10, 2, page("1"), body(None)), (11, 3, page("1"), body(10)),
            (12, 4, page("1", limit="5"), body(0)), (13, 5, page("2", None), None), (14, 1, page("1", limit="-1"), body(99))]
    got = listings.missing_city_pages(landed(spark, rows)).collect()
    assert sorted((r.ingest_date.day, r.country or "", r.page_limit, r.page) for r in got) == [
        (1, "", 10, 2), (1, "PT", 10, 1), (1, "PT", 10, 3), (1, "PT", 10, 5), (1, "PT", 10, 6), (2, "PT", 10, 3),
        (5, "", 10, 2)]


class Api:
    """A listing of 11 pages; every third attempt on a page succeeds, some pages never do."""

    broken: set = set()

    def __init__(self, broken=()):
        self.broken, self.calls = set(broken), Counter()

    def __call__(self, params):
        page = int(params["page"])
        self.calls[page] += 1
        if page in self.broken or self.calls[page] % 2:
            return 503, None
        return 200, json.dumps({"results": [{"city": f"{params['country']}{page}"}] if page <= 11 else []})


def test_a_stopped_fetch_goes_on_where_it_ended(spark, tmp_out):
    countries = spark.createDataFrame([("PT",), ("ES",)], "iso string")

    def client(broken):
        # Two calls per request, as a client that retries makes them.
        def build():
            api = Api(broken)
            return lambda params: max(api(params), api(params), key=lambda answer: answer[1] is not None)
        return lambda asked: fetch_responses(asked, build)

    with pytest.raises(RuntimeError, match="2 pages still fail"):
        listings.fetch_listings(listings.city_listings(countries), client({3}), f"{tmp_out}/landing", failed_rounds=2)
    done = {r.request_id for r in listings.read_landed(spark, f"{tmp_out}/landing").where("status = 200").collect()}
    got = listings.fetch_listings(listings.city_listings(countries), client(()), f"{tmp_out}/landing")
    again = got.where("status = 200").collect()
    assert len({(r.params["country"], r.params["page"]) for r in again}) == len(again) == len(done) + 2
    pages = {(r.country, r.page): (r.cities, r.attempts) for r in listings.listed_cities(got).collect()}
    assert {k: v[0] for k, v in pages.items()} == {(c, p): [f"{c}{p}"] for c in ("PT", "ES") for p in range(1, 12)}
    assert all((attempts > 1) == (page == 3) for (_, page), (_, attempts) in pages.items())


# ------------------------------------------------------------------ comorbidity

def test_pairs_of_a_patient_with_many_diseases(spark):
    sets = {1: range(0, 180), 2: [3, 4, 4, 179], 3: [5], 4: [3, 500], None: [1, 2]}
    rows = [(p, d) for p, own in sets.items() for d in own]
    diseases = spark.createDataFrame([(i, f"d{i % 9}") for i in range(200)], "id long, name string")
    got = comorbidity.disease_comorbidity(spark.createDataFrame(rows, "patient_id long, disease_id long"), diseases)
    want = Counter(pair for p, own in sets.items() if p for pair in combinations(sorted({d for d in own if d < 200}), 2))
    rows = got.collect()
    assert {(r.disease_id_a, r.disease_id_b): r.n_both for r in rows} == want and len(rows) == len(want)
    pair = next(r for r in rows if (r.disease_id_a, r.disease_id_b) == (3, 4))
    assert (pair.n_a, pair.n_b, pair.lift) == (3, 2, 2 * 4 / 6)


# ------------------------------------------------------------------ bulk file

def test_bulk_file_bytes(spark, tmp_out):
    names = [("P/T", 'a"b\\c'), ("P", "T/a"), ("%2F", "line\nbreak\t\x01é/🙂"), ("P%2FT", "{\"index\":")]
    snapshot = spark.createDataFrame([(c, n, None, [None, "x,y"], T0) for c, n in names],
                                     "country string, city string, count long, parameters array<string>, fetched_at timestamp")
    docs = cities.snapshot_documents(snapshot, doc_id=escaped_id(F.col("country"), F.col("city")))
    for _ in range(2):
        index_documents(docs, bulk_path=f"{tmp_out}/bulk")
    content = "".join(r.value for r in spark.read.text(f"{tmp_out}/bulk", wholetext=True).collect())
    dump = lambda value: json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    want = {}
    for country, city in names:
        doc_id = country.replace("%", "%25").replace("/", "%2F") + "/" + city
        want[doc_id] = (dump({"index": {"_index": "air_quality", "_id": doc_id}}), dump(
            {"city": city, "country": country, "count": None, "parameters": [None, "x,y"],
             "fetched_at": "2025-03-01T00:00:00.000000Z"}))
        assert "\n".join([*want[doc_id], ""]) in content
    assert len(want) == 4 and content.endswith("\n") and content.count("\n") == 8
    got = read_bulk(spark, f"{tmp_out}/bulk").collect()
    assert len(got) == 4 and {r.doc_id: (r.action, r.doc) for r in got} == want


# ------------------------------------------------------------------ unknown fields


# ------------------------------------------------------------------ shared refresh

def test_a_refresh_replaces_its_own_country(spark, tmp_out):
    city = lambda name, n=1: {"city": name, "country": "PT", "count": n}
    of = lambda country: {"country": country} if country else {}
    rows = [(1, 1, of("PT"), [city("old")]), (2, 1, of("ES"), [city("kept"), city("kept")]), (3, 1, of(None), [city("none")]),
            (4, 1, of("FR"), [city("gone")]), (5, 2, of("PT"), [city("new")]), (6, 2, of("ES"), [city("bad", 3_000_000_000)]),
            (7, 2, of("FR"), []), (8, 3, of("PT"), [city("late")]), (9, 3, of("PT"), "{")]
    tables = shared_cities.shared_tables(spark, f"{tmp_out}/shared")
    content = lambda: sorted((r.requested_country or "", r.refreshed_on.day, r.city) for r in shared_cities.shared_cities(tables).collect())
    shared_cities.refresh_shared(landed(spark, rows[:4]), tables)
    assert content() == [("", 1, "none"), ("ES", 1, "kept"), ("ES", 1, "kept"), ("FR", 1, "gone"), ("PT", 1, "old")]
    for _ in range(2):
        shared_cities.refresh_shared(landed(spark, rows), tables)
        assert content() == [("", 1, "none"), ("ES", 1, "kept"), ("ES", 1, "kept"), ("PT", 2, "new")]
    assert tables.n_commits() == 2


# ------------------------------------------------------------------ column rules

@pytest.mark.parametrize("count, reason", [("9" * 45, "count_range"), ("-" + "9" * 45, "count_range"), ("1.5", "count_null"),
                                           ("3000000000", "count_range"), ("12", None), ('"' + "7" * 45 + '"', "count_range")])
def test_counts_of_any_length_are_judged_by_range(spark, count, reason):
    rows = landed(spark, [(1, 1, {"country": "PT"}, '{"results":[{"city":"a","country":"PT","count":%s}]}' % count)])
    assert [r.violations for r in cities.city_load_contract(rows).collect()] == [[reason] if reason else []]
    assert [r.reason for r in cities.city_quarantine(rows).collect()] == ([reason] if reason else [])


def test_responses_can_be_unwrapped_before_they_are_parsed(spark):
    body = '{"results":[{"city":"a","country":"PT","count":1}]}'
    rows = landed(spark, [(1, 1, {}, f"payload={body};"), (2, 1, {}, "payload=[1];"), (3, 1, {}, "payload={};"), (4, 1, {}, "none")])
    unwrap = lambda text: parse_body(F.regexp_extract(text, "payload=(.*);", 1))
    assert {r.reason for r in city_envelopes(rows).collect()} == {"invalid_json"}
    got = city_envelopes(rows, parse=unwrap)
    assert {r.request_id: r.reason for r in got.collect()} == {1: None, 2: "invalid_json", 3: "no_results", 4: "invalid_json"}
    assert [r.city for r in city_elements(got).collect()] == ["a"]
