"""Hand-written edge cases for the semantic decisions of the jobs.

All rows below are made up for the tests.
"""

import datetime as dt
import glob
import json
import math

import pytest
from pyspark.sql import functions as F

from tidewater.functions.envelope import city_elements, city_envelopes, user_envelopes
from tidewater.operators.contracts import LoadRejected, SchemaContractError
from tidewater.plans import cities, clinical, models, users
from tidewater.sinks.versioned import VersionedTable

LINKS = "patient_id bigint, disease_id bigint, diagnosed_on date, recorded_at timestamp, source string"
DISEASES = "id bigint, name string, icd_code string, category string, created_at timestamp"
PATIENTS = "id bigint, sex string"
TS = dt.datetime(2025, 3, 1, 12, 0, 0)
D = dt.date(2025, 2, 20)


def link(p, d):
    return (p, d, D, TS, "clinic")


def test_disease_counts_keep_ids_apart_and_one_missing_group(spark):
    diseases = spark.createDataFrame(
        [(1, "Cataract", None, None, TS), (2, "Cataract", None, None, TS), (3, "Unlinked", None, None, TS)],
        DISEASES)
    links = spark.createDataFrame(
        [link(10, 1), link(10, 1), link(11, 2), link(12, 99), link(None, None)], LINKS)
    got = sorted(clinical.disease_counts(links, diseases).collect(), key=lambda r: (r[0] or "", r[1]))
    assert [tuple(r) for r in got] == [(None, 2), ("Cataract", 1), ("Cataract", 2)]


def test_cohort_is_one_zero_row_when_nothing_matches(spark):
    diseases = spark.createDataFrame([(1, "Flu", None, None, TS)], DISEASES)
    links = spark.createDataFrame([link(10, 1)], LINKS)
    patients = spark.createDataFrame([(10, "f"), (11, None)], PATIENTS)
    rows = clinical.cohort_by_sex(links, diseases, patients, "Cataract").collect()
    assert [tuple(r) for r in rows] == [(0, 0)]
    rows = clinical.cohort_by_sex(links.limit(0), diseases, patients, "Flu").collect()
    assert [tuple(r) for r in rows] == [(0, 0)]


def test_cohort_counts_exact_sex_and_name_only(spark):
    diseases = spark.createDataFrame(
        [(1, "Cataract", None, None, TS), (2, "cataract ", None, None, TS), (3, "Cataract", None, None, TS)],
        DISEASES)
    patients = spark.createDataFrame([(10, "F"), (11, "M"), (12, " F"), (13, "U")], PATIENTS)
    links = spark.createDataFrame(
        [link(10, 1), link(10, 1), link(11, 3), link(12, 1), link(13, 1), link(10, 2), link(99, 1)], LINKS)
    assert tuple(clinical.cohort_by_sex(links, diseases, patients).first()) == (2, 1)


def test_json_array_is_null_without_links(spark):
    diseases = spark.createDataFrame([(1, "Flu", None, None, TS)], DISEASES)
    links = spark.createDataFrame([], LINKS)
    assert clinical.disease_counts_json(links, diseases).first()["counts_json"] is None


def test_json_array_parses_to_the_counts(spark, small_dir):
    text = clinical.run_disease_counts_json(spark, small_dir).first()["counts_json"]
    got = sorted((e["name_disease"] or "", e["number_pacients"]) for e in json.loads(text))
    t = clinical.Tables(spark, small_dir)
    want = sorted((r[0] or "", r[1]) for r in clinical.disease_counts(t.patient_disease, t.disease).collect())
    assert got == want


def test_country_extract_fails_on_a_missing_column(spark):
    df = spark.createDataFrame([("PT", "Portugal")], "iso string, country string")
    with pytest.raises(SchemaContractError):
        clinical.country_extract(df)


def test_patient_sample_is_lowest_ids_in_order_with_nulls(spark, small_dir):
    text = clinical.run_patient_sample_json(spark, small_dir, n=5).first()["patients_json"]
    recs = json.loads(text)
    ids = sorted(r["id"] for r in clinical.Tables(spark, small_dir).patient.select("id").collect())
    assert [r["id"] for r in recs] == ids[:5]
    assert all(set(r) == set(clinical.Tables(spark, small_dir).patient.columns) for r in recs)
    empty = spark.createDataFrame([], "id bigint, name string")
    assert clinical.patient_sample_json(empty).first()["patients_json"] is None


def test_sample_and_dense_ids_do_not_depend_on_partitioning(spark, small_dir):
    from tidewater.operators.dense_ids import with_dense_id
    t = clinical.Tables(spark, small_dir)
    a = clinical.patient_sample_json(t.patient.repartition(1)).first()[0]
    b = clinical.patient_sample_json(t.patient.repartition(7)).first()[0]
    assert a == b
    rows = cities.city_records(t.city_responses).select("request_id", "pos")
    one = {(r[0], r[1]): r[2] for r in with_dense_id(rows.repartition(1), ["request_id", "pos"],
                                                      num_partitions=1).collect()}
    many = {(r[0], r[1]): r[2] for r in with_dense_id(rows.repartition(5), ["request_id", "pos"],
                                                       num_partitions=6).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, len(one) + 1))


USER_BODY = {"results": [{"name": {"first": "Ana", "last": "O'Neil"}, "location": {"country": "Nowhere"},
                          "email": "ana@example.test", "login": {"username": "007", "password": "pw"}}]}


def responses(spark, bodies):
    rows = [(i + 1, dt.date(2025, 1, 1 + i // 3), TS + dt.timedelta(minutes=i), 200, b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, ingest_date date, fetched_at timestamp, "
                                       "status int, body string")


def test_user_envelope_reasons(spark):
    missing_login = {"results": [{k: v for k, v in USER_BODY["results"][0].items() if k != "login"}]}
    bodies = [None, '{"results": [', "[1, 2]", '{"error": "x"}', '{"results": null}', '{"results": []}',
              json.dumps(missing_login), json.dumps(USER_BODY)]
    env = {r["request_id"]: r["reason"] for r in user_envelopes(responses(spark, bodies)).collect()}
    assert env == {1: "null_body", 2: "invalid_json", 3: "invalid_json", 4: "no_results",
                   5: "null_results", 6: "empty_results", 7: "missing_field", 8: None}


def test_user_fields_are_kept_exactly(spark):
    body = {"results": [{"name": {"first": " Zoë ", "last": "x" * 5000}, "location": {"country": "Nowhere"},
                         "email": " A@B.test", "login": {"username": "007", "password": "p,\"q"}},
                        {"name": {"first": "ignored"}}]}
    row = user_envelopes(responses(spark, [json.dumps(body)])).first()
    assert (row["first_name"], row["username"], row["email"], row["password"]) == (" Zoë ", "007", " A@B.test",
                                                                                  'p,"q')
    assert len(row["last_name"]) == 5000 and row["reason"] is None


def test_keyed_append_keeps_first_and_rerun_adds_nothing(spark, tmp_out):
    b1 = json.loads(json.dumps(USER_BODY))
    b2 = json.loads(json.dumps(USER_BODY))
    b2["results"][0]["login"]["password"] = "second"
    b3 = json.loads(json.dumps(USER_BODY))
    b3["results"][0]["email"] = "old@example.test"
    resp = responses(spark, [json.dumps(b1), json.dumps(b2), json.dumps(b3), None])
    target = f"{tmp_out}/users"
    spark.createDataFrame([("O", "Ld", "X", "u", "p", "old@example.test")], users.USERS_SCHEMA).write.parquet(target)
    first = users.load_keep_first(spark, resp, target, f"{tmp_out}/q")
    again = users.load_keep_first(spark, resp, target, f"{tmp_out}/q")
    rows = sorted(tuple(r) for r in again.collect())
    assert rows == sorted(tuple(r) for r in first.collect())
    assert len(rows) == 2
    assert [r for r in rows if r[5] == "ana@example.test"][0][4] == "pw"
    assert [r for r in rows if r[5] == "old@example.test"][0][0] == "O"
    assert spark.read.parquet(f"{tmp_out}/q").first()["reason"] == "null_body"


def test_strict_load_refuses_and_leaves_target(spark, tmp_out):
    resp = responses(spark, [json.dumps(USER_BODY), json.dumps(USER_BODY)])
    target = f"{tmp_out}/users"
    with pytest.raises(LoadRejected) as err:
        users.load_strict(spark, resp, target, f"{tmp_out}/conflicts")
    assert err.value.count == 1
    assert [r.email for r in spark.read.parquet(err.value.path).collect()] == ["ana@example.test"]
    assert spark.read.parquet(target).count() == 0
    ok = users.load_strict(spark, responses(spark, [json.dumps(USER_BODY)]), target, f"{tmp_out}/conflicts")
    assert ok.count() == 1


def test_merge_is_idempotent(spark, small_dir):
    t = users.Tables(spark, small_dir)
    once = users.merge_latest(t.user_accounts, t.user_responses)
    twice = users.merge_latest(once, t.user_responses)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def _brute_force_daily(acc_rows, account_rows):
    taken = {r[5] for r in account_rows}
    out = [(*r, None) for r in account_rows]
    days = sorted({r[1] for r in acc_rows})
    for day in days:
        rows = [r for r in acc_rows if r[1] == day]
        emails = [r[7] for r in rows]
        if len(set(emails)) != len(emails) or any(e in taken for e in emails):
            continue
        for r in rows:
            out.append((*r[2:], day))
            taken.add(r[7])
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_daily_strict_equals_sequential_days(spark, small_dir, odd_dir, folder):
    d = small_dir if folder == "small" else odd_dir
    t = users.Tables(spark, d)
    acc = [tuple(r) for r in users.accepted_users_all_days(t.user_responses).collect()]
    accounts = [tuple(r) for r in t.user_accounts.select(*users.USER_COLUMNS).collect()]
    final, report = users.load_strict_daily(t.user_responses, t.user_accounts)
    want = _brute_force_daily(acc, accounts)
    assert sorted(map(tuple, final.collect()), key=repr) == want
    loaded_on = {r[5]: r[6] for r in want if r[6] is not None}
    loaded_days = set(loaded_on.values())
    refused = {}
    for r in report.collect():
        refused.setdefault(r["ingest_date"], []).append(r["email"])
    assert set(refused) == {r[1] for r in acc} - loaded_days
    in_target = {r[5] for r in accounts}
    for day, emails in refused.items():
        assert len(emails) == len(set(emails))
        for e in emails:
            same_day = [r for r in acc if r[1] == day and r[7] == e]
            earlier = e in loaded_on and loaded_on[e] < day
            assert len({r[0] for r in same_day}) > 1 or e in in_target or earlier


def test_daily_strict_chain_of_days(spark):
    # e1 on days 1,2; e2 on days 2,3; e3 on days 3,4: day 1 loads, 2 is refused (e1),
    # 3 loads (its e2 only met refused day 2) and 4 is refused (e3).
    def body(email):
        b = json.loads(json.dumps(USER_BODY))
        b["results"][0]["email"] = email
        return json.dumps(b)
    rows = []
    for i, (day, email) in enumerate([(1, "e1"), (2, "e1"), (2, "e2"), (3, "e2"), (3, "e3"), (4, "e3")]):
        rows.append((i + 1, dt.date(2025, 1, day), TS, 200, body(email)))
    resp = spark.createDataFrame(rows, "request_id bigint, ingest_date date, fetched_at timestamp, "
                                       "status int, body string")
    target = spark.createDataFrame([], users.USERS_SCHEMA)
    final, report = users.load_strict_daily(resp, target)
    assert sorted((r["email"], r["loaded_on"].day) for r in final.collect()) == [("e1", 1), ("e2", 3), ("e3", 3)]
    assert sorted(r["ingest_date"].day for r in report.collect()) == [2, 4]


CITY = "request_id bigint, ingest_date date, fetched_at timestamp, params map<string,string>, " \
       "status int, body string"


def city_resp(spark, bodies, country="PT"):
    return spark.createDataFrame(
        [(i + 1, dt.date(2025, 1, 1), TS + dt.timedelta(hours=i), {"country": country}, 200, b)
         for i, b in enumerate(bodies)], CITY)


def test_city_elements_and_envelopes(spark):
    body = {"results": [{"city": "007", "country": "PT", "count": 3000000000, "parameters": None},
                        {"city": "a;b", "country": "PT", "count": 5, "parameters": ["pm25", " o3", 'x,"y}']},
                        {"country": "PT", "count": 1}]}
    resp = city_resp(spark, [json.dumps(body), '{"results": []}', '{"meta": {}}', None])
    env = {r["request_id"]: (r["reason"], r["n_results"]) for r in city_envelopes(resp).collect()}
    assert env == {1: (None, 3), 2: (None, 0), 3: ("no_results", None), 4: ("null_body", None)}
    els = sorted(city_elements(city_envelopes(resp)).collect(), key=lambda r: r["pos"])
    assert [(r["pos"], r["city"], r["count"]) for r in els] == [(0, "007", 3000000000), (1, "a;b", 5),
                                                               (2, None, 1)]
    assert els[1]["parameters"] == ["pm25", " o3", 'x,"y}']
    q = sorted(map(tuple, cities.city_quarantine(resp).collect()), key=repr)
    assert q == sorted([(1, 0, "count_range"), (1, 2, "city_null"), (3, None, "no_results"),
                        (4, None, "null_body")], key=repr)


def test_strict_refresh_keeps_previous_version(spark, tmp_out):
    good = {"results": [{"city": "Lisboa", "country": "PT", "count": 7, "parameters": ["pm25"]}]}
    bad = {"results": [{"city": None, "country": "PT", "count": 7}]}
    table = VersionedTable(spark, f"{tmp_out}/aq", cities.AIR_QUALITY_SCHEMA)
    first = cities.refresh_air_quality(spark, city_resp(spark, [json.dumps(good)]), table, f"{tmp_out}/q",
                                       strict=True)
    assert [tuple(r) for r in first.collect()] == [(1, "Lisboa", "PT", 7, ["pm25"])]
    with pytest.raises(LoadRejected):
        cities.refresh_air_quality(spark, city_resp(spark, [json.dumps(good), json.dumps(bad)]), table,
                                   f"{tmp_out}/q", strict=True)
    assert [tuple(r) for r in table.read().collect()] == [(1, "Lisboa", "PT", 7, ["pm25"])]


def test_refresh_rerun_gives_same_rows_and_ids(spark, small_dir):
    a = cities.run_refresh_air_quality(spark, small_dir)
    b = cities.run_refresh_air_quality(spark, small_dir)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_snapshot_upsert_is_idempotent_and_latest_wins(spark, tmp_out):
    table = VersionedTable(spark, f"{tmp_out}/snap", cities.SNAPSHOT_SCHEMA)
    new = {"results": [{"city": "Porto", "country": "PT", "count": 2}]}
    old = {"results": [{"city": "Porto", "country": "PT", "count": 1}]}
    resp = city_resp(spark, [json.dumps(old), json.dumps(new)])
    updates = cities.latest_per_city(cities.city_observations(resp))
    cities.upsert_snapshot(table, updates, 0)
    cities.upsert_snapshot(table, updates, 1)
    late = cities.latest_per_city(cities.city_observations(resp.where("request_id = 1")))
    cities.upsert_snapshot(table, late, 2)
    rows = table.read().collect()
    assert len(rows) == 1 and rows[0]["count"] == 2


def scores(spark, rows):
    return spark.createDataFrame([(r, m, a, TS) for r, m, a in rows],
                                 "run_id bigint, model string, accuracy double, trained_at timestamp")


def test_gate_threshold_null_and_nan(spark):
    nan = float("nan")
    df = scores(spark, [(1, "model_a", 0.5), (1, "model_b", 0.5), (2, "model_a", None), (3, "model_a", nan),
                        (4, "model_a", 0.51), (4, "model_b", None)])
    got = {r["run_id"]: r["label"] for r in models.label_runs(df).collect()}
    assert got == {1: "inaccurate", 2: "inaccurate", 3: "inaccurate", 4: "accurate"}


def test_two_runs_of_three_scores(spark):
    df = scores(spark, [(1, "model_a", 0.4682), (1, "model_b", 0.0323), (1, "model_c", 0.2019),
                        (2, "model_a", 0.3558), (2, "model_b", 0.6285), (2, "model_c", 0.6082)])
    got = {r["run_id"]: r["label"] for r in models.label_runs(df).collect()}
    assert got == {1: "inaccurate", 2: "accurate"}


def test_best_model_ties_and_case(spark):
    nan = float("nan")
    df = scores(spark, [(1, "MODEL_B", 0.7), (1, "model_a", 0.7), (2, "model_a", nan)])
    got = {r["run_id"]: (r["model"], r["best_accuracy"]) for r in models.best_model_per_run(df).collect()}
    assert got == {1: ("model_a", 0.7), 2: (None, None)}


def test_incomplete_runs_lists(spark):
    df = scores(spark, [(1, "model_a", 0.1), (1, "MODEL_A", 0.2), (1, "model_b", None), (2, "model_a", 0.1),
                        (2, "model_b", 0.1), (2, "model_c", 0.1)])
    got = {r["run_id"]: (r["missing"], r["repeated"], r["invalid"]) for r in models.incomplete_runs(df).collect()}
    assert got == {1: (["model_c"], ["model_a"], ["model_b"])}


def test_approx_estimates_within_five_percent(spark, small_dir):
    t = clinical.Tables(spark, small_dir)
    exact = {r["disease_id"]: r["n_patients"] for r in
             clinical.disease_distinct_patients(t.patient_disease, t.disease).collect()}
    approx = {r["disease_id"]: r["n_patients_approx"] for r in
              clinical.approx_distinct_patients_per_disease(t.patient_disease, t.disease).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    emails = users.approx_distinct_emails_daily(t.user_responses).collect()
    acc = users.accepted_users_all_days(t.user_responses)
    exact_e = {r[0]: r[1] for r in acc.groupBy("ingest_date").agg(F.count_distinct("email")).collect()}
    assert {r[0] for r in emails} == set(exact_e)
    assert all(abs(r[1] - exact_e[r[0]]) <= 0.05 * exact_e[r[0]] for r in emails)


def test_quantiles_within_one_percent_of_rank(spark, small_dir):
    t = clinical.Tables(spark, small_dir)
    vals = cities.city_records(t.city_responses).where("count is not null")
    groups = {}
    for r in vals.select("requested_country", "count").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in cities.approx_count_quantiles_by_country(t.city_responses).collect():
        xs = sorted(groups[r["country"]])
        n = len(xs)
        assert r["n_values"] == n
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_index_documents_have_stable_ids_and_listed_columns(spark, small_dir, tmp_out):
    from tidewater.sinks.search import index_documents
    docs = clinical.patient_documents(clinical.Tables(spark, small_dir).patient)
    index_documents(docs, bulk_path=f"{tmp_out}/bulk")
    index_documents(docs, bulk_path=f"{tmp_out}/bulk")
    lines = [r[0] for r in spark.read.text(f"{tmp_out}/bulk").collect()]
    actions = [json.loads(x) for x in lines[0::2]]
    bodies = [json.loads(x) for x in lines[1::2]]
    assert len(actions) == docs.count()
    assert {a["index"]["_id"] for a in actions} == {str(b["id"]) for b in bodies}
    assert all(set(b) == set(clinical.PATIENT_INDEX_COLUMNS) for b in bodies)
    sent = spark.sparkContext.accumulator(0)

    def client(batch):
        assert 0 < len(batch) <= 50
        sent.add(len(batch))

    index_documents(docs, client=client, batch_size=50)
    assert sent.value == docs.count()
    index_documents(docs, bulk_path=f"{tmp_out}/small", file_documents=100)
    files = glob.glob(f"{tmp_out}/small/part-*")
    assert len(files) >= docs.count() // 100
    assert all(sum(1 for _ in open(f)) <= 200 for f in files)


def test_union_of_daily_batches_equals_all_days(spark, small_dir):
    from tidewater.operators.keyed import union_batches
    t = users.Tables(spark, small_dir)
    everything = users.accepted_users_all_days(t.user_responses)
    days = sorted(r[0] for r in t.user_responses.select("ingest_date").distinct().limit(5).collect())
    parts = [users.accepted_users_all_days(t.user_responses.where(F.col("ingest_date") == F.lit(d))) for d in days]
    rest = users.accepted_users_all_days(t.user_responses.where(~F.col("ingest_date").isin(days)))
    got = union_batches(parts + [rest])
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, everything.collect()), key=repr)


def test_orphan_report_has_four_zero_rows_without_links(spark):
    diseases = spark.createDataFrame([(1, "Flu", None, None, TS)], DISEASES)
    patients = spark.createDataFrame([(10, "F")], PATIENTS)
    got = {r["problem"]: r["n_links"] for r in
           clinical.orphan_link_report(spark.createDataFrame([], LINKS), patients, diseases).collect()}
    assert got == {"null_patient": 0, "unknown_patient": 0, "null_disease": 0, "unknown_disease": 0}


def test_city_documents_match_the_snapshot(spark, small_dir, tmp_out):
    from tidewater.sinks.search import index_documents
    t = cities.Tables(spark, small_dir)
    snap = {(r["country"], r["city"]): r for r in cities.city_latest_snapshot(t.city_responses).collect()}
    docs = cities.snapshot_documents(cities.city_latest_snapshot(t.city_responses))
    index_documents(docs, bulk_path=f"{tmp_out}/bulk")
    rows = docs.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows) == len(snap)
    for r in rows:
        body = json.loads(r["doc"])
        want = snap[(body["country"], body["city"])]
        assert r["index"] == "air_quality" and r["doc_id"] == f"{body['country']}/{body['city']}"
        assert (body["count"], body["parameters"]) == (want["count"], want["parameters"])
        ts = dt.datetime.strptime(body["fetched_at"], "%Y-%m-%dT%H:%M:%S.%fZ")
        assert ts == want["fetched_at"]
    assert len(spark.read.text(f"{tmp_out}/bulk").collect()) == 2 * len(rows)


def test_reports_on_landed_envelopes_equal_reports_on_raw(spark, small_dir, tmp_out):
    from tidewater.functions.envelope import land_user_envelopes
    t = users.Tables(spark, small_dir)
    land_user_envelopes(t.user_responses, f"{tmp_out}/env")
    parsed = spark.read.parquet(f"{tmp_out}/env")
    for job in (users.user_envelope_check, users.first_response_per_email, users.rejected_users,
                users.accepted_users_all_days, users.user_load_contract):
        assert sorted(map(tuple, job(parsed).collect()), key=repr) == \
            sorted(map(tuple, job(t.user_responses).collect()), key=repr), job.__name__
    for job in (users.email_conflicts, users.users_by_country, users.new_accounts):
        assert sorted(map(tuple, job(parsed, t.user_accounts).collect()), key=repr) == \
            sorted(map(tuple, job(t.user_responses, t.user_accounts).collect()), key=repr), job.__name__


def test_exported_datasets_read_back_as_their_reports(spark, odd_dir, tmp_out):
    from tidewater.sources.files import read_csv
    t = clinical.Tables(spark, odd_dir)
    reports = {
        "disease_counts": (clinical.disease_counts(t.patient_disease, t.disease), clinical.DISEASE_COUNT_HEADERS),
        "cohort_by_sex": (clinical.cohort_by_sex(t.patient_disease, t.disease, t.patient),
                          clinical.COHORT_HEADERS),
        "country_extract": (clinical.country_extract(t.country_info), None),
    }
    locations = {name: f"{tmp_out}/{name}" for name in reports}
    manifest = dict(clinical.export_reports(reports, locations))
    for name, (df, headers) in reports.items():
        back = read_csv(spark, locations[name], df.schema)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
        assert manifest[name] == df.count()
        first_line = spark.read.text(locations[name]).first()[0]
        assert first_line.split(",") == [(headers or {}).get(c, c) for c in df.columns]


def test_dense_ids_stay_gap_free_when_ranges_are_merged(spark, small_dir):
    from tidewater.operators.dense_ids import with_dense_id
    t = cities.Tables(spark, small_dir)
    rows = cities.city_records(t.city_responses).select("request_id", "pos")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        numbered = with_dense_id(rows, ["request_id", "pos"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ordered = sorted(numbered, key=lambda r: (r["request_id"], r["pos"]))
    assert [r["id"] for r in ordered] == list(range(1, len(ordered) + 1))
