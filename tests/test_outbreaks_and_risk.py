"""Outbreak alerts at their exact limits, and risks that no patient's own label reaches."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.plans import outbreaks, risk

MONDAY = dt.date(2025, 3, 3)
LINK = "patient_id long, disease_id long, diagnosed_on date"
PATIENT = ("id long, birth_date date, profile struct<blood_type:string,smoker:boolean,height_cm:double>, "
           "allergies array<string>, sex string, country_code string")


def alerts(spark, counts, first=MONDAY, country="PT"):
    """Alerts for one disease with ``counts[i]`` patients in the i-th week, every link stored twice."""
    rows = [(p, 1, first + dt.timedelta(days=7 * week + p % 7)) for week, n in enumerate(counts) for p in range(n)]
    patients = spark.range(50).select("id", F.lit(country).cast("string").alias("country_code"))
    unknown = [(999, 1, MONDAY), (None, 1, MONDAY), (1, 999, MONDAY), (1, None, MONDAY), (1, 1, None)]
    got = outbreaks.outbreak_alerts(spark.createDataFrame(rows * 2 + unknown, LINK), patients,
                                    spark.createDataFrame([(1,)], "id long"))
    return {(r.week - first).days // 7: (r.n_cases, r.baseline_mean, r.alert) for r in got.collect()
            if r.country_code == country}


def test_a_count_at_the_limit_is_no_alert(spark):
    # Mean 2 and deviation 1, then mean 3 and deviation 0: the limits are 5 and 3.
    assert alerts(spark, [1, 3] * 4 + [5])[8] == (5, 2.0, False)
    assert alerts(spark, [1, 3] * 4 + [6])[8] == (6, 2.0, True)
    assert alerts(spark, [3] * 8 + [3])[8] == (3, 3.0, False)
    assert alerts(spark, [3] * 8 + [4])[8] == (4, 3.0, True)


def test_weeks_without_links_count_zero_and_early_weeks_have_no_baseline(spark):
    got = alerts(spark, [1] + [0] * 8 + [2, 0, 3], country=None)
    assert got == {0: (1, None, None), 9: (2, 0.0, False), 11: (3, 0.25, True)}
    assert alerts(spark, [1] * 8 + [9])[7] == (1, None, None)


def made_up_patients(spark, n):
    """Patients invented for the test: those born later have the disease, odd ones have NULL fields."""
    rows = [(i, dt.date(1950, 1, 1) + dt.timedelta(days=50 * i), (None, None, float("nan") if i % 5 else 170.0), None,
             None, None) if i % 11 else (i, None, None, ["a"], "F", "PT") for i in range(n)]
    return spark.createDataFrame(rows, PATIENT)


def test_risk_follows_other_facts_and_ignores_the_links_asked_for(spark):
    n = 300
    diseases = spark.createDataFrame([(1, "Gout", "joint"), (2, "Gout", "joint"), (3, "gout", "joint")],
                                     "id long, name string, category string")
    links = spark.createDataFrame([(i, 1 + i % 2, MONDAY) for i in range(n // 2, n)] + [(0, 3, None), (None, 1, None),
                                                                                       (5, None, MONDAY)], LINK)
    patients = made_up_patients(spark, n)
    risks, accuracy = risk.disease_risks(patients, links, diseases, "Gout")
    rows = {r.patient_id: r for r in risks.collect()}
    assert sorted(rows) == list(range(n)) and all(0 <= r.risk <= 1 for r in rows.values())
    assert [i for i in rows if rows[i].has_disease] and all(r.has_disease == (i >= n // 2) for i, r in rows.items())
    best = max(r.accuracy for r in accuracy.collect())
    assert best > 0.9
    assert best == sum((r.risk > 0.5) == r.has_disease for r in rows.values()) / n

    facts = lambda rows: {tuple(r) for r in risk.patient_facts(patients, rows, diseases, "Gout").drop(
        "has_disease", "height_cm").select(F.to_json(F.struct("*"))).collect()}
    assert facts(links) == facts(links.where("disease_id IS NULL OR disease_id = 3"))


def test_risk_without_patients_or_links(spark):
    diseases = spark.createDataFrame([], "id long, name string, category string")
    links = spark.createDataFrame([], LINK)
    risks, accuracy = risk.disease_risks(made_up_patients(spark, 0), links, diseases, "Gout")
    assert risks.count() == 0 and [r.accuracy for r in accuracy.collect()] == [None] * 3
    lone = risk.disease_risks(made_up_patients(spark, 1), links, diseases, "Gout")[0].first()
    assert not lone.has_disease and 0 <= lone.risk <= 1
