"""Jobs stay exact when one key holds a third of the rows, with broadcast
joins disabled and adaptive skew splitting forced on."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import cities, clinical, comorbidity, country_profile, links, users

from tests.helpers import assert_same_rows, duck

JOBS = [
    (clinical.run_disease_counts, clinical.DISEASE_COUNTS_SQL),
    (clinical.run_link_enrichment, clinical.LINK_ENRICHMENT_SQL),
    (clinical.run_cohort_by_sex_all_diseases, clinical.COHORT_BY_SEX_ALL_DISEASES_SQL),
    (clinical.run_disease_distinct_patients, clinical.DISEASE_DISTINCT_PATIENTS_SQL),
    (clinical.run_orphan_link_report, clinical.ORPHAN_LINK_REPORT_SQL),
    (clinical.run_disease_counts_by_country, clinical.DISEASE_COUNTS_BY_COUNTRY_SQL),
    (clinical.run_top_diseases_by_sex, clinical.TOP_DISEASES_BY_SEX_SQL),
    (users.run_first_response_per_email, users.FIRST_RESPONSE_PER_EMAIL_SQL),
    (cities.run_city_latest_snapshot, cities.CITY_LATEST_SNAPSHOT_SQL),
    (links.run_diagnosis_links_load, links.DIAGNOSIS_LINKS_LOAD_SQL),
    (comorbidity.run_disease_comorbidity, comorbidity.DISEASE_COMORBIDITY_SQL),
    (country_profile.run_country_profile, country_profile.COUNTRY_PROFILE_SQL),
]


@pytest.fixture(scope="module")
def skewed_dir(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("skewed"))
    t = clinical.Tables(spark, small_dir)
    links = t.patient_disease
    n = links.count()
    hot_id = t.disease.orderBy("id").first()["id"]
    hot_patient = t.patient.orderBy("id").first()["id"]
    # Half as many extra rows on one disease and one patient, and as many with NULL patient.
    hot = spark.range(n // 2).select(F.lit(hot_patient).alias("patient_id"))
    hot = hot.select(F.col("patient_id").cast("bigint"), F.lit(hot_id).cast("bigint").alias("disease_id"),
                     F.lit(None).cast("date").alias("diagnosed_on"),
                     F.current_timestamp().alias("recorded_at"), F.lit("bulk").alias("source"))
    nulls = links.select(F.lit(None).cast("bigint").alias("patient_id"), "disease_id", "diagnosed_on",
                         "recorded_at", "source")
    links.unionByName(hot).unionByName(nulls).write.parquet(os.path.join(out, "patient_disease.parquet"))
    for name in ["patient", "disease", "country_info", "user_responses", "city_responses",
                 "user_accounts"]:
        t.read(name).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_exact_under_skew(spark, skewed_dir, job, sql):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        assert_same_rows(job(spark, skewed_dir), duck(skewed_dir), sql)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
