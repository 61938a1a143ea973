"""Physical plans: filters reach the Parquet scans, scans read only needed
columns, and report plans run without Python evaluation."""

import contextlib
import io
import re

import pytest

from tidewater.plans import cities, clinical, models, users


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_cohort_pushes_name_and_sex_filters(spark, small_dir):
    t = clinical.Tables(spark, small_dir)
    plan = plan_of(clinical.cohort_by_sex(t.patient_disease, t.disease, t.patient))
    assert "EqualTo(name,Cataract)" in plan
    assert "In(sex, [F,M])" in plan


def test_link_scans_read_only_used_columns(spark, small_dir):
    t = clinical.Tables(spark, small_dir)
    plan = plan_of(clinical.disease_counts(t.patient_disease, t.disease))
    assert "ReadSchema: struct<disease_id:bigint>" in plan


def test_refresh_filters_country_before_parsing(spark, small_dir):
    t = cities.Tables(spark, small_dir)
    plan = plan_of(cities.air_quality_candidates(t.city_responses, "PT"))
    first_filter = plan[plan.index("(2) Filter"):]
    first_filter = first_filter[:first_filter.index("\n\n")]
    assert "params" in first_filter and "PT" in first_filter


@pytest.mark.parametrize("build", [
    lambda t: clinical.disease_counts(t.patient_disease, t.disease),
    lambda t: clinical.link_enrichment(t.patient_disease, t.disease, t.patient),
    lambda t: users.first_response_per_email(t.user_responses),
    lambda t: cities.city_latest_snapshot(t.city_responses),
    lambda t: models.incomplete_runs(t.model_scores),
])
def test_no_python_in_report_plans(spark, small_dir, build):
    plan = plan_of(build(clinical.Tables(spark, small_dir)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_no_single_partition_window_in_rankings(spark, small_dir):
    t = clinical.Tables(spark, small_dir)
    plan = plan_of(clinical.top_diseases_by_sex(t.patient_disease, t.disease, t.patient))
    assert "hashpartitioning(sex" in plan


def _simple_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


ALL_FRAMES = {
    "disease_counts": lambda t: clinical.disease_counts(t.patient_disease, t.disease),
    "cohort_all": lambda t: clinical.cohort_by_sex_all_diseases(t.patient_disease, t.disease, t.patient),
    "top_by_sex": lambda t: clinical.top_diseases_by_sex(t.patient_disease, t.disease, t.patient),
    "orphans": lambda t: clinical.orphan_link_report(t.patient_disease, t.patient, t.disease),
    "summary": lambda t: clinical.patient_disease_summary(t.patient_disease, t.patient),
    "by_country": lambda t: clinical.disease_counts_by_country(t.patient_disease, t.patient, t.disease,
                                                               t.country_info),
    "duplicates": lambda t: clinical.duplicate_link_report(t.patient_disease),
    "merge": lambda t: users.merge_latest(t.user_accounts, t.user_responses),
    "conflicts": lambda t: users.email_conflicts(t.user_responses, t.user_accounts),
    "collisions": lambda t: users.email_case_collisions(t.user_responses, t.user_accounts),
    "coverage": lambda t: cities.city_parameter_coverage(t.city_responses),
    "quantiles": lambda t: cities.approx_count_quantiles_by_country(t.city_responses),
    "quarantine": lambda t: cities.city_quarantine(t.city_responses),
    "best": lambda t: models.best_model_per_run(t.model_scores),
    "daily": lambda t: models.daily_gate_counts(t.model_scores),
}


@pytest.mark.parametrize("name", sorted(ALL_FRAMES))
def test_no_unpartitioned_window_or_python(spark, small_dir, name):
    plan = _simple_plan(ALL_FRAMES[name](clinical.Tables(spark, small_dir)))
    assert not re.search(r"Window \[[^\n]*?\], \[\], ", plan), plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["merge", "quarantine", "orphans", "collisions"])
def test_each_table_is_scanned_once(spark, small_dir, name):
    plan = _simple_plan(ALL_FRAMES[name](clinical.Tables(spark, small_dir)))
    scans = re.findall(r"FileScan parquet [^\n]*?/(\w+)\.parquet\]", plan)
    assert scans and len(scans) == len(set(scans)), scans
