"""Streaming jobs: stop and restart over growing input equals the batch result,
and replaying input changes nothing."""

import glob
import os

from pyspark.sql import functions as F

from tidewater.plans import cities, clinical, models, users
from tidewater.streaming import jobs

from tests.helpers import rows_of_spark


def test_disease_counts_restart_equals_batch(spark, small_dir, tmp_out):
    t = clinical.Tables(spark, small_dir)
    links = t.patient_disease.withColumn("__k", F.monotonically_increasing_id())
    src = os.path.join(tmp_out, "src")
    os.makedirs(src)
    bucketed = links.withColumn("__b", F.col("__k") % 3)
    kw = dict(table_root=f"{tmp_out}/counts", checkpoint=f"{tmp_out}/ckpt", max_files_per_trigger=1)
    for i in range(3):
        bucketed.where(F.col("__b") == i).drop("__b", "__k").coalesce(1).write.parquet(f"{src}/b{i}")
        table = jobs.stream_disease_counts(spark, src + "/*", t.disease, **kw)
    again = jobs.stream_disease_counts(spark, src + "/*", t.disease, **kw)
    assert again.rows_read == 0
    want = clinical.disease_counts(t.patient_disease, t.disease)
    got = table.read().select("disease_name", F.col("n_links").alias("n_patients"))
    assert rows_of_spark(got) == rows_of_spark(want)
    assert rows_of_spark(again.read()) == rows_of_spark(table.read())


def test_gate_stream_restart_equals_batch(spark, small_dir, tmp_out):
    t = models.Tables(spark, small_dir)
    scores = t.model_scores
    src = os.path.join(tmp_out, "src")
    kw = dict(table_root=f"{tmp_out}/labels", checkpoint=f"{tmp_out}/ckpt")
    scores.where("run_id % 2 = 0").write.parquet(f"{src}/a")
    jobs.stream_run_labels(spark, src + "/*", **kw)
    scores.where("run_id % 2 = 1").write.parquet(f"{src}/b")
    scores.write.parquet(f"{src}/c")  # the whole input again: a replay changes nothing
    table = jobs.stream_run_labels(spark, src + "/*", **kw)
    assert rows_of_spark(jobs.labels_of(table)) == rows_of_spark(models.label_runs(scores))


def test_city_stream_late_rows_do_not_replace_newer(spark, small_dir, tmp_out):
    t = cities.Tables(spark, small_dir)
    resp = t.city_responses
    src = os.path.join(tmp_out, "src")
    kw = dict(table_root=f"{tmp_out}/snap", checkpoint=f"{tmp_out}/ckpt")
    median = resp.select(F.percentile_approx(F.col("fetched_at").cast("double"), 0.5)).first()[0]
    resp.where(F.col("fetched_at").cast("double") >= median).write.parquet(f"{src}/newer")
    jobs.stream_city_snapshot(spark, src + "/*", **kw)
    resp.where(F.col("fetched_at").cast("double") < median).write.parquet(f"{src}/older")
    table = jobs.stream_city_snapshot(spark, src + "/*", **kw)
    got = table.read().select(*cities.SNAPSHOT_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(cities.city_latest_snapshot(resp))


def test_user_catchup_restart_reads_only_new_days(spark, small_dir, tmp_out):
    t = users.Tables(spark, small_dir)
    resp = t.user_responses
    landing = f"{tmp_out}/landing"
    days = sorted(r[0] for r in resp.select("ingest_date").distinct().collect())
    cut = days[len(days) // 2]
    kw = dict(table_root=f"{tmp_out}/users", quarantine_root=f"{tmp_out}/q", checkpoint=f"{tmp_out}/ckpt",
              max_files_per_trigger=5)
    jobs.land_by_ingest_date(resp.where(F.col("ingest_date") < F.lit(cut)), landing)
    first = jobs.stream_users_catchup(spark, landing, **kw)
    n_batches = len(glob.glob(f"{tmp_out}/users/stream=*/batch=*"))
    later = resp.where(F.col("ingest_date") >= F.lit(cut))
    jobs.land_by_ingest_date(later, landing)
    table = jobs.stream_users_catchup(spark, landing, **kw)
    assert len(glob.glob(f"{tmp_out}/users/stream=*/batch=*")) > n_batches
    assert table.rows_read == later.count()
    assert first.rows_read == resp.count() - later.count()
    assert jobs.stream_users_catchup(spark, landing, **kw).rows_read == 0
    got = table.read().select(*users.USER_COLUMNS)
    want = users.first_response_per_email(resp).select(*users.USER_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(want)
    rejected = spark.read.parquet(f"{tmp_out}/q").select("request_id").distinct().count()
    assert rejected == users.rejected_users(resp).count()


def test_second_checkpoint_adds_its_rows_and_compaction_keeps_them(spark, tmp_out):
    scores = spark.createDataFrame([(1, 0.9), (2, 0.1)], "run_id bigint, accuracy double")
    scores.write.parquet(f"{tmp_out}/a")
    spark.createDataFrame([(2, 0.8), (3, 0.2)], scores.schema).write.parquet(f"{tmp_out}/b")
    jobs.stream_run_labels(spark, f"{tmp_out}/a", f"{tmp_out}/labels", f"{tmp_out}/ckpt1")
    table = jobs.stream_run_labels(spark, f"{tmp_out}/b", f"{tmp_out}/labels", f"{tmp_out}/ckpt2")
    want = [(1, True), (2, True), (3, False)]
    assert sorted(map(tuple, table.read().collect())) == want
    compacted = table.compact(f"{tmp_out}/compacted")
    assert sorted(map(tuple, compacted.read().collect())) == want
    assert len(glob.glob(f"{tmp_out}/compacted/stream=*/batch=*")) == 1


def test_totals_start_anew_with_a_new_checkpoint(spark, tmp_out):
    diseases = spark.createDataFrame([(1, "Asthma")], "id bigint, name string")
    links = spark.createDataFrame([(7, 1), (8, 1)], "patient_id bigint, disease_id bigint")
    links.write.parquet(f"{tmp_out}/a")
    for checkpoint in ("ckpt1", "ckpt2"):
        table = jobs.stream_disease_counts(spark, f"{tmp_out}/a", diseases, f"{tmp_out}/counts",
                                           f"{tmp_out}/{checkpoint}")
        assert table.rows_read == 2
        assert [tuple(r) for r in table.read().collect()] == [(1, "Asthma", 2)]
        links.write.mode("append").parquet(f"{tmp_out}/b")
    table = jobs.stream_disease_counts(spark, f"{tmp_out}/b", diseases, f"{tmp_out}/counts", f"{tmp_out}/ckpt3")
    assert [tuple(r) for r in table.read().collect()] == [(1, "Asthma", 4)]
