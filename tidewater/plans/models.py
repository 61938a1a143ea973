"""Per-run model scores: threshold gates, best model, statistics, completeness.

A score is valid when accuracy is neither NULL nor NaN (Spark orders NaN
above every number, so ``NaN > 0.5`` would pass without the guard). Model
names compare case-insensitively. Every row counts, repeats and retried
scores included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import utc_date
from tidewater.session import new_run_dir
from tidewater.sources.tables import Tables

EXPECTED_MODELS = ["model_a", "model_b", "model_c"]
ACCURATE, INACCURATE = "accurate", "inaccurate"


def valid_score(acc: Column) -> Column:
    return acc.isNotNull() & ~F.isnan(acc)


def passes(acc: Column, threshold: float) -> Column:
    """Strictly above the threshold; NULL and NaN never pass."""
    return valid_score(acc) & (acc > F.lit(threshold))


def label_runs(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``run_id, label``: accurate when any score of the run passes."""
    return scores.groupBy("run_id").agg(
        F.when(F.max(passes(F.col("accuracy"), threshold).cast("int")) == 1, F.lit(ACCURATE))
        .otherwise(F.lit(INACCURATE)).alias("label"))


def route_runs(labelled: DataFrame, path: str) -> None:
    """Write runs into one folder per label (``label=accurate`` and so on)."""
    labelled.write.mode("overwrite").partitionBy("label").parquet(path)


GATE_RUNS_SQL = """
SELECT run_id, CASE WHEN bool_or(accuracy > 0.5 AND NOT isnan(accuracy)) THEN 'accurate'
                    ELSE 'inaccurate' END AS label
FROM model_scores GROUP BY run_id
"""


def run_gate_runs(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Label every run, write the runs partitioned by label, return them."""
    out = new_run_dir(spark, "gate_runs")
    route_runs(label_runs(Tables(spark, tables_dir).model_scores, threshold), out)
    return spark.read.schema("run_id long, label string").parquet(out)


def best_model_per_run(scores: DataFrame) -> DataFrame:
    """Highest valid accuracy per run and the lower-cased model reaching it
    (smallest name on ties); both NULL when the run has no valid score."""
    model = F.lower("model")
    rank = F.when(valid_score(F.col("accuracy")), F.struct((-F.col("accuracy")).alias("neg"), model.alias("m")))
    return scores.groupBy("run_id").agg(
        F.min_by(model, rank).alias("model"),
        F.max(F.when(valid_score(F.col("accuracy")), F.col("accuracy"))).alias("best_accuracy"))


BEST_MODEL_PER_RUN_SQL = """
WITH ranked AS (
  SELECT run_id, lower(model) AS model, accuracy,
         row_number() OVER (PARTITION BY run_id ORDER BY accuracy DESC, lower(model)) AS rn
  FROM model_scores WHERE accuracy IS NOT NULL AND NOT isnan(accuracy))
SELECT r.run_id, b.model, b.accuracy AS best_accuracy
FROM (SELECT DISTINCT run_id FROM model_scores) r
LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) b ON b.run_id = r.run_id
"""


def run_best_model_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_model_per_run(Tables(spark, tables_dir).model_scores)


def model_accuracy_stats(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    acc = F.col("accuracy")
    valid = F.when(valid_score(acc), acc)
    return scores.groupBy(F.lower("model").alias("model")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(valid).alias("n_valid"),
        F.avg(valid).alias("mean_accuracy"),
        F.min(valid).alias("min_accuracy"),
        F.max(valid).alias("max_accuracy"),
        F.count(F.when(passes(acc, threshold), 1)).alias("n_passing"))


MODEL_ACCURACY_STATS_SQL = """
SELECT lower(model) AS model, count(*) AS n_rows,
       count(*) FILTER (WHERE accuracy IS NOT NULL AND NOT isnan(accuracy)) AS n_valid,
       avg(accuracy) FILTER (WHERE accuracy IS NOT NULL AND NOT isnan(accuracy)) AS mean_accuracy,
       min(accuracy) FILTER (WHERE accuracy IS NOT NULL AND NOT isnan(accuracy)) AS min_accuracy,
       max(accuracy) FILTER (WHERE accuracy IS NOT NULL AND NOT isnan(accuracy)) AS max_accuracy,
       count(*) FILTER (WHERE accuracy > 0.5 AND NOT isnan(accuracy)) AS n_passing
FROM model_scores GROUP BY lower(model)
"""


def run_model_accuracy_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_accuracy_stats(Tables(spark, tables_dir).model_scores)


def daily_gate_counts(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Accurate and inaccurate runs per UTC date of each run's first training."""
    per_run = scores.groupBy("run_id").agg(
        F.max(passes(F.col("accuracy"), threshold).cast("int")).alias("ok"),
        F.min("trained_at").alias("first_trained"))
    return (per_run.groupBy(utc_date(F.col("first_trained")).alias("run_date"))
            .agg(F.count(F.when(F.col("ok") == 1, 1)).alias("n_accurate"),
                 F.count(F.when(F.col("ok") == 0, 1)).alias("n_inaccurate")))


RUN_GATE_DAILY_SQL = """
WITH r AS (SELECT run_id, bool_or(accuracy > 0.5 AND NOT isnan(accuracy)) AS ok,
                  CAST(min(trained_at) AT TIME ZONE 'UTC' AS DATE) AS run_date
           FROM model_scores GROUP BY run_id)
SELECT run_date, count(*) FILTER (WHERE ok) AS n_accurate, count(*) FILTER (WHERE NOT ok) AS n_inaccurate
FROM r GROUP BY run_date
"""


def run_daily_gate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_gate_counts(Tables(spark, tables_dir).model_scores)


def incomplete_runs(scores: DataFrame, expected: list[str] = EXPECTED_MODELS) -> DataFrame:
    """Runs where an expected model has no row, several rows, or only invalid scores.

    One aggregation per run counts rows and valid rows per expected model;
    the three lists are then built from those counts.
    """
    model = F.lower("model")
    valid = valid_score(F.col("accuracy"))
    aggs = []
    for m in expected:
        aggs.append(F.count(F.when(model == m, 1)).alias(f"{m}__rows"))
        aggs.append(F.count(F.when((model == m) & valid, 1)).alias(f"{m}__valid"))
    per_run = scores.groupBy("run_id").agg(*aggs)

    def listing(cond) -> Column:
        return F.filter(F.array(*[F.when(cond(m), F.lit(m)) for m in sorted(expected)]),
                        lambda x: x.isNotNull())

    out = per_run.select(
        "run_id",
        listing(lambda m: F.col(f"{m}__rows") == 0).alias("missing"),
        listing(lambda m: F.col(f"{m}__rows") > 1).alias("repeated"),
        listing(lambda m: (F.col(f"{m}__rows") > 0) & (F.col(f"{m}__valid") == 0)).alias("invalid"))
    return out.where((F.size("missing") + F.size("repeated") + F.size("invalid")) > 0)


INCOMPLETE_RUNS_SQL = """
WITH c AS (
  SELECT run_id,
    count(*) FILTER (WHERE lower(model) = 'model_a') AS a_n,
    count(*) FILTER (WHERE lower(model) = 'model_a' AND accuracy IS NOT NULL AND NOT isnan(accuracy)) AS a_v,
    count(*) FILTER (WHERE lower(model) = 'model_b') AS b_n,
    count(*) FILTER (WHERE lower(model) = 'model_b' AND accuracy IS NOT NULL AND NOT isnan(accuracy)) AS b_v,
    count(*) FILTER (WHERE lower(model) = 'model_c') AS c_n,
    count(*) FILTER (WHERE lower(model) = 'model_c' AND accuracy IS NOT NULL AND NOT isnan(accuracy)) AS c_v
  FROM model_scores GROUP BY run_id),
l AS (
  SELECT run_id,
    list_filter(['model_a', 'model_b', 'model_c'], lambda m: (m = 'model_a' AND a_n = 0)
                OR (m = 'model_b' AND b_n = 0) OR (m = 'model_c' AND c_n = 0)) AS missing,
    list_filter(['model_a', 'model_b', 'model_c'], lambda m: (m = 'model_a' AND a_n > 1)
                OR (m = 'model_b' AND b_n > 1) OR (m = 'model_c' AND c_n > 1)) AS repeated,
    list_filter(['model_a', 'model_b', 'model_c'], lambda m: (m = 'model_a' AND a_n > 0 AND a_v = 0)
                OR (m = 'model_b' AND b_n > 0 AND b_v = 0) OR (m = 'model_c' AND c_n > 0 AND c_v = 0)) AS invalid
  FROM c)
SELECT * FROM l WHERE len(missing) + len(repeated) + len(invalid) > 0
"""


def run_incomplete_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incomplete_runs(Tables(spark, tables_dir).model_scores)
