"""Weeks in which a disease is unusually common in a country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import Tables

_WEEKS = 8


def outbreak_alerts(links: DataFrame, patients: DataFrame, diseases: DataFrame) -> DataFrame:
    """Patients per country, disease and week (named by its Monday) against the eight weeks before.

    An alert needs three cases and more than three population standard
    deviations above the mean of those weeks, in which a week without links
    counts 0. Both are NULL where the weeks begin before the first diagnosis on
    record. With S the sum of the earlier counts and Q that of their squares,
    the limit is the test ``(8n - S)^2 > 9 (8Q - S^2)``, which whole numbers
    decide exactly. Links are reduced to one per patient, disease and week
    before any join, and a window holds one row per week.
    """
    monday = F.date_sub("diagnosed_on", F.weekday("diagnosed_on")).alias("week")
    cases = links.where("patient_id IS NOT NULL AND diagnosed_on IS NOT NULL").select(
        "patient_id", "disease_id", monday).distinct()
    weekly = cases.join(diseases.select(F.col("id").alias("disease_id")), "disease_id").join(
        patients.select(F.col("id").alias("patient_id"), "country_code"), "patient_id").groupBy(
        "country_code", "disease_id", "week").agg(F.count("*").alias("n_cases"))

    before = Window.partitionBy("country_code", "disease_id").orderBy(F.unix_date("week")).rangeBetween(-7 * _WEEKS, -7)
    n = F.col("n_cases").cast("decimal(18,0)")
    total, squares = F.coalesce(F.sum("n_cases").over(before), F.lit(0)), F.coalesce(F.sum(n * n).over(before), F.lit(0))
    sums = weekly.withColumn("total", total.cast("decimal(18,0)")).withColumn("squares", squares.cast("decimal(38,0)"))
    above = n * _WEEKS - F.col("total")
    unusual = (above > 0) & (above * above > (F.col("squares") * _WEEKS - F.col("total") * F.col("total")) * 9)
    covered = F.date_sub("week", 7 * _WEEKS) >= links.agg(F.min("diagnosed_on")).scalar()
    return sums.withColumn("covered", covered).select(
        "country_code", "disease_id", "week", "n_cases",
        F.when(F.col("covered"), F.col("total").cast("double") / _WEEKS).alias("baseline_mean"),
        F.when(F.col("covered"), (F.col("n_cases") >= 3) & unusual).alias("alert"))


OUTBREAK_ALERTS_SQL = """
WITH weekly AS (
  SELECT country_code, disease_id, CAST(date_trunc('week', diagnosed_on) AS DATE) AS week,
         count(DISTINCT patient_id) AS n_cases
  FROM patient_disease JOIN patient p ON patient_id = p.id JOIN disease d ON disease_id = d.id
  WHERE diagnosed_on IS NOT NULL GROUP BY ALL),
earlier AS (
  SELECT w.country_code, w.disease_id, w.week, w.n_cases, list(coalesce(b.n_cases, 0)) AS counts
  FROM weekly w CROSS JOIN range(1, 9) r(back)
  LEFT JOIN weekly b ON b.country_code IS NOT DISTINCT FROM w.country_code AND b.disease_id = w.disease_id
                    AND b.week = w.week - 7 * CAST(back AS INTEGER)
  GROUP BY ALL),
limits AS (
  SELECT *, CAST(list_sum(counts) AS HUGEINT) AS s, CAST(list_sum(list_transform(counts, lambda x: x * x)) AS HUGEINT) AS q,
         week - 56 >= (SELECT min(diagnosed_on) FROM patient_disease) AS covered
  FROM earlier)
SELECT country_code, disease_id, week, n_cases, CASE WHEN covered THEN s / 8 END AS baseline_mean,
       CASE WHEN covered THEN n_cases >= 3 AND 8 * n_cases > s AND (8 * n_cases - s) * (8 * n_cases - s) > 9 * (8 * q - s * s)
       END AS alert
FROM limits
"""


def run_outbreak_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return outbreak_alerts(t.patient_disease, t.patient, t.disease)
