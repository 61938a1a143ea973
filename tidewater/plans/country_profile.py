"""One row per country with figures from every part of the estate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.cities import CITY_ELEMENTS_CTE, city_records
from tidewater.sources.tables import Tables


def country_profile(countries: DataFrame, patients: DataFrame, links: DataFrame, diseases: DataFrame,
                    accounts: DataFrame, responses: DataFrame) -> DataFrame:
    """Patients, links, leading disease, user accounts and monitored cities of every country.

    Each figure is reduced to one row per country before it is joined, so facts
    of different grain never multiply each other. The leading disease is the one
    with most links, the smallest id on ties; unknown diseases don't compete.
    """
    per_patient = links.where("patient_id IS NOT NULL").groupBy("patient_id", "disease_id").agg(F.count("*").alias("n"))
    per_disease = per_patient.join(patients.select(F.col("id").alias("patient_id"), "country_code"), "patient_id").groupBy(
        "country_code", "disease_id").agg(F.sum("n").alias("n")).join(
        diseases.select(F.col("id").alias("disease_id"), "name"), "disease_id", "left")
    competing = F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), F.col("disease_id")))
    linked = per_disease.groupBy(F.col("country_code").alias("iso")).agg(
        F.sum("n").alias("n_links"), F.min_by("name", competing).alias("top_disease_name"))

    n_patients = patients.groupBy(F.col("country_code").alias("iso")).agg(F.count("*").alias("n_patients"))
    n_users = accounts.groupBy("country").agg(F.count("*").alias("n_users"))
    n_cities = city_records(responses).where("city IS NOT NULL").groupBy(F.col("country").alias("iso")).agg(
        F.count_distinct("city").alias("n_cities"))
    joined = countries.select("iso", "country").join(n_patients, "iso", "left").join(linked, "iso", "left").join(
        n_users, "country", "left").join(n_cities, "iso", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return joined.select("iso", "country", count("n_patients"), count("n_links"), "top_disease_name", count("n_users"),
                         count("n_cities"))


COUNTRY_PROFILE_SQL = CITY_ELEMENTS_CTE + """
, per_disease AS (SELECT country_code, disease_id, d.name, count(*) AS n
                  FROM patient_disease JOIN patient p ON patient_id = p.id LEFT JOIN disease d ON disease_id = d.id
                  GROUP BY ALL)
SELECT iso, country,
  (SELECT count(*) FROM patient WHERE country_code = iso) AS n_patients,
  (SELECT coalesce(CAST(sum(n) AS BIGINT), 0) FROM per_disease WHERE country_code = iso) AS n_links,
  (SELECT name FROM per_disease WHERE country_code = iso AND name IS NOT NULL ORDER BY n DESC, disease_id LIMIT 1)
    AS top_disease_name,
  (SELECT count(*) FROM user_accounts u WHERE u.country = c.country) AS n_users,
  (SELECT count(DISTINCT city) FROM el WHERE el.country = iso) AS n_cities
FROM country_info c
"""


def run_country_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return country_profile(t.country_info, t.patient, t.patient_disease, t.disease, t.user_accounts, t.city_responses)
