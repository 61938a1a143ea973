"""Which diseases occur together in the same patients, against chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import checkpointed
from tidewater.sources.tables import Tables

_CHUNK = 50


def disease_comorbidity(links: DataFrame, diseases: DataFrame) -> DataFrame:
    """One row per pair of diseases that at least one patient has both.

    ``lift`` compares the patients with both against the number expected if the
    diseases were independent. Links are first reduced to one set of diseases
    per patient. A set is dealt out in chunks of ``_CHUNK`` first diseases, so a
    patient with hundreds of them is not one task's work, and pairs are counted
    before they are shuffled.
    """
    known = links.where("patient_id IS NOT NULL").join(diseases.select(F.col("id").alias("disease_id")), "disease_id")
    sets = checkpointed(known.groupBy("patient_id").agg(F.sort_array(F.collect_set("disease_id")).alias("ids")))
    having = sets.select(F.explode("ids").alias("id")).groupBy("id").agg(F.count("*").alias("n"))
    about = having.join(diseases.select("id", "name"), "id")

    chunks = sets.where(F.size("ids") > 1).select("patient_id", "ids", F.explode(
        F.sequence(F.lit(1), F.size("ids"), F.lit(_CHUNK))).alias("start")).repartition("patient_id", "start")
    firsts = chunks.select("ids", F.posexplode(F.slice("ids", F.col("start"), _CHUNK)).alias("at", "disease_id_a"), "start")
    both = firsts.select("disease_id_a", F.explode(F.slice(
        "ids", F.col("start") + F.col("at") + 1, F.size("ids"))).alias("disease_id_b")).groupBy(
        "disease_id_a", "disease_id_b").agg(F.count("*").alias("n_both"))

    side = lambda s: about.select(F.col("id").alias(f"disease_id_{s}"), F.col("name").alias(f"name_{s}"),
                                  F.col("n").alias(f"n_{s}"))
    lift = F.col("n_both").cast("double") * F.lit(sets.count()) / (F.col("n_a").cast("double") * F.col("n_b"))
    return both.join(side("a"), "disease_id_a").join(side("b"), "disease_id_b").select(
        "disease_id_a", "disease_id_b", "name_a", "name_b", "n_a", "n_b", "n_both", lift.alias("lift"))


DISEASE_COMORBIDITY_SQL = """
WITH has AS (SELECT DISTINCT patient_id, disease_id, name FROM patient_disease JOIN disease ON disease_id = id
             WHERE patient_id IS NOT NULL),
having_it AS (SELECT disease_id, count(*) AS n FROM has GROUP BY 1),
pairs AS (SELECT a.disease_id AS disease_id_a, b.disease_id AS disease_id_b, a.name AS name_a, b.name AS name_b,
                 count(*) AS n_both
          FROM has a JOIN has b ON a.patient_id = b.patient_id AND a.disease_id < b.disease_id GROUP BY ALL)
SELECT disease_id_a, disease_id_b, name_a, name_b, a.n AS n_a, b.n AS n_b, n_both,
       CAST(n_both AS DOUBLE) * (SELECT count(DISTINCT patient_id) FROM has) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN having_it a ON a.disease_id = disease_id_a JOIN having_it b ON b.disease_id = disease_id_b
"""


def run_disease_comorbidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return disease_comorbidity(t.patient_disease, t.disease)
