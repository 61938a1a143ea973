"""Which patients are likely to have a disease, by the better of three models."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.models import label_runs, route_runs
from tidewater.session import checkpointed, new_run_dir, path_join
from tidewater.sources.tables import Tables

MODELS = {
    "logistic_regression": lambda: LogisticRegression(regParam=0.01),
    "decision_tree": lambda: DecisionTreeClassifier(maxDepth=4, minInstancesPerNode=20, seed=1),
    "random_forest": lambda: RandomForestClassifier(numTrees=30, maxDepth=6, minInstancesPerNode=5, seed=1),
}
_NUMBERS = ["born", "height_cm", "n_allergies", "links", "diseases", "categories", "first_on"]
_WORDS = ["sex", "blood_type", "smoker", "country_code"]


def patient_facts(patients: DataFrame, links: DataFrame, diseases: DataFrame, name: str) -> DataFrame:
    """One row per patient: ``has_disease`` and what is known of them otherwise.

    Links to a disease called ``name`` decide ``has_disease`` and nothing else.
    The rest are reduced to one row per patient and disease, then to counts and
    the set of categories. Missing fields stay NULL.
    """
    known = diseases.select(F.col("id").alias("disease_id"), "category", (F.col("name") == name).alias("target"))
    per_disease = links.where("patient_id IS NOT NULL").groupBy("patient_id", "disease_id").agg(
        F.count("*").alias("n"), F.min("diagnosed_on").alias("first_on")).join(known, "disease_id", "left")
    other = ~F.coalesce("target", F.lit(False))
    linked = per_disease.groupBy("patient_id").agg(
        F.max("target").alias("target"), F.sum(F.when(other, F.col("n"))).alias("n"),
        F.count(F.when(other, 1)).alias("n_diseases"), F.min(F.when(other, F.unix_date("first_on"))).alias("first_on"),
        F.collect_set(F.when(other, F.col("category"))).alias("kinds"))
    size = lambda count: F.log1p(F.coalesce(count, F.lit(0)).cast("double"))
    about = patients.select(F.col("id").alias("patient_id"), "birth_date", "profile", "allergies", "sex", "country_code")
    return about.join(linked, "patient_id", "left").select(
        "patient_id", F.coalesce("target", F.lit(False)).alias("has_disease"),
        F.unix_date("birth_date").cast("double").alias("born"), F.col("profile.height_cm").alias("height_cm"),
        F.size("allergies").cast("double").alias("n_allergies"), size(F.col("n")).alias("links"),
        size(F.col("n_diseases")).alias("diseases"), F.size(F.coalesce("kinds", F.array())).cast("double").alias("categories"),
        F.col("first_on").cast("double").alias("first_on"), F.upper(F.trim("sex")).alias("sex"),
        F.col("profile.blood_type").alias("blood_type"), F.col("profile.smoker").cast("string").alias("smoker"),
        F.upper(F.trim("country_code")).alias("country_code"),
        F.coalesce(F.col("kinds"), F.array().cast("array<string>")).alias("kinds"))


def _vectors(facts: DataFrame) -> DataFrame:
    """Adds ``features``. Numbers that are NULL or NaN take the mean, words that are NULL no place."""
    valid = lambda c: F.when(~F.isnan(c), F.col(c))
    means = facts.agg(*(F.coalesce(F.avg(valid(c)), F.lit(0.0)).alias(c) for c in _NUMBERS)).first()
    filled = facts.withColumns({c: F.coalesce(valid(c), F.lit(means[c])) for c in _NUMBERS})
    steps = [FeatureHasher(inputCols=_WORDS, outputCol="words", numFeatures=128),
             HashingTF(inputCol="kinds", outputCol="kind_counts", numFeatures=64),
             VectorAssembler(inputCols=[*_NUMBERS, "words", "kind_counts"], outputCol="features")]
    return Pipeline(stages=steps).fit(filled).transform(filled).select("patient_id", "has_disease", "features")


def disease_risks(patients: DataFrame, links: DataFrame, diseases: DataFrame,
                  name: str, folds: int = 3) -> tuple[DataFrame, DataFrame]:
    """``patient_id, has_disease, risk``, and ``model, accuracy`` of each of ``MODELS``.

    Patients are split into ``folds`` by a hash of their id. Each model is
    trained once per fold on all patients outside it and judges those inside,
    so no patient is judged by a model that saw them. Accuracy is the share of
    patients for whom a risk above 0.5 agrees with ``has_disease``; ``risk`` is
    that of the most accurate model. Every training set also holds an average
    patient with the disease and one without it, so that models exist even
    where there is nobody to learn from. Without patients the risks are empty
    and each accuracy is NULL.
    """
    facts = checkpointed(patient_facts(patients, links, diseases, name))
    average = facts.sparkSession.range(2).select(
        (F.col("id") == 1).alias("has_disease"), F.array().cast("array<string>").alias("kinds"))
    rows = checkpointed(_vectors(facts.unionByName(average, allowMissingColumns=True)).select(
        "*", F.when(F.col("patient_id").isNotNull(), F.pmod(F.xxhash64("patient_id"), F.lit(folds))).alias("fold"),
        F.col("has_disease").cast("double").alias("label")))

    def judged(fold: int) -> DataFrame:
        training, out = rows.where(F.col("fold").isNull() | (F.col("fold") != fold)), rows.where(F.col("fold") == fold)
        for model, new in MODELS.items():
            fitted = new().fit(training).setRawPredictionCol("").setPredictionCol("").setProbabilityCol(model)
            out = fitted.transform(out).withColumn(model, vector_to_array(model)[1])
        return out.select("patient_id", "has_disease", *MODELS)

    risks = checkpointed(reduce(DataFrame.union, map(judged, range(folds))))
    right = risks.agg(*(F.avg(((F.col(m) > 0.5) == F.col("has_disease")).cast("int")).alias(m) for m in MODELS))
    accuracy = right.first().asDict()
    best = max(MODELS, key=lambda m: accuracy[m] or 0.0)
    return (risks.select("patient_id", "has_disease", F.col(best).alias("risk")),
            right.sparkSession.createDataFrame(list(accuracy.items()), "model string, accuracy double"))


def run_disease_risk_models(spark: SparkSession, tables_dir: str, name: str = "Cataract",
                            threshold: float = 0.5) -> DataFrame:
    """Every patient's risk of the disease called ``name``.

    The run's folder also gets ``scores`` (each model's accuracy, in the layout
    of other runs' scores) and ``runs``, where the run stands under its label:
    accurate if any accuracy is above ``threshold``, else inaccurate.
    """
    t = Tables(spark, tables_dir)
    risks, accuracy = disease_risks(t.patient, t.patient_disease, t.disease, name)
    out = new_run_dir(spark, "disease_risk_models")
    accuracy.select(F.lit(uuid4().int >> 65).alias("run_id"), "model", "accuracy",
                    F.current_timestamp().alias("trained_at")).write.parquet(path_join(out, "scores"))
    route_runs(label_runs(spark.read.parquet(path_join(out, "scores")), threshold), path_join(out, "runs"))
    return risks
