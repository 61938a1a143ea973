"""Load diagnosis links into the clean table that the reports read.

Every distinct link is either loaded, when its patient and its disease are
known, or held in quarantine with all reasons against it. Held links are tried
again by each load, so a link whose patient arrives later moves over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DateType, LongType, StringType, StructField, StructType, TimestampType)

from tidewater.operators.contracts import violations
from tidewater.operators.joins import left_join_nullsafe
from tidewater.session import checkpointed, new_run_dir
from tidewater.sinks.versioned import JointTables
from tidewater.sources.tables import Tables

LINK_SCHEMA = StructType([
    StructField("patient_id", LongType()),
    StructField("disease_id", LongType()),
    StructField("diagnosed_on", DateType()),
    StructField("recorded_at", TimestampType()),
    StructField("source", StringType()),
])
LINK_COLUMNS = LINK_SCHEMA.fieldNames()
QUARANTINE_SCHEMA = StructType([*LINK_SCHEMA.fields, StructField("reasons", ArrayType(StringType()))])


def link_tables(spark: SparkSession, root: str) -> JointTables:
    """The tables ``links`` and ``quarantine``, which one commit changes together."""
    return JointTables(spark, root, {"links": LINK_SCHEMA}, {"quarantine": QUARANTINE_SCHEMA})


def with_reasons(links: DataFrame, patients: DataFrame, diseases: DataFrame) -> DataFrame:
    """Adds ``reasons``: why a link can't be loaded, empty when it can."""
    known = lambda rows, name: rows.select("id", F.lit(True).alias(name))
    joined = left_join_nullsafe(links, known(patients, "has_patient"), "patient_id", "id", ["has_patient"])
    joined = left_join_nullsafe(joined, known(diseases, "has_disease"), "disease_id", "id", ["has_disease"])
    return joined.select(*links.columns, violations([
        ("null_patient", F.col("patient_id").isNull()),
        ("unknown_patient", F.col("patient_id").isNotNull() & F.col("has_patient").isNull()),
        ("null_disease", F.col("disease_id").isNull()),
        ("unknown_disease", F.col("disease_id").isNotNull() & F.col("has_disease").isNull()),
    ]).alias("reasons"))


def load_links(links: DataFrame, patients: DataFrame, diseases: DataFrame, tables: JointTables) -> None:
    """Add the links that neither table holds yet, and try the held ones again.

    Rows are compared whole, NULL equal to NULL. Input that changes nothing makes
    no commit.
    """
    held = tables.read("quarantine")
    waiting = links.select(*LINK_COLUMNS).union(held.select(*LINK_COLUMNS)).subtract(tables.read("links"))
    checked = checkpointed(with_reasons(waiting, patients, diseases))
    good, bad = checked.where(F.size("reasons") == 0), checked.where(F.size("reasons") > 0)
    if not (good.isEmpty() and bad.subtract(held).isEmpty()):
        tables.commit({"links": good, "quarantine": bad})


DIAGNOSIS_LINKS_LOAD_SQL = """
SELECT DISTINCT patient_id, disease_id, diagnosed_on, recorded_at, source FROM patient_disease
WHERE patient_id IN (SELECT id FROM patient) AND disease_id IN (SELECT id FROM disease)
"""


def run_diagnosis_links_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all links into fresh tables and return the clean one."""
    t = Tables(spark, tables_dir)
    tables = link_tables(spark, new_run_dir(spark, "diagnosis_links_load"))
    load_links(t.patient_disease, t.patient, t.disease, tables)
    return tables.read("links")
