"""Clinical reports over diagnosis links, patients, diseases and countries.

Tables: ``patient_disease`` (links, the large and skewed table), ``patient``
(grows), ``disease`` and ``country_info`` (fixed-size references).

Scale notes: links are aggregated before they meet a dimension wherever the
result allows, so joins see one row per key instead of one per link; a hot
disease is reduced by partial aggregation; NULL join keys bypass shuffle
joins; Spark broadcasts the fixed-size references by their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewater.functions.literals import encode_array_literal
from tidewater.functions.records import flatten_columns, utc_date
from tidewater.operators.contracts import drop_columns_strict
from tidewater.operators.joins import left_join_nullsafe
from tidewater.session import checkpointed, new_run_dir, path_join
from tidewater.sinks.files import write_csv, write_json_lines
from tidewater.sinks.search import index_documents, table_documents
from tidewater.sources.files import read_csv, read_json_lines
from tidewater.sources.tables import Tables

# Columns of the country table that the extract leaves out.
COUNTRY_DROP_COLUMNS = ["iso3", "iso_numeric", "fips", "tld", "currency_symbol",
                        "postal_code_format", "postal_code_regex", "geonameid",
                        "equivalent_fips_code"]

# Header rows of the exported report files.
DISEASE_COUNT_HEADERS = {"disease_name": "Name of Disease", "n_patients": "Number of Pacients"}
COHORT_HEADERS = {"n_female": "Cataract Females", "n_male": "Cataract Males"}
DISEASE_JSON_KEYS = {"disease_name": "name_disease", "n_patients": "number_pacients"}

DISEASE_COUNTS_SCHEMA = StructType([StructField("disease_name", StringType()),
                                    StructField("n_patients", LongType())])


def _diseases(diseases: DataFrame) -> DataFrame:
    return (diseases.select(F.col("id").alias("disease_id"),
                                                F.col("name").alias("disease_name")))


# ------------------------------------------------------------------ disease counts

def disease_counts(links: DataFrame, diseases: DataFrame) -> DataFrame:
    """Link rows per disease id, shown by name, plus one group for missing diseases.

    Links are counted per ``disease_id`` first (partial aggregation absorbs a
    hot disease), so the join with ``disease`` sees one row per distinct id.
    Ids sharing a name stay apart; NULL and unknown ids form one NULL group.
    """
    per_id = links.groupBy("disease_id").agg(F.count(F.lit(1)).alias("n"))
    d = diseases.select(F.col("id").alias("__id"), F.col("name").alias("disease_name"))
    joined = per_id.join(d, per_id["disease_id"] == d["__id"], "left")
    return (joined.groupBy("__id", "disease_name")
            .agg(F.sum("n").cast("bigint").alias("n_patients"))
            .select("disease_name", "n_patients"))


DISEASE_COUNTS_SQL = """
SELECT d.name AS disease_name, count(*) AS n_patients
FROM patient_disease pd LEFT JOIN disease d ON d.id = pd.disease_id
GROUP BY d.id, d.name
"""


def run_disease_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-disease counts as CSV (headers "Name of Disease",
    "Number of Pacients") and return the rows read back from it."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "disease_counts")
    report = disease_counts(t.patient_disease, t.disease)
    write_csv(report, out, headers=DISEASE_COUNT_HEADERS)
    return read_csv(spark, out, DISEASE_COUNTS_SCHEMA)


def run_report_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the per-disease counts as headered CSV and read them back exactly."""
    return run_disease_counts(spark, tables_dir, new_run_dir(spark, "report_csv_roundtrip"))


def disease_counts_json(links: DataFrame, diseases: DataFrame) -> DataFrame:
    """The per-disease counts as one JSON array of
    ``{"name_disease": ..., "number_pacients": ...}``; NULL when there are no links.

    The array has one element per disease group, which is bounded by the
    disease table plus one, so gathering it into one value is safe.
    """
    counts = disease_counts(links, diseases)
    element = F.struct(F.col("disease_name").alias("name_disease"),
                       F.col("n_patients").alias("number_pacients"))
    gathered = counts.agg(F.sort_array(F.collect_list(element)).alias("items"))
    return gathered.select(
        F.when(F.size("items") > 0,
               F.to_json("items", {"ignoreNullFields": "false"})).alias("counts_json"))


def json_array_to_rows(df: DataFrame, col: str = "counts_json") -> DataFrame:
    """Normalise the JSON array back into ``name_disease, number_pacients`` rows."""
    schema = "array<struct<name_disease:string,number_pacients:bigint>>"
    return df.select(F.explode(F.from_json(col, schema)).alias("e")).select("e.*")


def run_disease_counts_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the JSON array, write the CSV normalised from it
    (header name_disease,number_pacients) and return the array row."""
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "disease_counts_json")
    result = checkpointed(disease_counts_json(t.patient_disease, t.disease))
    write_csv(json_array_to_rows(result), out)
    return result


# ------------------------------------------------------------------ cohorts by sex

def cohort_by_sex(links: DataFrame, diseases: DataFrame, patients: DataFrame,
                  name: str = "Cataract") -> DataFrame:
    """One row ``n_female, n_male``: link rows of the named disease by patient sex.

    The disease name matches exactly. Links of the matching ids are counted
    per patient before the patient join; only sex exactly 'F' or 'M' counts.
    Counts are 0, never NULL.
    """
    ids = (diseases.where(F.col("name") == F.lit(name))
                               .select(F.col("id").alias("disease_id")))
    per_patient = (links.join(ids, "disease_id", "left_semi")
                   .where(F.col("patient_id").isNotNull())
                   .groupBy("patient_id").agg(F.count(F.lit(1)).alias("n")))
    sexes = patients.where(F.col("sex").isin("F", "M")).select(
        F.col("id").alias("patient_id"), "sex")
    joined = per_patient.join(sexes, "patient_id")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("sex") == "F", F.col("n"))), F.lit(0)).cast("bigint").alias("n_female"),
        F.coalesce(F.sum(F.when(F.col("sex") == "M", F.col("n"))), F.lit(0)).cast("bigint").alias("n_male"))


COHORT_BY_SEX_SQL = """
SELECT count(*) FILTER (WHERE p.sex = 'F') AS n_female,
       count(*) FILTER (WHERE p.sex = 'M') AS n_male
FROM patient_disease pd
JOIN disease d ON d.id = pd.disease_id
JOIN patient p ON p.id = pd.patient_id
WHERE d.name = 'Cataract'
"""

COHORT_SCHEMA = StructType([StructField("n_female", LongType()), StructField("n_male", LongType())])


def run_cohort_by_sex(spark: SparkSession, tables_dir: str, name: str = "Cataract") -> DataFrame:
    """Write the one-row cohort as CSV (headers "Cataract Females",
    "Cataract Males") and return it read back."""
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "cohort_by_sex")
    write_csv(cohort_by_sex(t.patient_disease, t.disease, t.patient, name).coalesce(1), out,
              headers=COHORT_HEADERS)
    return read_csv(spark, out, COHORT_SCHEMA)


def _links_with_sex(links: DataFrame, patients: DataFrame) -> DataFrame:
    sexes = patients.where(F.col("sex").isin("F", "M")).select(F.col("id").alias("__pid"), "sex")
    return left_join_nullsafe(links, sexes, "patient_id", "__pid", ["sex"])


def cohort_by_sex_all_diseases(links: DataFrame, diseases: DataFrame, patients: DataFrame) -> DataFrame:
    """Per disease name: link rows of female and of male patients (0 when none)."""
    with_sex = _links_with_sex(links.where(F.col("disease_id").isNotNull())
                               .select("patient_id", "disease_id", "recorded_at"), patients)
    per_id = with_sex.groupBy("disease_id").agg(
        F.count(F.when(F.col("sex") == "F", 1)).alias("f"),
        F.count(F.when(F.col("sex") == "M", 1)).alias("m"))
    named = per_id.join(_diseases(diseases), "disease_id")
    return named.groupBy("disease_name").agg(
        F.sum("f").cast("bigint").alias("n_female"), F.sum("m").cast("bigint").alias("n_male"))


COHORT_BY_SEX_ALL_DISEASES_SQL = """
SELECT d.name AS disease_name,
       count(*) FILTER (WHERE p.sex = 'F') AS n_female,
       count(*) FILTER (WHERE p.sex = 'M') AS n_male
FROM patient_disease pd
JOIN disease d ON d.id = pd.disease_id
LEFT JOIN patient p ON p.id = pd.patient_id
GROUP BY d.name
"""


def run_cohort_by_sex_all_diseases(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohort_by_sex_all_diseases(t.patient_disease, t.disease, t.patient)


def top_diseases_by_sex(links: DataFrame, diseases: DataFrame, patients: DataFrame,
                        k: int = 10) -> DataFrame:
    """The ``k`` disease names with most links for sex 'F' and for 'M'.

    Ties go to the smaller name in byte order. The ranking window sees one
    row per (sex, name), a set bounded by the disease table.
    """
    sexes = patients.where(F.col("sex").isin("F", "M")).select(F.col("id").alias("patient_id"), "sex")
    per_id = (links.where(F.col("disease_id").isNotNull() & F.col("patient_id").isNotNull())
              .join(sexes, "patient_id")
              .groupBy("sex", "disease_id").agg(F.count(F.lit(1)).alias("n")))
    named = (per_id.join(_diseases(diseases), "disease_id")
             .groupBy("sex", "disease_name").agg(F.sum("n").cast("bigint").alias("n_links")))
    w = Window.partitionBy("sex").orderBy(F.col("n_links").desc(), F.col("disease_name").asc())
    return (named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("sex", "rank", "disease_name", "n_links"))


TOP_DISEASES_BY_SEX_SQL = """
WITH c AS (
  SELECT p.sex, d.name AS disease_name, count(*) AS n_links
  FROM patient_disease pd
  JOIN disease d ON d.id = pd.disease_id
  JOIN patient p ON p.id = pd.patient_id
  WHERE p.sex IN ('F', 'M')
  GROUP BY p.sex, d.name)
SELECT sex, CAST(rank AS INTEGER) AS rank, disease_name, n_links FROM (
  SELECT *, row_number() OVER (PARTITION BY sex ORDER BY n_links DESC, disease_name) AS rank FROM c)
WHERE rank <= 10
"""


def run_top_diseases_by_sex(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_diseases_by_sex(t.patient_disease, t.disease, t.patient, k)


# ------------------------------------------------------------------ country extract

def country_extract(countries: DataFrame) -> DataFrame:
    """The country table without its nine code and format columns; fails when
    any of them is missing. Other columns keep their order and types."""
    return drop_columns_strict(countries, COUNTRY_DROP_COLUMNS)


COUNTRY_EXTRACT_SQL = """
SELECT iso, country, capital, area, population, continent, currency_code,
       currency_name, phone, languages, neighbours
FROM country_info
"""


def run_country_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the extract as headered CSV and return it read back."""
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "country_extract")
    extract = country_extract(t.country_info)
    write_csv(extract, out)
    return read_csv(spark, out, extract.schema)


def run_json_lines_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand the country extract over as JSON Lines and read it back with its schema."""
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "json_lines_roundtrip")
    extract = country_extract(t.country_info)
    write_json_lines(extract, out)
    return read_json_lines(spark, out, extract.schema)


# ------------------------------------------------------------------ patient sample

def patient_sample_json(patients: DataFrame, n: int = 20) -> DataFrame:
    """One row: the ``n`` lowest-id patients as a JSON array of records.

    Nested profiles stay objects, NULLs stay null, timestamps are ISO-8601
    with microseconds in UTC. NULL when there are no patients. The top-n
    selection keeps only ``n`` rows per partition before merging.
    """
    sample = patients.orderBy("id").limit(n)
    gathered = sample.agg(F.sort_array(F.collect_list(F.struct(
        F.col("id").alias("__key"), F.struct(*patients.columns).alias("rec")))).alias("items"))
    opts = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "dateFormat": "yyyy-MM-dd"}
    return gathered.select(F.when(F.size("items") > 0,
                                  F.to_json(F.transform("items", lambda x: x["rec"]), opts))
                           .alias("patients_json"))


def patient_sample_rows(patients: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` lowest-id patients flattened for a delimited export.

    Nested fields become ``parent.child`` columns, lists become array
    literals, and ``row_index`` numbers the rows from 0 in id order (the
    window sees at most ``n`` rows).
    """
    flat = flatten_columns(patients.orderBy("id").limit(n))
    cols = []
    for field in flat.schema.fields:
        ref = F.col(f"`{field.name}`")
        if field.dataType.typeName() == "array":
            ref = encode_array_literal(ref.cast("array<string>"))
        cols.append(ref.alias(field.name))
    numbered = flat.select(*cols).withColumn(
        "row_index", (F.row_number().over(Window.orderBy("id")) - 1).cast("bigint"))
    return numbered.select("row_index", *[F.col(f"`{c}`") for c in numbered.columns if c != "row_index"])


PATIENT_SAMPLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS BIGINT) AS row_index, id, first_name, last_name, sex,
       birth_date, country_code, email, profile.blood_type AS "profile.blood_type",
       profile.smoker AS "profile.smoker", profile.height_cm AS "profile.height_cm",
       CASE WHEN allergies IS NULL THEN NULL ELSE '{' || array_to_string(list_transform(allergies,
         lambda x: coalesce('"' || replace(replace(x, '\\', '\\\\'), '"', '\\"') || '"', 'NULL')), ',') || '}'
       END AS allergies,
       notes, created_at
FROM (SELECT * FROM patient ORDER BY id LIMIT 20)
"""


def run_patient_sample(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Export the twenty lowest-id patients, flattened, as CSV with a leading
    0-based row index, and return the rows read back."""
    out = new_run_dir(spark, "patient_sample")
    rows = patient_sample_rows(Tables(spark, tables_dir).patient, n)
    write_csv(rows, out)
    return read_csv(spark, out, rows.schema)


def run_patient_sample_json(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return patient_sample_json(Tables(spark, tables_dir).patient, n)


# ------------------------------------------------------------------ exports

def export_reports(reports: dict[str, tuple[DataFrame, dict[str, str] | None]],
                   locations: dict[str, str]) -> list[tuple[str, int]]:
    """Write each named report as a headered CSV dataset at its location.

    Returns ``(report, rows written)`` after every write has succeeded; the
    row count is taken from the written files, not from a second evaluation
    of the report.
    """
    manifest = []
    for name, (df, headers) in reports.items():
        write_csv(df, locations[name], headers=headers)
    for name, (df, _) in reports.items():
        written = read_csv(df.sparkSession, locations[name], df.schema)
        manifest.append((name, written.count()))
    return manifest


EXPORT_REPORTS_SQL = """
SELECT 'disease_counts' AS report,
       (SELECT count(*) FROM (SELECT d.id FROM patient_disease pd
                              LEFT JOIN disease d ON d.id = pd.disease_id GROUP BY d.id)) AS n_rows
UNION ALL SELECT 'cohort_by_sex', 1
UNION ALL SELECT 'country_extract', (SELECT count(*) FROM country_info)
"""


def run_export_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write disease counts, the Cataract cohort and the country extract as
    three CSV datasets and return the manifest ``report, n_rows``."""
    t = Tables(spark, tables_dir)
    root = new_run_dir(spark, "export_reports")
    reports = {
        "disease_counts": (disease_counts(t.patient_disease, t.disease), DISEASE_COUNT_HEADERS),
        "cohort_by_sex": (cohort_by_sex(t.patient_disease, t.disease, t.patient).coalesce(1), COHORT_HEADERS),
        "country_extract": (country_extract(t.country_info), None),
    }
    locations = {name: path_join(root, name) for name in reports}
    manifest = export_reports(reports, locations)
    return spark.createDataFrame(manifest, "report string, n_rows bigint")


# ------------------------------------------------------------------ link reports

def link_enrichment(links: DataFrame, diseases: DataFrame, patients: DataFrame) -> DataFrame:
    """Every link row with its disease name and patient sex (NULL when missing)."""
    d = diseases.select(F.col("id").alias("__did"), F.col("name").alias("disease_name"))
    with_name = left_join_nullsafe(links, d, "disease_id", "__did", ["disease_name"])
    p = patients.select(F.col("id").alias("__pid"), F.col("sex").alias("patient_sex"))
    return left_join_nullsafe(with_name, p, "patient_id", "__pid", ["patient_sex"]).select(
        "patient_id", "disease_id", "diagnosed_on", "recorded_at", "source", "disease_name", "patient_sex")


LINK_ENRICHMENT_SQL = """
SELECT pd.patient_id, pd.disease_id, pd.diagnosed_on, pd.recorded_at, pd.source,
       d.name AS disease_name, p.sex AS patient_sex
FROM patient_disease pd
LEFT JOIN disease d ON d.id = pd.disease_id
LEFT JOIN patient p ON p.id = pd.patient_id
"""


def run_link_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return link_enrichment(t.patient_disease, t.disease, t.patient)


def disease_name_collisions(diseases: DataFrame) -> DataFrame:
    """Names carried by two or more disease ids, with the ids ascending."""
    return (diseases.groupBy(F.col("name").alias("disease_name"))
            .agg(F.count(F.lit(1)).alias("n_ids"), F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("n_ids") > 1))


DISEASE_NAME_COLLISIONS_SQL = """
SELECT name AS disease_name, count(*) AS n_ids, list_sort(list(id)) AS ids
FROM disease GROUP BY name HAVING count(*) > 1
"""


def run_disease_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disease_name_collisions(Tables(spark, tables_dir).disease)


def orphan_link_report(links: DataFrame, patients: DataFrame, diseases: DataFrame) -> DataFrame:
    """Exactly four rows: links with NULL or unknown patient, NULL or unknown disease.

    One scan of the links: each link contributes a ("patient", id) and a
    ("disease", id) key, keys are counted, and the counts are joined once with
    the known ids of both dimensions, so the join sees one row per distinct key.
    """
    keys = links.select(F.inline(F.array(
        F.struct(F.lit("patient").alias("kind"), F.col("patient_id").alias("key")),
        F.struct(F.lit("disease").alias("kind"), F.col("disease_id").alias("key")))))
    per_key = keys.groupBy("kind", "key").agg(F.count(F.lit(1)).alias("n"))
    known = (patients.select(F.lit("patient").alias("kind"), F.col("id").alias("key"))
             .unionByName(diseases.select(F.lit("disease").alias("kind"), F.col("id").alias("key")))
             .distinct().withColumn("known", F.lit(True)))
    joined = per_key.join(known, ["kind", "key"], "left")

    def total(kind: str, unknown: bool):
        cond = (F.col("kind") == kind) & (
            (F.col("key").isNotNull() & F.col("known").isNull()) if unknown else F.col("key").isNull())
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    totals = joined.agg(*[total(kind, unknown).alias(f"{kind}_{unknown}")
                          for kind in ("patient", "disease") for unknown in (False, True)])
    names = [("null_patient", "patient_False"), ("unknown_patient", "patient_True"),
             ("null_disease", "disease_False"), ("unknown_disease", "disease_True")]
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(problem).alias("problem"), F.col(col).alias("n_links")) for problem, col in names])))


ORPHAN_LINK_REPORT_SQL = """
SELECT 'null_patient' AS problem, count(*) AS n_links FROM patient_disease WHERE patient_id IS NULL
UNION ALL
SELECT 'unknown_patient', count(*) FROM patient_disease pd
WHERE pd.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient p WHERE p.id = pd.patient_id)
UNION ALL
SELECT 'null_disease', count(*) FROM patient_disease WHERE disease_id IS NULL
UNION ALL
SELECT 'unknown_disease', count(*) FROM patient_disease pd
WHERE pd.disease_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM disease d WHERE d.id = pd.disease_id)
"""


def run_orphan_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orphan_link_report(t.patient_disease, t.patient, t.disease)


def disease_distinct_patients(links: DataFrame, diseases: DataFrame) -> DataFrame:
    """Per linked disease id: link rows and distinct non-NULL patients.

    Spark splits the distinct count into an aggregation on
    (disease_id, patient_id) followed by a count, so a hot disease is spread
    over many tasks by its patients.
    """
    per_id = (links.where(F.col("disease_id").isNotNull()).groupBy("disease_id")
              .agg(F.count(F.lit(1)).alias("n_links"), F.count_distinct("patient_id").alias("n_patients")))
    return per_id.join(_diseases(diseases), "disease_id").select(
        "disease_id", "disease_name", "n_links", F.col("n_patients").cast("bigint"))


DISEASE_DISTINCT_PATIENTS_SQL = """
SELECT pd.disease_id, d.name AS disease_name, count(*) AS n_links,
       count(DISTINCT pd.patient_id) AS n_patients
FROM patient_disease pd JOIN disease d ON d.id = pd.disease_id
GROUP BY pd.disease_id, d.name
"""


def run_disease_distinct_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return disease_distinct_patients(t.patient_disease, t.disease)


def approx_distinct_patients_per_disease(links: DataFrame, diseases: DataFrame,
                                         lg_config_k: int = 16) -> DataFrame:
    """Per linked disease id, a sketch estimate of distinct patients.

    An HLL sketch with 2^16 buckets keeps exact hashed values while a group is
    small (so small groups are counted exactly) and switches to HyperLogLog
    for large groups (relative standard error about 0.4%, so 5% is over ten
    standard errors). Sketches merge map-side; no patient list is gathered.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", lg_config_k))
    per_id = (links.where(F.col("disease_id").isNotNull()).groupBy("disease_id")
              .agg(estimate.cast("double").alias("n_patients_approx")))
    return per_id.join(_diseases(diseases), "disease_id").select(
        "disease_id", "disease_name", "n_patients_approx")


def run_approx_distinct_patients_per_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx_distinct_patients_per_disease(t.patient_disease, t.disease)


def disease_monthly_trend(links: DataFrame, diseases: DataFrame) -> DataFrame:
    """Link rows per known disease id and month of diagnosis."""
    per = (links.where(F.col("diagnosed_on").isNotNull() & F.col("disease_id").isNotNull())
           .groupBy("disease_id", F.trunc("diagnosed_on", "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("n_links")))
    known = diseases.select(F.col("id").alias("disease_id"))
    return per.join(known, "disease_id", "left_semi")


DISEASE_MONTHLY_TREND_SQL = """
SELECT pd.disease_id, CAST(date_trunc('month', pd.diagnosed_on) AS DATE) AS month, count(*) AS n_links
FROM patient_disease pd
WHERE pd.diagnosed_on IS NOT NULL AND pd.disease_id IN (SELECT id FROM disease)
GROUP BY 1, 2
"""


def run_disease_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return disease_monthly_trend(t.patient_disease, t.disease)


def patient_disease_summary(links: DataFrame, patients: DataFrame) -> DataFrame:
    """Per existing patient with links: link count, distinct disease ids, first diagnosis.

    The id list per patient is bounded by the disease table.
    """
    per = (links.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.sort_array(F.collect_set("disease_id")).alias("disease_ids"),
        F.min("diagnosed_on").alias("first_diagnosed")))
    known = patients.select(F.col("id").alias("patient_id"))
    return per.join(known, "patient_id", "left_semi").select(
        "patient_id", "n_links", F.size("disease_ids").alias("n_diseases"), "disease_ids", "first_diagnosed")


PATIENT_DISEASE_SUMMARY_SQL = """
SELECT pd.patient_id, count(*) AS n_links,
       CAST(count(DISTINCT pd.disease_id) AS INTEGER) AS n_diseases,
       coalesce(list_sort(list(DISTINCT pd.disease_id) FILTER (WHERE pd.disease_id IS NOT NULL)),
                CAST([] AS BIGINT[])) AS disease_ids,
       min(pd.diagnosed_on) AS first_diagnosed
FROM patient_disease pd
WHERE pd.patient_id IN (SELECT id FROM patient)
GROUP BY pd.patient_id
"""


def run_patient_disease_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return patient_disease_summary(t.patient_disease, t.patient)


def disease_counts_by_country(links: DataFrame, patients: DataFrame, diseases: DataFrame,
                              countries: DataFrame) -> DataFrame:
    """Links of known patients and diseases per (patient country code, disease id)."""
    p = patients.select(F.col("id").alias("patient_id"), "country_code")
    per = (links.where(F.col("patient_id").isNotNull() & F.col("disease_id").isNotNull())
           .join(p, "patient_id")
           .groupBy("country_code", "disease_id").agg(F.count(F.lit(1)).alias("n_links")))
    known = diseases.select(F.col("id").alias("disease_id"))
    c = countries.select(F.col("iso").alias("__iso"), F.col("country").alias("country_name"))
    per = per.join(known, "disease_id", "left_semi")
    return (per.join(c, per["country_code"] == c["__iso"], "left")
            .select("country_code", "country_name", "disease_id", "n_links"))


DISEASE_COUNTS_BY_COUNTRY_SQL = """
SELECT p.country_code, c.country AS country_name, pd.disease_id, count(*) AS n_links
FROM patient_disease pd
JOIN patient p ON p.id = pd.patient_id
JOIN disease d ON d.id = pd.disease_id
LEFT JOIN country_info c ON c.iso = p.country_code
GROUP BY p.country_code, c.country, pd.disease_id
"""


def run_disease_counts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return disease_counts_by_country(t.patient_disease, t.patient, t.disease, t.country_info)


LINK_COLUMNS = ["patient_id", "disease_id", "diagnosed_on", "recorded_at", "source"]


def duplicate_link_report(links: DataFrame) -> DataFrame:
    """Groups of identical link rows (NULL equal to NULL) with two or more copies."""
    return (links.groupBy(*LINK_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1))


DUPLICATE_LINK_REPORT_SQL = """
SELECT patient_id, disease_id, diagnosed_on, recorded_at, source, count(*) AS n_copies
FROM patient_disease GROUP BY ALL HAVING count(*) > 1
"""


def run_duplicate_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_link_report(Tables(spark, tables_dir).patient_disease)


def late_link_report(links: DataFrame) -> DataFrame:
    """Link rows per whole-day delay between diagnosis date and UTC recording date."""
    return (links.where(F.col("diagnosed_on").isNotNull())
            .groupBy(F.datediff(utc_date(F.col("recorded_at")), F.col("diagnosed_on"))
                     .cast("int").alias("delay_days"))
            .agg(F.count(F.lit(1)).alias("n_links")))


LATE_LINK_REPORT_SQL = """
SELECT CAST(CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) - diagnosed_on AS INTEGER) AS delay_days,
       count(*) AS n_links
FROM patient_disease WHERE diagnosed_on IS NOT NULL GROUP BY 1
"""


def run_late_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_link_report(Tables(spark, tables_dir).patient_disease)


# ------------------------------------------------------------------ search documents

PATIENT_INDEX_COLUMNS = ["id", "first_name", "last_name", "sex", "birth_date", "country_code", "created_at"]


def patient_documents(patients: DataFrame, index: str = "patients",
                      columns: list[str] = PATIENT_INDEX_COLUMNS) -> DataFrame:
    """One search document per patient with only ``columns``; doc_id is the id
    as decimal text, so reindexing replaces documents."""
    return table_documents(patients, index, columns, "id")


def run_index_patients(spark: SparkSession, tables_dir: str, index: str = "patients") -> DataFrame:
    """Write the patients' bulk document file (no client given) and return the documents."""
    out = new_run_dir(spark, "index_patients")
    docs = checkpointed(patient_documents(Tables(spark, tables_dir).patient, index))
    index_documents(docs, bulk_path=out)
    return docs
