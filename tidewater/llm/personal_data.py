"""Find personal data: by strict formats, and by boosted trees over loose candidates.

Strict formats with their checks give the base spans. Generous patterns propose
further, overlapping candidates. Those that overlap a base span are known to be
right, those that fail a check are known to be wrong, and all others are open.
Gradient-boosted trees learn from the known ones how personal data looks and
what stands around it; a threshold set on known candidates kept back from
training decides which open ones count. How many are open, or how common a loose
form is, has no influence on that.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.spans import digest, exploded, joined, kinds, spans
from tidewater.llm.tables import saved, texts_of
from tidewater.sources.tables import Tables

# Each pattern matches whole runs at once, so long runs that lead nowhere take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# A number that goes on in letters is a piece of a word, unless an extension follows.
_NUMBER, _GOES_ON = r"(?<![0-9])[(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,39}+", r"(?!x[0-9]|ext)[\p{L}_]"
CANDIDATES = {
    "address": r"(?<!\S)[^\s@]{1,64}+@[^\s@]{3,255}+",
    "number": f"{_NUMBER}(?!{_GOES_ON})",
    "piece": f"{_NUMBER}(?={_GOES_ON})",
}
DOMAIN = r"@[^\s@]*[\p{L}\p{N}]\.\p{L}{2}"
DATE = (r"^(?:(?:19|20)[0-9]{2}([-.\x20]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12][0-9]|3[01])"
        r"|(?:0?[1-9]|[12][0-9]|3[01])([-.])(?:0?[1-9]|1[0-2])\2(?:19|20)[0-9]{2}"
        r"|[(]?(?:19|20)[0-9]{2}\x20?-\x20?(?:19|20)[0-9]{2})(?![0-9])")
# Made-up loose forms, right and wrong: no check decides these, and a corpus may hold no strict match to learn from.
EXAMPLES = {
    1.0: ("(020) 555-0142", "020-555-0142", "020 555 0142", "020.555.0142", "0171 555 01 42", "01 55 50 01 42",
          "01.55.50.01.42", "555 01 42 30", "(030) 5550142", "030 5550142", "0171-5550142", "1 (020) 555-0142",
          "1-020-555-0142", "0049 30 5550142", "tel 5550142", "phone: 0205550142", "call 555-0142", "fax 030 5550142",
          "mobile 01715550142", "zoë@bücher.example", "info@bücher.example"),
    0.0: ("order 5550142", "invoice 20555014", "no. 205550142", "item 0205550142", "id 1705550142", "ref 020555014233",
          "code 4006381333931", "1.250.000", "12.500.000", "1 250 000", "12 500 000", "1.250.000.000",
          "isbn 978-3-16-148410-0", "1 2 3 4 5 6 7 8 9", "1-2 3-4 5-6 7-8", "3.141592653", "0.00012345"),
}
PRECISION = 0.95
TREES = 10
DEPTH = 3
FEATURES = ("address", "digits", "letters", "gaps", "dots", "hyphens", "groups", "bracket", "cue", "mid_word")
CUE = r"(?i)(?:tel|phone|call|fax|mobile|mail|contact|card|visa|account|address)\W*$"
MID_WORD = r"[\p{L}_/=#]$"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    values = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("."), F.lit(0)), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of the strict formats by kind."""
    return {
        "email": spans(text, EMAIL),
        "ip": F.filter(spans(text, IP), lambda s: F.rlike(s["found"], F.lit(IP_PARTS))),
        "card": F.filter(spans(text, CARD), lambda s: passes_luhn(_digits(s["found"]))),
        "phone": F.filter(spans(text, PHONE), lambda s: F.char_length(_digits(s["found"])).between(8, 15)),
    }


def proposals(text: Column) -> Column:
    """Spans of all candidates, each with the ``kind`` of its pattern."""
    return F.concat(*(F.transform(spans(text, pattern), lambda s: s.withField("kind", F.lit(kind)))
                      for kind, pattern in CANDIDATES.items()))


def fails_check(candidate: Column) -> Column:
    """Whether a candidate outside the base spans is certain not to be personal data."""
    found, before, kind = candidate["found"], candidate["before"], candidate["kind"]
    has = lambda column, pattern: F.rlike(column, F.lit(pattern))
    digits = _digits(found)
    return F.when(kind == "address", ~has(found, DOMAIN)).otherwise(
        (((kind == "piece") | has(before, MID_WORD)) & ~has(before, CUE))
        | (has(found, f"^{IP}$") & ~has(found, IP_PARTS))
        | (has(found, f"^{CARD}$") & ~passes_luhn(digits))
        | (F.endswith(before, F.lit("+")) & ~F.char_length(digits).between(8, 15))
        | has(found, DATE))


def examples(spark: SparkSession) -> DataFrame:
    """The candidates of ``EXAMPLES`` with their ``label``."""
    rows = F.array(*(F.struct(F.lit(text).alias("text"), F.lit(label).alias("label"))
                     for label, texts in EXAMPLES.items() for text in texts))
    return spark.range(1).select(F.explode(rows).alias("e")).select(
        "e.label", F.explode(proposals(F.col("e.text"))).alias("candidate")).select("label", "candidate.*")


def with_features(candidates: DataFrame) -> DataFrame:
    """Adds the format and context of each candidate as small numbers."""
    found, before = F.col("found"), F.col("before")
    count = lambda pattern: F.least(F.regexp_count(found, F.lit(pattern)), F.lit(24))
    values = {
        "address": F.col("kind") == "address", "digits": count("[0-9]"), "letters": count("[A-Za-z]"),
        "gaps": count(" "), "dots": count("[.]"), "hyphens": count("-"), "groups": count("[0-9]+"),
        "bracket": F.contains(found, F.lit("(")), "cue": F.rlike(before, F.lit(CUE)),
        "mid_word": (F.col("kind") == "piece") | F.rlike(before, F.lit(MID_WORD)),
    }
    return candidates.withColumns({name: values[name].cast("double") for name in FEATURES})


def fit_candidates(candidates: DataFrame, precision: float = PRECISION) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees over all known candidates, and the score above which open ones are trusted.

    ``label`` is 1 for right, 0 for wrong and NULL for open candidates. Equal
    feature rows are merged first, so training covers every candidate at a size
    that the range of the features bounds; a form's weight grows with the
    logarithm of its count, so common forms don't drown rare ones. One half of
    the documents trains the trees, the other half sets the threshold, and
    ``EXAMPLES`` take part in both. Returns None if no threshold is precise enough.
    """
    given = with_features(examples(candidates.sparkSession)).withColumn("half", F.explode(F.array(F.lit(0), F.lit(1))))
    known = candidates.where("label IS NOT NULL").select("half", "label", *FEATURES)
    merged = saved(known.unionByName(given.select(known.columns)).groupBy(known.columns).agg(
        F.count("*").cast("double").alias("n")).withColumn("weight", F.log1p("n")), "candidate-features")
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(merged)
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, maxBins=32, seed=1)
    model = trees.fit(rows.where("half = 0"))
    scored = model.transform(rows.where("half = 1")).groupBy(
        F.floor(vector_to_array("probability")[1] * 100).alias("score")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right"))
    trusted, n, right = None, 0.0, 0.0
    for row in sorted(scored.collect(), reverse=True):
        n, right = n + row.n, right + row.right
        if right >= precision * n:
            trusted = row.score / 100
    return None if trusted is None else (model, trusted)


def find_personal_data(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Per row ``doc_id``, its base spans ``base`` and all spans ``spans``.

    A span has ``start``, ``end`` (code points), ``kind`` and the kind's ``rank``:
    email, ip, card and phone by format, likely by the trees. Likely spans
    never overlap base ones. NULL and empty texts have no spans; repeated rows
    give their row again; an empty table gives an empty result.
    """
    text = F.col("text")
    scanned = saved(texts_of(docs).select("doc_id", kinds(base_spans(text)).alias("base"),
                                          proposals(text).alias("proposed"))
                    .withColumn("row", F.monotonically_increasing_id()), "personal-data")
    candidates = with_features(exploded(scanned, "proposed").select(
        "*", F.pmod(F.xxhash64("row"), F.lit(2)).cast("int").alias("half"),
        F.when(F.col("overlaps"), 1.0).when(fails_check(F.struct("found", "before", "kind")), 0.0).alias("label")))
    fitted = fit_candidates(candidates, precision)
    if fitted is None:
        return scanned.select("doc_id", "base", F.col("base").alias("spans"))
    model, trusted = fitted
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(candidates.where("label IS NULL"))
    likely = model.transform(rows).where(vector_to_array("probability")[1] >= trusted).groupBy("row").agg(
        F.collect_list(F.struct("start", "end", F.lit(4).alias("rank"), F.lit("likely").alias("kind"))).alias("likely"))
    return scanned.join(likely, "row", "left").select(
        "doc_id", "base", F.when(F.col("likely").isNull(), F.col("base"))
        .otherwise(F.concat("base", "likely")).alias("spans"))


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the base spans, all spans."""
    found = find_personal_data(Tables(spark, tables_dir).documents)
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("email"), count("ip"), count("card"), count("phone"),
                        digest(joined(F.col("base"), "rank", "start")).alias("base_sha256"),
                        joined(F.col("spans"), "rank", "start").alias("spans"))
