"""Find secrets: by format, and by how random a string looks.

Known formats give the base spans. Any other long token is put to three tests
of randomness for the encoding it seems to have: uniform use of the alphabet,
runs of its lower and upper half, and correlation of neighbours. Tokens that
recur across documents show how often ordinary text passes by chance at a
length, and the threshold of each length keeps the share of false discoveries
low. All other tokens are tested, whatever letters they are made of.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.spans import digest, exploded, joined, kinds, spans
from tidewater.llm.tables import saved, texts_of
from tidewater.sources.tables import Tables

# Group 1 is the secret itself. Inline (?i:) folds the case of ASCII letters only.
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_KEY = r"[0-9a-f]{32,}"
MIN_SECRET_CHARS = 8

TOKEN = r"[A-Za-z0-9+/_-]{16,}"
FALSE_DISCOVERIES = 0.05
LENGTHS = (16, 20, 24, 32, 48)
BINS = 50

# Alphabets in the order of their digits; a token has the first one that holds it.
ENCODINGS = {
    r"^[0-9]+$": string.digits,
    r"^[0-9a-f]+$": string.digits + "abcdef",
    r"^[0-9A-F]+$": string.digits + "ABCDEF",
    r"^[A-Z2-7]+$": string.ascii_uppercase + "234567",
    r"^[a-z]+$": string.ascii_lowercase,
    r"^[0-9a-z]+$": string.digits + string.ascii_lowercase,
    r"^[0-9A-Za-z]+$": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    r"": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/-_",
}


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of the known formats by kind."""
    assigned = F.filter(spans(text, ASSIGNMENT), lambda s: F.char_length(
        F.regexp_extract(s["found"], ASSIGNMENT, 1)) >= MIN_SECRET_CHARS)
    return {"assign": assigned, "access": spans(text, ACCESS_KEY), "hex": spans(text, HEX_KEY)}


def _tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z``, never quite 0."""
    return F.greatest(1 / (1 + F.exp(1.5976 * z + 0.07056 * F.pow(z, 3))), F.lit(1e-12))


def _both_tails(z: Column) -> Column:
    return F.least(2 * _tail(F.abs(z)), F.lit(1.0))


def randomness(tokens: DataFrame) -> DataFrame:
    """Adds ``p``: how likely a random string of the token's encoding looks no more random.

    ``tokens`` has a string ``found``. The three tests are combined by Fisher's method.
    """
    alphabet = F.coalesce(*(F.when(F.rlike("found", F.lit(pattern)), F.lit(letters))
                            for pattern, letters in ENCODINGS.items()))
    n, size = F.char_length("found"), F.char_length("alphabet")
    symbols = tokens.withColumn("alphabet", alphabet).withColumn("symbols", F.transform(
        F.regexp_extract_all("found", F.lit("."), F.lit(0)), lambda c: F.instr(F.col("alphabet"), c)))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
    moments = symbols.withColumn("mean", total("symbols") / n).withColumn("squares", total(F.transform(
        F.array_distinct("symbols"), lambda v: F.pow(F.size(F.filter("symbols", lambda w: w == v)), 2))))

    # Chi-squared by the cube root of Wilson and Hilferty.
    freedom = size - 1
    chi = F.greatest(F.col("squares") * size / n - n, F.lit(0.0))
    spread = 2 / (9 * freedom)
    uniform = _tail((F.pow(chi / freedom, F.lit(1 / 3)) - 1 + spread) / F.sqrt(spread))

    halves = F.transform("symbols", lambda v: (v * 2 > size).cast("int"))
    high = total(halves)
    changes = total(F.zip_with(F.slice(halves, 1, n - 1), F.slice(halves, 2, n - 1), lambda a, b: F.abs(a - b)))
    expected = 2 * high * (n - high) / n
    deviation = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.05)))
    runs = _both_tails((changes - expected) / deviation)

    centred = F.transform("symbols", lambda v: v - F.col("mean"))
    products = total(F.zip_with(F.slice(centred, 1, n - 1), F.slice(centred, 2, n - 1), lambda a, b: a * b))
    power = F.greatest(total(F.transform(centred, lambda v: v * v)), F.lit(1e-9))
    serial = _both_tails((products / power + 1 / n) * F.sqrt(n))

    log = -(F.log(uniform) + F.log(runs) + F.log(serial))
    return moments.withColumn("log", log).withColumn(
        "p", F.exp(-F.col("log")) * (1 + F.col("log") + F.pow("log", F.lit(2)) / 2)).select(*tokens.columns, "p")


def thresholds(counts: list[tuple[int, bool, int, int]], false_discoveries: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """Per length class the lowest bin of ``p`` that keeps false discoveries rare.

    ``counts`` has (length class, is ordinary, bin, tokens). The ordinary tokens
    of a class and of shorter ones, which are no easier to tell from random
    strings, give the share of text that passes. A class without such a bin is
    left out.
    """
    found = {}
    for size in {c[0] for c in counts}:
        words = [(b, n) for s, ordinary, b, n in counts if ordinary and s <= size]
        others = [(b, n) for s, ordinary, b, n in counts if not ordinary and s == size]
        for least in range(BINS + 1):
            by_chance = (1 + sum(n for b, n in words if b >= least)) / (1 + sum(n for _, n in words))
            passing = sum(n for b, n in others if b >= least)
            if passing and by_chance * sum(n for _, n in others) / passing <= false_discoveries:
                found[size] = least
                break
    return found


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, its base spans ``base`` and all spans ``spans``.

    A span has ``start``, ``end`` (code points), ``kind`` and the kind's ``rank``:
    assign, access and hex by format, random by the tests. Random spans never
    overlap base ones. NULL and empty texts have no spans; repeated rows give
    their row again; an empty table gives an empty result.
    """
    texts = texts_of(docs)
    scanned = saved(texts.select("doc_id", kinds(base_spans(F.col("text"))).alias("base"),
                                 spans(F.col("text"), TOKEN).alias("tokens"))
                    .withColumn("row", F.monotonically_increasing_id()), "secret-spans")
    size = F.array_max(F.filter(F.array(*map(F.lit, LENGTHS)), lambda least: least <= F.char_length("found")))
    tokens = saved(exploded(scanned, "tokens").where("NOT overlaps").select("row", "start", "end", "found", "before"),
                   "secret-tokens")
    # Copies of a document repeat a token in one context, ordinary text in several.
    ordinary = (F.min("row") < F.max("row")) & (F.min("before") < F.max("before"))
    judged = saved(randomness(tokens.groupBy("found").agg(ordinary.alias("ordinary"))).select(
        "found", size.alias("size"), "ordinary", F.floor(F.col("p") * BINS).alias("bin")), "judged-tokens")
    counts = judged.groupBy("size", "ordinary", "bin").count().collect()
    least = thresholds([tuple(c) for c in counts])
    passing = F.coalesce(*(F.when(F.col("size") == s, F.col("bin") >= b) for s, b in least.items()), F.lit(False))
    random = tokens.join(judged.where(~F.col("ordinary") & passing).select("found"), "found").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("random"))
    none = F.array().cast("array<struct<start: int, end: int>>")
    added = F.transform(F.coalesce("random", none), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(3).alias("rank"), F.lit("random").alias("kind")))
    return scanned.join(random, "row", "left").select("doc_id", "base", F.concat("base", added).alias("spans"))


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the base spans, all spans."""
    found = find_secrets(Tables(spark, tables_dir).documents)
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        digest(joined(F.col("base"), "start", "rank")).alias("base_sha256"),
                        joined(F.col("spans"), "start", "rank").alias("spans"))
