"""Every text operator on NULLs, empty and very long texts, repeats, clashing columns, and no rows.

All texts here, credentials and addresses among them, are made up for the tests.
"""

import pytest

from tidewater.llm import (decontamination, exact_topk, line_dedup, packing, personal_data, quality, secret_scan,
                           simhash, token_counts, toxicity)
from tidewater.llm.encoding import tokenizer_text

LONG = "word " * 60_000 + "x" * 50_000
ROWS = [(1, "A plain first line of text.\nshort"), (2, None), (3, ""), (4, "A plain first line of text.\nshort"),
        (4, "A plain first line of text.\nshort"), (5, LONG), (6, " \t\n "), (None, "A line without an id, long enough")]
SCHEMA = "doc_id long, text string, keep string, n_lines string, score string, label int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "k", "n", "s", 7) for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, None, None), (3, 0, 1), (4, 1, 0), (4, 1, 0), (99, 1, 1)],
                                 "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def operators(spark, labels):
    bench = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 20)], "item_id long, text string")
    words = tokenizer_text(packing.TOKENIZER)
    return {
        "secrets": secret_scan.find_secrets,
        "personal data": personal_data.find_personal_data,
        "lines": lambda d: line_dedup.apply_bitmaps(d, line_dedup.keep_bitmaps(d)),
        "near duplicates": simhash.near_duplicates,
        "packing": lambda d: packing.packed_pieces(d, words),
        "toxicity": lambda d: toxicity.toxicity_scores(d, toxicity.fit_toxicity(d, labels)),
        "quality": lambda d: quality.quality_scores(d, quality.fit_quality(d, labels)),
        "token counts": lambda d: token_counts.token_counts(d, {"▁": -1.0, "word": -2.0}),
        "benchmark": lambda d: decontamination.benchmark_overlaps(d, bench),
    }


def test_one_result_per_row(operators, docs):
    for name, operator in operators.items():
        got = sorted((r.doc_id or 0 for r in operator(docs).select("doc_id").collect()))
        if name == "benchmark":
            assert set(got) == {5}, name
        elif name == "packing":
            assert set(got) == {0, 1, 2, 3, 4, 5, 6}, name
        else:
            assert got == [0, 1, 2, 3, 4, 4, 5, 6], name


def test_empty_tables_give_empty_results(operators, docs):
    for name, operator in operators.items():
        assert operator(docs.where("doc_id > 1000")).count() == 0, name


def test_documents_without_further_columns(docs):
    narrow = docs.select("doc_id", "text")
    assert line_dedup.apply_bitmaps(narrow, line_dedup.keep_bitmaps(narrow)).count() == len(ROWS)


def test_vectors_with_missing_parts_take_no_part(spark):
    rows = [(0, [1.0, 0.5]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]),
            (5, [-0.5, 0.25]), (6, [1.0]), (7, []), (None, [1.0, 1.0])]
    vectors = exact_topk.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = exact_topk.top_k(vectors.where("vec_id = 0"), vectors).collect()
    assert [tuple(r) for r in got] == [(0, 1, 5, -256 * 128 // 1 + 128 * 64)]
    assert exact_topk.top_k(vectors.where("vec_id > 9"), vectors.where("vec_id > 9")).count() == 0
