"""The cleaning pipeline on NULL, empty and repeated texts, further columns, and no rows.

All texts are made up for the tests.
"""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep string, rest string"


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijkl", k=rng.randint(2, 8))) for _ in range(n))
    passage = prose(40)
    texts = {i: prose(60) for i in range(60)}
    texts |= {100 + i: prose(20) + " vile rotten scum " * 8 + prose(20) for i in range(60)}
    texts |= {200: texts[0], 201: None, 202: "", 203: f"{prose(30)} {passage} {prose(30)}", 204: f"{texts[1]}\nshared last line",
              205: f"{prose(50)}\nShared last line "}
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, None, "s", None, "k", "r") for i, t in texts.items()]
    spark.createDataFrame(rows + [rows[5]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i >= 100)) for i in [*range(0, 50), *range(100, 150)]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_out_its_own(spark, tables_dir):
    docs, left = spark.read.parquet(f"{tables_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, tables_dir)
        left[name] = {r.doc_id for r in docs.collect()}
        assert name == "packing" or docs.columns == columns
    assert set(range(60)) <= left["toxicity"] and not left["toxicity"] & set(range(100, 160))
    assert left["line_dedup"] == left["toxicity"]
    # The copy has lost its only line, so it is one of three empty texts.
    assert left["simhash_near_dedup"] == left["line_dedup"] - {201, 202}
    assert left["benchmark_decontamination"] == left["simhash_near_dedup"] - {203}
    assert left["packing"] == left["benchmark_decontamination"]


def test_no_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables_dir).count() == 0


def test_passage_between_repeats_of_its_parts_is_found(spark, tmp_path):
    passage, other = [f"w{i}" for i in range(13)], iter(range(1000))
    parts = [w for k in range(5) for w in passage[k:k + 9] + [f"x{next(other)}" for _ in range(6)]]
    spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, " ".join(parts + passage + parts)), (2, " ".join(parts * 2))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()] == [2]


@pytest.mark.parametrize("changed", [{0, 1}, {5, 9}, {11, 12}])
def test_passage_is_found_wherever_its_words_are_changed(spark, tmp_path, changed):
    passage = [f"w{i}" for i in range(13)]
    text = " ".join("other" if i in changed else w for i, w in enumerate(passage))
    spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"before {text} after"), (2, " ".join(passage[:10]))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()] == [2]
