"""The corpus pipeline on invented documents: what goes, and that all else stays."""

import random

import pytest

import corpus_pipeline
from tests.llm.invented import insulting, prose

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(3)
    docs = {i: prose(draw, ("aa", "bb")[i % 2]) for i in range(300)}
    docs |= {i: insulting(draw, "aa") for i in range(300, 400)}
    question = prose(draw, "bb", 30)
    docs |= {500: None, 501: "", 502: "1 2 3", 503: docs[7], 504: prose(draw, "aa") + " " + question + " " + prose(draw, "bb"),
             505: prose(draw, "aa", 30_000)}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, ("aa", "bb")[i % 2] if i < 300 else None, "made up", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame([*rows, rows[5]], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i >= 300)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder


def test_only_faulty_documents_go(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == [*range(300), 505]
    assert all(r.round_trip and r.n_tokens * 4 == len(r.ids) for r in rows)


def test_documents_in_several_known_languages_stay(spark, tmp_path):
    draw = random.Random(4)
    names = ("aa", "bb", "cc")
    rows = [(i, prose(draw, names[i % 3]), names[i % 3], "made up", 0) for i in range(300)]
    rows += [(i, " ".join(prose(draw, name, 300) for name in names), None, "made up", 0) for i in range(300, 320)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).count() == len(rows)


@pytest.mark.parametrize("toxic", [[], [None] * 400, [1] * 400])
def test_filters_that_learnt_nothing_keep_their_documents(spark, tmp_path, toxic):
    draw = random.Random(5)
    docs = spark.createDataFrame([(i, prose(draw, "aa"), None, "made up", 0) for i in range(100)]
                                 + [(500, "1 2 3", None, "made up", 0)], DOCUMENTS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, t) for i, t in enumerate(toxic)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 101
    # A text without a letter needs no network.
    assert corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).count() == 100


def test_all_but_the_last_stage_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


def test_an_empty_table_passes_through(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
