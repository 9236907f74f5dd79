"""The corpus pipeline, stage by stage, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import jobs
from tests.compare import rows_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep string, score string, id long"
STAGES = dict(corpus_pipeline.STAGES)
WORDS = [f"word{i}" for i in range(60)]
LINE = "a line that several documents share"
TEXTS = [
    (1, " ".join(WORDS)), (2, " ".join(WORDS[:-1])), (3, f"{LINE}\nthird"), (4, f"{LINE}\nfourth"), (5, None), (6, ""),
    (None, "no id"), (None, None), (7, "repeated row"), (7, "repeated row"), (8, "long " * 50_000),
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, None, "ab"[k % 2], None, "x", "y", 0) for k, (i, t) in enumerate(TEXTS)], SCHEMA)


def texts_of(df):
    return rows_of(df.select("doc_id", "text"))


@pytest.mark.parametrize("name", list(STAGES))
def test_stages_take_empty_tables_and_keep_columns(spark, tables_dir, docs, name):
    for rows in (docs, docs.limit(0)):
        found = STAGES[name](spark, rows, tables_dir)
        assert found.count() <= 2 * len(TEXTS)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert found.columns == docs.columns


def test_shared_lines_stay_in_the_first_document(spark, tables_dir, docs):
    found = texts_of(STAGES["line dedup"](spark, docs, tables_dir))
    changed = {(4, "fourth"): 1, (5, ""): 1, (None, ""): 1}
    gone = {(4, f"{LINE}\nfourth"), (5, None), (None, None)}
    assert found == {**{row: n for row, n in texts_of(docs).items() if row not in gone}, **changed}


def test_only_near_duplicates_go(spark, tables_dir, docs):
    found = texts_of(STAGES["n-gram Jaccard join"](spark, docs, tables_dir))
    assert found == {row: n for row, n in texts_of(docs).items() if row[0] != 2}


def test_pipeline_encodes_what_the_stages_keep(spark, tables_dir):
    found = corpus_pipeline.run(spark, tables_dir).cache()
    docs = jobs.table(spark, tables_dir, "documents")
    assert 0 < found.select("doc_id").distinct().count() < docs.count()
    assert found.where(F.col("n_tokens") != F.size("ids")).count() == 0
    assert found.join(docs, "doc_id", "left_anti").count() == 0
