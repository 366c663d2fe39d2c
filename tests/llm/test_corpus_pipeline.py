"""The stored stages from raw documents to packed sequences, on a few made-up texts."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed, n):
    words = random.Random(seed)
    return " ".join("".join(words.choice("abcdeghilmnorstu") for _ in range(words.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    clean = {i: sentence(i, 90) for i in range(20)}
    passage = "\n".join(sentence(300 + i, 12) for i in range(4))
    item = sentence(400, 40)
    texts = clean | {
        30: clean[3],                                                       # an exact copy
        31: clean[4].replace(clean[4].split()[40], "changed", 1),           # a near copy
        32: f"{sentence(32, 60)} {item} {sentence(33, 60)}",                # holds a benchmark item
        33: f"{sentence(34, 60)}\n{passage}", 34: f"{sentence(35, 60)}\n{passage}\n{sentence(36, 60)}",
        35: "too short", 36: "", 37: None, 38: "same words " * 60,
    }
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    rows += [rows[0], (39, sentence(39, 90), None, None, None)]             # a repeated row, and nulls beside a good text
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, DOCS).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_stages_keep_clean_documents_and_catch_the_rest(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n")).collect()
    assert {r["doc_id"] for r in pieces} == {*range(20), 33, 34, 39}
    # The repeated row is packed once for each time that it stands in the table.
    assert all(r["n"] % r["doc_tokens"] == 0 for r in pieces)


def test_every_stage_but_the_last_returns_the_columns_of_its_input(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).dtypes == docs.dtypes


def test_an_empty_table_passes_all_stages(spark, folder):
    docs = spark.createDataFrame([], DOCS)
    assert [stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * len(corpus_pipeline.STAGES)


def test_a_shared_passage_stays_in_its_first_document_only(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id in (33, 34)")
    texts = {r["doc_id"]: r["text"] for r in corpus_pipeline.remove_repeated_lines(spark, docs, folder).collect()}
    assert texts == {33: f"{sentence(34, 60)}\n" + "\n".join(sentence(300 + i, 12) for i in range(4)),
                     34: f"{sentence(35, 60)}\n{sentence(36, 60)}"}
