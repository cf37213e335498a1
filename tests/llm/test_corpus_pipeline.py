"""The stages of the corpus pipeline on small tables with odd ids and labels."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_unlabelled_corpus_keeps_its_texts(spark):
    rows = [(1, "plain words", None), (2, "12 - 34", None), (3, None, None), (4, "été", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {row.doc_id for row in kept.collect()} == {1, 4}


def test_repeated_ids_lose_copies_only(spark):
    near = " ".join(f"word{n}" for n in range(100))
    rows = [(1, "one text"), (1, "one text"), (2, "shared text"), (3, "shared text"), (2, "a clean text"),
            (None, "no id"), (None, "no id"), (None, "one text"),
            (7, near), (8, near + " end"), (8, "another clean text"), (None, near + " stop")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    left = sorted(((row.doc_id, row.text) for row in exact.collect()), key=str)
    assert left == sorted([(1, "one text"), (3, "shared text"), (2, "a clean text"), (None, "no id"), *rows[8:]], key=str)
    left = [(row.doc_id, row.text) for row in corpus_pipeline.drop_near_copies(spark, exact, "").collect()]
    assert sorted(left, key=str) == sorted(
        [(1, "one text"), (3, "shared text"), (2, "a clean text"), (None, "no id"), rows[8], rows[10]], key=str)


FILTERS = [stage for _, stage in corpus_pipeline.STAGES[:-1]]
CLASHING = ("doc_id long, text string, lang string, has_letter string, language string, languages string, "
            "language_share string, document_row long, head string, kept string")


@pytest.fixture
def benchmark(spark, tmp_path):
    # Made-up benchmark items: a long one, and a short one that is also a common phrase.
    items = [(1, " ".join(f"item{n}" for n in range(20))), (2, "as we know")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_leaks_go_and_phrases_stay(spark, benchmark):
    item = " ".join(f"item{n}" for n in range(20))
    rows = [(1, f"before {item} after"), (2, "this is, as we know well, fine"), (3, "Right. As we know. Yes"),
            (4, f"x {item.replace('item7 ', '')} y"), (5, None)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {row.doc_id for row in kept.collect()} == {2, 5}


@pytest.mark.parametrize("stage", FILTERS, ids=lambda stage: stage.__name__)
def test_filters_keep_the_callers_columns(spark, benchmark, stage):
    rows = [(n, f"a text of its own {n} with letters {n * 7}", "en", "h", "l", "ls", "s", 5, "hd", "k") for n in range(6)]
    docs = spark.createDataFrame(rows, CLASHING)
    kept = stage(spark, docs, benchmark)
    assert sorted(tuple(row) for row in kept.select(docs.columns).collect()) == rows
    # What a stage wrote is read again by the next one, with its own row numbers.
    path = f"{benchmark}/{stage.__name__}"
    kept.write.parquet(path)
    again = corpus_pipeline.drop_exact_copies(spark, spark.read.parquet(path), benchmark)
    assert again.columns == kept.columns and again.count() == 6
    assert stage(spark, docs.limit(0), benchmark).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
@pytest.mark.parametrize("size", [0, 30])
def test_whole_pipeline(spark, benchmark, size):
    rows = [(n, f"text {n // 2} " * (n + 1), "en", "h", "l", "ls", "s", 5, "hd", "k") for n in range(size)]
    spark.createDataFrame(rows, CLASHING).write.parquet(f"{benchmark}/documents.parquet")
    pieces = corpus_pipeline.run(spark, benchmark)
    assert (pieces.count() > 0) == (size > 0)
    assert pieces.where("offset + length > 2048").count() == 0
