"""Every stage of the corpus pipeline on odd rows, and the whole run."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline as pipeline

TEXT = "the quick brown fox and the lazy dog went over the hill for the morning and came back "


@pytest.fixture(scope="module")
def odd(spark):
    """Rows made up for the test, with a column named like one of the operators'."""
    rows = [(1, TEXT + "4539578763621486", "en", "a", 1, "x"), (2, TEXT + "4539578763621486", "en", "b", 1, "x"),
            (3, None, None, None, None, None), (4, "", "en", "a", 0, "x"), (5, "12 34", "en", "a", 5, "x"),
            (None, "and the man with the dog", None, None, 1, "y"), (6, "word " * 40_000, "en", "a", 1, "z"),
            (7, "der Mann und die Frau mit dem Hund", "de", "c", 1, "z"),
            (7, "der Mann und die Frau mit dem Hund", "de", "c", 1, "z")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, hash string")


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stage_keeps_columns_and_takes_odd_rows(spark, odd, name, stage):
    got = stage(spark, odd, "")
    got.write.format("noop").mode("overwrite").save()
    if stage is not pipeline.encode_texts:
        assert got.columns == odd.columns
    assert stage(spark, odd.limit(0), "").count() == 0


def test_one_document_of_each_group_stays(spark, odd):
    ids = [r.doc_id for r in pipeline.drop_near_duplicates(spark, odd, "").collect()]
    assert sorted(i or 0 for i in ids) == [0, 1, 3, 5, 6, 7]


def test_language_stage_drops_texts_without_letters(spark, odd):
    ids = {r.doc_id for r in pipeline.keep_known_languages(spark, odd, "").collect()}
    assert not ids & {3, 4, 5} and {1, 2, 7, None} <= ids


def test_whole_run(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = pipeline.run(spark, tables).collect()
    assert rows and all(r.n_tokens == len(r.ids) > 0 for r in rows)
