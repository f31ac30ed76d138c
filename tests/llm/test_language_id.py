"""The random field: exact messages, accuracy on held-out texts, odd rows."""

from __future__ import annotations

import os
from itertools import product

import numpy as np

from aerotrace.llm import language_id as lid


def test_blocks_equal_a_sum_over_all_label_sequences():
    rng = np.random.default_rng(3)
    moves = np.log(rng.random((3, 3)) + 0.05)
    votes = np.log(rng.random((7, 3)) + 0.01)
    chance = np.zeros((7, 3))
    for path in product(range(3), repeat=7):
        start = np.exp(moves[:, path[0]]).sum()
        weight = start * np.exp(sum(votes[t, k] for t, k in enumerate(path))
                                + sum(moves[a, b] for a, b in zip(path, path[1:])))
        chance[np.arange(7), path] += weight
    want = (chance / chance.sum(axis=1, keepdims=True)).mean(axis=0)
    assert np.allclose(lid._language_shares(votes, np.array([0, 7, 0]), moves), [[0] * 3, want, [0] * 3])


def test_blocks_equal_one_long_sequence():
    rng = np.random.default_rng(4)
    moves, counts = np.log(rng.random((4, 4)) + 0.05), np.array([1, 32, 0, 33, 500, 64, 95])
    votes = -5 * rng.random((counts.sum(), 4))
    got = lid._language_shares(votes, counts, moves)
    ends = np.cumsum(counts)
    for row, (a, b) in zip(got, zip(ends - counts, ends)):
        if b > a:
            assert np.allclose(row, lid._marginals(votes[a:b, None], moves)[0].mean(axis=(0, 1)))


def test_held_out_documents_and_code_switching(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = lid.fit_model(lid.sample_for_fit(docs))
    truth = {r.doc_id: r.lang for r in docs.where(lid.held_out()).where("lang is not null").collect()}
    got = {r.doc_id: r for r in lid.identify(docs, model).collect()}
    right = [got[i].lang_pred == lang for i, lang in truth.items()]
    assert len(got) == docs.count() and np.mean(right) > 0.95
    one, two = (next(r.text for r in docs.where(f"lang = '{lang}' and length(text) > 1500")
                     .orderBy("doc_id").collect() if got[r.doc_id].score > 0.98) for lang in ("de", "en"))
    mixed = spark.createDataFrame([(1, one[:1200] + " " + two[:400])], "doc_id long, text string")
    row = lid.identify(mixed, model).first()
    assert row.lang_pred == "de" and 0.6 < row.score < 0.9


def test_copies_count_once_in_the_sample(spark):
    copies = spark.range(6000).selectExpr("id doc_id", "concat('ein Satz ', id % 6) text", "'de' lang")
    others = spark.range(6000, 9000).selectExpr("id doc_id", "concat('a line ', id) text", "'en' lang")
    rows = lid.sample_for_fit(copies.union(others), lid.Fit(docs_per_language=100))
    german = [text for text, lang in rows if lang == "de"]
    assert sorted(german) == [f"ein Satz {i}" for i in range(6)]
    assert 60 < len(rows) - len(german) < 140


def test_languages_with_only_long_texts_are_learned(spark):
    docs = spark.range(40).selectExpr("id doc_id", "concat(id, repeat(' der Mann und die Frau', 1500)) text", "'de' lang")
    rows = lid.sample_for_fit(docs)
    assert rows and {(len(text), lang) for text, lang in rows} == {(lid.Fit().most_chars, "de")}


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "en"), (2, "", "en"), (3, "12 “!” —", "en"), (None, "the and of", None), (5, "x " * 90_000, "en")],
        "doc_id long, text string, lang_pred string")
    model = lid.fit_model([("the and of that", "en"), ("der und die das", "de")] * 3, lid.Fit(steps=20))
    rows = {r.doc_id: (r.lang_pred, r.score) for r in lid.identify(docs, model).collect()}
    assert rows[1] == rows[2] == rows[3] == ("und", 0.0) and rows[None][0] == "en" and len(rows) == 5
    assert {r.lang_pred for r in lid.identify(docs, lid.fit_model([])).collect()} == {"und"}
    assert lid.identify(docs.limit(0), model).count() == 0
