"""Best inner products against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from aerotrace.llm import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain(rows: list, k: int) -> list[tuple]:
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v, _ in rows
             if i is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("width", [1, 7, 64])
def test_equals_all_pairs(spark, width, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "STRIPE", 200)
    monkeypatch.setattr(nearest_vectors, "QUERY_GROUP", 50)
    rng = np.random.default_rng(width)
    vectors = np.round(rng.normal(size=(700, width)), 1)
    vectors[100:200] = vectors[0]  # ties
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, ""), (1005, [], ""), (1010, [None] * width, ""), (1015, [float("nan")] * width, ""),
             (1020, [float("inf")] * width, ""), (None, [1.0] * width, ""), (1025, [0.5] * (width + 1), "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = nearest_vectors.top_scores(table, table.where("vec_id % 5 = 0"), k=5)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5)


def test_few_rows_and_empty_table(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], ""), (0, [1.0, 0.0], ""), (1, [0.5, 0.5], "")], SCHEMA)
    got = nearest_vectors.top_scores(table, table.where("vec_id = 0"))
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 128 * 256)]
    assert nearest_vectors.top_scores(table.limit(0), table).count() == 0


def test_ties_below_zero_go_to_the_smallest_ids(spark):
    rows = [(0, [100.0] * 4, "")] + [(i, [-100.0] * 4, "") for i in range(6000, 0, -1)]
    table = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    got = nearest_vectors.top_scores(table, table.where("vec_id = 0"))
    assert [r.vec_id for r in got.orderBy("rank").collect()] == [1, 2, 3, 4, 5]
