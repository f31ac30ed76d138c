"""Linked vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from aerotrace.llm import vector_links

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def plain(rows: list, least: float) -> dict:
    ids = [r[0] for r in rows]
    usable = [i for i, (_, v, label, _) in enumerate(rows) if v and label is not None and any(v)
              and all(x is not None and np.isfinite(x) for x in v)]
    unit = {i: np.array(rows[i][1], np.float32).astype(float) for i in usable}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    links = {i: [j for j in usable if j != i and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j])
                 and unit[i] @ unit[j] >= least] if i in unit else [] for i in range(len(rows))}
    low = dict(enumerate(ids))
    changed = True
    while changed:
        changed = False
        for i, near in links.items():
            best = min([low[i], *(low[j] for j in near)])
            if best < low[i]:
                low[i], changed = best, True
    return {ids[i]: (len(links[i]), low[i], low[i] == ids[i]) for i in links}


@pytest.mark.parametrize("least", [0.93, 0.5])
def test_equals_all_pairs(spark, least, monkeypatch):
    monkeypatch.setattr(vector_links, "INTERVAL", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 8))
    vectors = centres[rng.integers(0, 60, 900)] * rng.choice([1, 3], (900, 1)) + rng.normal(size=(900, 8)) * 0.25
    vectors[300:400] = vectors[300]
    rows = [(i * 7 % 1009, [float(x) for x in v], int(rng.integers(0, 3)), "x") for i, v in enumerate(vectors)]
    rows += [(2000, None, 1, ""), (2001, [], 1, ""), (2002, [0.0] * 8, 1, ""), (2003, [float("nan")] * 8, 1, ""),
             (2004, [None] * 8, 1, ""), (2005, rows[0][1], None, ""), (2006, [1.0] * 5, 1, ""), (2007, [1.0] * 5, 1, "")]
    got = vector_links.link_vectors(spark.createDataFrame(rows, SCHEMA), least).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == plain(rows, least)


def test_null_and_repeated_ids_and_empty_table(spark):
    table = spark.createDataFrame([(None, [1.0, 0.0], 1, ""), (3, [1.0, 0.0], 1, ""), (3, [0.0, 1.0], 1, ""),
                                   (2, [0.0, 1.0], 1, "")], SCHEMA)
    got = sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in vector_links.link_vectors(table).collect())
    assert got == [(0, 0, 0), (2, 1, 2), (3, 0, 2), (3, 1, 2)]
    assert vector_links.link_vectors(table.limit(0)).count() == 0
