"""Mixing sources against a plain version that knows all documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from aerotrace.llm import source_mix

SCHEMA = "doc_id long, text string, source string, size string, hash string"


def targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, free, rest = {}, set(names), float(sum(sizes.values()))
    while free:
        whole = sum(weight[s] for s in free)
        over = {s for s in free if rest * weight[s] / whole > most * sizes[s]}
        if not over:
            return out | {s: rest * weight[s] / whole for s in free}
        out |= {s: float(most * sizes[s]) for s in over}
        rest -= sum(out[s] for s in over)
        free -= over
    return out


def made_up_docs() -> list[tuple]:
    rng = random.Random(8)
    rows = [("word " * rng.choice([1, 3, 40, 200]), rng.choice(["a", "b", "b", "b", "é", None])) for _ in range(400)]
    rows += [("word " * 9000, "whale"), *[("w\t" * rng.randrange(1, 60), "whale") for _ in range(300)]]
    rows += [(None, "a"), ("", "b"), (" \n", None), (None, "void"), ("one", "tiny")]
    return [(i, t, s, "x", None) for i, (t, s) in enumerate(rows)] + [(0, *rows[0], "x", None)] * 3


@pytest.fixture(scope="module")
def mixed(spark):
    docs = spark.createDataFrame(made_up_docs(), SCHEMA).repartition(3)
    return docs, source_mix.mix_sources(docs).collect()


def test_sizes_and_targets(mixed):
    rows = made_up_docs()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    by_source = Counter()
    for i, _, s, *_ in rows:
        by_source[s] += size[i]
    wanted = targets(dict(by_source))
    assert len(mixed[1]) == len(rows)
    for r in mixed[1]:
        assert (r.size, r.source_size) == (size[r.doc_id], by_source[r.source])
        assert r.target == pytest.approx(wanted[r.source])
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 3


def test_no_other_document_would_bring_a_source_nearer(mixed):
    taken, left, target = Counter(), defaultdict(list), {}
    for r in mixed[1]:
        taken[r.source] += r.taken
        target[r.source] = r.target
        if r.doc_id and r.copies == int(r.target // max(1, r.source_size)) and r.size:
            left[r.source].append(r.size)
    for source, goal in target.items():
        gap = goal - taken[source]
        assert abs(gap) <= goal / source_mix.NEAR or all(abs(gap - n) >= abs(gap) for n in left[source]), source


def test_rows_of_the_mix_and_reruns(spark, mixed):
    docs, planned = mixed
    got = source_mix.mixed_documents(docs)
    assert got.columns == docs.columns
    counts = Counter(r.doc_id for r in got.collect())
    expected = Counter()
    for r in planned:
        expected[r.doc_id] += r.copies
    assert counts == +expected
    assert sorted(map(str, source_mix.mix_sources(docs.repartition(7)).collect())) == sorted(map(str, planned))


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert source_mix.mix_sources(docs).count() == 0 and source_mix.mixed_documents(docs).count() == 0
