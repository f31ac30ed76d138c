"""Removed byte strings against a plain search for every string."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from aerotrace.llm import repeated_bytes
from aerotrace.llm.repeated_bytes import common_prefixes, remove_repeated_bytes, suffix_array

SCHEMA = "doc_id long, text string, kept string"


def plain(rows: list, length: int) -> dict:
    raw = {i: (t or "").encode() for i, t, _ in rows}
    seen = Counter(b[at:at + length] for b in raw.values() for at in range(len(b) - length + 1))
    out = {}
    for i, b in raw.items():
        gone = np.zeros(len(b) + 1, int)
        for at in range(len(b) - length + 1):
            if seen[b[at:at + length]] > 1:
                gone[at:at + length] = 1
        out[i] = (len(b), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()),
                  bytes(x for x, g in zip(b, gone) if not g))
    return out


@pytest.mark.parametrize("signs", [b"ab", b"abcdefgh \xc3"])
def test_suffix_array_and_common_prefixes(signs):
    rng = random.Random(len(signs))
    raw = bytes(rng.choices(signs, k=3000)) + b"a" * 300 + bytes(rng.choices(signs, k=100)) * 4
    text = np.frombuffer(raw + b"\xff", np.uint8)
    order, rank = suffix_array(text, 64)
    prefixes = [bytes(text[i:i + 64]) for i in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)
    before, shared = common_prefixes(text, order, rank, 50)
    for i, (j, n) in enumerate(zip(before.tolist(), shared.tolist())):
        if j < 0:
            assert n == 0
            continue
        a, b = bytes(text[i:i + 50]), bytes(text[j:j + 50])
        assert a[:n] == b[:n] and (n >= min(len(a), len(b)) or a[n] != b[n])


@pytest.fixture(scope="module")
def made_up_rows():
    """Texts invented for the test that share passages of all lengths."""
    rng = random.Random(4)
    passages = ["".join(rng.choices("abcdefg é漢", k=rng.randrange(150, 600))) for _ in range(10)]
    line = "".join(rng.choices("klmnop ", k=230))
    texts = [None, "", "short", "x" * 3000, "ab" * 700, passages[0]]
    for _ in range(150):
        parts = ["".join(rng.choices("qrstuvw ", k=rng.randrange(300))) for _ in range(3)]
        parts += [rng.choice(passages)[rng.randrange(100):], line]
        rng.shuffle(parts)
        texts.append("".join(parts))
    texts += texts[8:30]
    return [(i, t, "other") for i, t in enumerate(texts)]


@pytest.mark.parametrize("crowded", [repeated_bytes.CROWDED, 4])
def test_equals_plain_search(spark, made_up_rows, monkeypatch, crowded):
    monkeypatch.setattr(repeated_bytes, "CROWDED", crowded)
    docs = spark.createDataFrame(made_up_rows, SCHEMA).repartition(5)
    got = remove_repeated_bytes(docs).collect()
    assert len(got) == len(made_up_rows)
    want = plain(made_up_rows, 200)
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id], r.doc_id


def test_passages_that_repeat_only_within_themselves(spark):
    rng = random.Random(6)
    texts = ["a" * 300, "b" * 201, "c" * 200]
    for period in (2, 7, 48, 90, 150, 199):
        unit = "".join(rng.choices("defghijk é", k=period))
        texts += ["".join(rng.choices("lmnop", k=60)) + (unit * 300)[rng.randrange(period):][:size]
                  + "".join(rng.choices("qrstu", k=60)) for size in (period + 199, period + 201, 450)]
        rng.shuffle(texts)
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    want = plain(rows, 200)
    assert sum(n > 0 for _, n, _, _ in want.values()) > 12
    for r in remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect():
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id], r.doc_id


def test_null_and_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c " * 50, ""), (1, "a b c " * 50, ""), (1, "q", ""), (1, "q", "")], SCHEMA)
    got = sorted((r.doc_id or 0, r.n_removed, r.n_spans) for r in remove_repeated_bytes(docs).collect())
    assert got == [(0, 300, 1), (1, 0, 0), (1, 0, 0), (1, 300, 1)]
    assert remove_repeated_bytes(docs.limit(0)).count() == 0
