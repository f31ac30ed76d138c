"""SimHash fingerprints and their links against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from aerotrace.llm import fingerprints

SCHEMA = "doc_id long, text string, component_id string"


def plain_simhash(text: str | None, length: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + length]) for i in range(max(len(words) - length + 1, min(1, len(words))))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << j for j in range(64) if 2 * sum(h >> j & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict, max_bits: int) -> dict:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def made_up_texts() -> list[tuple[int, str | None]]:
    """Texts invented for the test: copies, edited copies and odd values."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "Ärger übers  Maß", "Two\twords", "a " * 5000]
    for _ in range(25):
        text = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(3, 400))]
        texts.append(" ".join(text))
        for _ in range(rng.randrange(5)):
            text[rng.randrange(len(text))] = "Edited"
            texts.append("\n".join(text))
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("max_bits", [0, 2])
def test_components_equal_comparison_of_all_pairs(spark, max_bits):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], SCHEMA)
    got = {r.doc_id: r for r in fingerprints.near_duplicates(docs, max_bits=max_bits).collect()}
    prints = {i: plain_simhash(t) for i, t in rows}
    assert {i: r.simhash % (1 << 64) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints, max_bits)


def test_links_in_a_large_group_of_close_fingerprints(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(12) << rng.choice([0, 1, 30]) for _ in range(1500)}
    frame = spark.createDataFrame([(p,) for p in prints], "simhash long")
    linked = fingerprints.components(fingerprints.link_fingerprints(frame)).collect()
    got = {p: p for p in prints} | {r.node: r.component for r in linked}
    assert got == plain_components({p: p for p in prints}, 2)


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c", ""), (1, "a b c", ""), (None, "a b c", ""),
                                  (None, "quite another text", "")], SCHEMA)
    rows = fingerprints.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert fingerprints.near_duplicates(docs.limit(0)).count() == 0


def test_unrelated_texts_with_one_id_all_stay(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (1, "a b c", "x"), (1, "A  b c", "x"), (2, "a b c", "x"),
                                  (1, "quite another text", "y"), (None, "a b c", "z")], SCHEMA)
    got = fingerprints.without_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, "z"), (1, "x"), (1, "y")]
