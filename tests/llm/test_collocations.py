"""Phrase mining against plain counting, and the trie on its own."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from aerotrace.llm import collocations, hat_trie

SCHEMA = "doc_id long, text string, lang string, n string, phrase string"


def plain(rows: list, least: int, first: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    totals: Counter = Counter()
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            found.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        best = []
        for phrase, a in often.items():
            if any(len(q) > len(phrase) and 100 * b >= 50 * a
                   and any(q[i:i + len(phrase)] == phrase for i in range(len(q))) for q, b in often.items()):
                continue
            score, _, left, right = min((10 ** 6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k,
                                         found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
            best.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -s)
                for rank, (s, a, p, left, right) in enumerate(sorted(best)[:first], 1)]
    return sorted(out)


def made_up_texts(count: int) -> list[tuple]:
    rng = random.Random(5)
    words = ["new", "New york", "city hall", "a", "b", "é", "É", "漢字", "the", "\t", "\x0b", "\xa0", "x.", "of,", "\n", "-"]
    return [(" ".join(rng.choices(words, k=rng.randrange(40))), rng.choice(["en", "en", "de", None, "und"]))
            for _ in range(count)]


def test_equals_plain_counting(spark):
    rows = [*made_up_texts(900), (None, "en"), ("", "fr"), (" ", None), ("go " * 30_000, "en")]
    docs = spark.createDataFrame([(i % 50, t, lang, "x", "y") for i, (t, lang) in enumerate(rows)], SCHEMA)
    for least, first in ((10, 2000), (3, 7)):
        got = collocations.collocations(docs.repartition(5), least, first)
        assert sorted(map(tuple, got.collect())) == plain(rows, least, first)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_counts_stay_whole_when_the_trie_spills(monkeypatch):
    monkeypatch.setattr(collocations, "MOST_PHRASES", 300)
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 100)
    monkeypatch.setattr(collocations, "MOST_WORDS", 100)
    rng = random.Random(6)
    rows = [(" ".join(str(rng.randrange(60)) for _ in range(200)), "en") for _ in range(40)]
    batch = pa.record_batch([pa.array([t for t, _ in rows]), pa.array([x for _, x in rows])], ["text", "lang"])
    all_bits = np.full(1 << collocations.FILTER_BITS - 6, 2 ** 64 - 1, np.uint64)
    found, runs = Counter(), 0
    for run in collocations._count(iter([batch]), all_bits):
        runs += 1
        for row in run.to_pylist():
            found[f"{row['head']} {row['tail']}".strip()] += row["n"]
    expected = Counter({"": 8000})
    for text, _ in rows:
        words = text.split()
        expected.update(" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(201 - k))
    assert found == expected and runs > 20


def test_trie_bursts_by_words():
    trie = hat_trie.HatTrie(burst=500)
    rng = np.random.default_rng(1)
    ids = np.stack([rng.integers(1, 4, 40_000), rng.integers(1, 60, 40_000), rng.integers(0, 60, 40_000)])
    phrases = (ids[0] << 42) | (ids[1] << 21) | ids[2]
    for part in np.array_split(phrases, 9):
        trie.add(part)
    assert len(trie.leaves) > 10 and (np.diff(trie.bounds) > 0).all()
    runs = trie.cut_down(0)
    keys, counts = np.unique(phrases, return_counts=True)
    found = dict(zip(np.concatenate([k for k, _ in runs]).tolist(), np.concatenate([c for _, c in runs]).tolist()))
    assert found == dict(zip(keys.tolist(), counts.tolist())) and len(trie) == 0
