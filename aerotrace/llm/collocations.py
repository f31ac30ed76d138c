"""Phrases whose words stand together more often than chance, for each language.

A first pass adds up hashes of words and of pairs of neighbours, a second one those
of three words whose pairs are frequent. They tell, in a bitmap of fixed size,
which phrases may be frequent. In the last pass every task counts these words and
phrases in its texts in a burstable trie (see ``hat_trie``). When the trie is full,
whole subtrees leave it as runs of counts in the order of their words. Runs are
dealt out by language and first two words, so that equal phrases meet, and
their counts are added up. Clashes of hashes only let more phrases be counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotrace.llm.hat_trie import ID_BITS, MOST_IDS, HatTrie
from aerotrace.llm.storage import stored
from aerotrace.llm.text_batches import mixed, running_hash, span_hash, text_slices
from aerotrace.operators.ranking import top_k_per_group

UNKNOWN = "und"
SLICE_BYTES = 1 << 20
BLOCK_WORDS = 1 << 18
MOST_PHRASES = 1 << 19
MOST_WORDS = MOST_IDS
HELD_HASHES = 1 << 21
#: The bitmap takes 2^26 bits, 8 MB, however many texts there are.
FILTER_BITS = 26
RUN_ROWS = 1 << 16

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAPS = BREAKS.copy()
GAPS[[0x20, 0x09]] = True

COUNTS = "lang string, head string, tail string, n long"


@dataclass
class _Words:
    """The words of some texts in lower case, with hashes that differ by language."""

    spelt: pa.Array
    lang: pa.Array
    hashes: np.ndarray
    #: Whether a word and the next one lie in one piece of text.
    joined: np.ndarray

    def pairs(self) -> np.ndarray:
        return mixed(self.hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[1:])

    def triples(self) -> np.ndarray:
        return mixed(self.pairs()[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[2:])


def _words(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> _Words:
    solid = ~GAPS[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(solid & (cut[:-1] | np.append(True, ~solid[:-1])))
    text = np.searchsorted(offsets, starts, "right") - 1
    # Without the gaps, words follow each other; a word ends where the next one starts.
    edges = np.append(np.cumsum(solid)[starts] - 1, np.count_nonzero(solid))
    letters = data[solid]
    letters += ((letters >= ord("A")) & (letters <= ord("Z"))).astype(np.uint8) * 32
    spelt = pa.StringArray.from_buffers(len(starts), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(letters))
    tongue = batch.column("lang").dictionary_encode()
    salts = np.array([int.from_bytes(blake2b(t.encode(), digest_size=8).digest()) for t in tongue.dictionary.to_pylist()],
                     np.uint64)
    of = tongue.indices.to_numpy()[text]
    piece = np.cumsum(BREAKS[data])[starts] + text
    return _Words(spelt, pa.DictionaryArray.from_arrays(pa.array(of), tongue.dictionary),
                  mixed(span_hash(running_hash(letters), edges[:-1], edges[1:]) ^ salts[of]), piece[1:] == piece[:-1])


def _hashed(batches: Iterator[pa.RecordBatch], pairs: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Hashes of words and pairs with their counts, added up over some millions.

    Given the bitmap of frequent pairs, those of three words that may be frequent.
    """
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], ["hash", "n"])

    for batch, data, offsets in text_slices(batches, limit=SLICE_BYTES):
        words = _words(batch, data, offsets)
        if len(words.spelt) and pairs is None:
            held += [words.hashes, words.pairs()[words.joined]]
        elif len(words.spelt):
            good = words.joined & _has(pairs, words.pairs())
            held.append(words.triples()[good[:-1] & good[1:]])
        if sum(map(len, held)) > HELD_HASHES:
            yield counted()
    if held:
        yield counted()


def frequent_bits(texts: DataFrame, least: int) -> np.ndarray:
    """A bitmap that has the bits of all words and phrases found ``least`` times, and few others."""
    pairs = _bitmap(texts.mapInArrow(_hashed, "hash long, n long"), least)
    shared = texts.sparkSession.sparkContext.broadcast(pairs)
    return pairs | _bitmap(texts.mapInArrow(lambda batches: _hashed(batches, shared.value), "hash long, n long"), least)


def _bitmap(hashes: DataFrame, least: int) -> np.ndarray:
    cell = F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1)
    bits = (hashes.groupBy("hash").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).groupBy(F.shiftright(cell, 6).alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, CAST(hash & 63 AS INT)))").alias("bits")).toArrow())
    out = np.zeros(1 << FILTER_BITS - 6, np.int64)
    out[bits.column("at").to_numpy()] = bits.column("bits").to_numpy()
    return out.view(np.uint64)


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[cell >> np.uint64(6)] >> (cell & np.uint64(63)) & np.uint64(1)).astype(bool)


class _Counter:
    """The trie of one task, the ids of its words, and the runs that it gives back."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.trie = HatTrie()
        self.ids: dict[tuple[str, str], int] = {}
        self.totals: dict[str, int] = {}

    def add(self, words: _Words) -> Iterator[pa.RecordBatch]:
        """Count the words, and the phrases of two and three, that may be frequent."""
        coded = words.spelt.dictionary_encode()
        size = len(coded.dictionary)
        spoken = words.lang.indices.to_numpy().astype(np.int64)
        code = spoken * size + coded.indices.to_numpy()
        good = _has(self.bits, words.hashes)
        pair = np.append(words.joined & good[:-1] & good[1:], False)
        pair[:-1] &= _has(self.bits, words.pairs())
        triple = np.zeros(len(pair), bool)
        triple[:-2] = pair[:-2] & pair[1:-1] & _has(self.bits, words.triples())
        for at in range(0, len(code), BLOCK_WORDS):
            part = slice(at, at + BLOCK_WORDS + 2)
            own = min(BLOCK_WORDS, len(code) - at)
            different, which = np.unique(code[part][good[part]], return_inverse=True)
            if len(self.ids) + len(different) > MOST_WORDS:
                yield from self.spill(0)
                self.ids = {}
            spelt = coded.dictionary.take(pa.array(different % size)).to_pylist()
            tongue = words.lang.dictionary.take(pa.array(different // size)).to_pylist()
            known = np.array([self.ids.setdefault(key, len(self.ids) + 1) for key in zip(tongue, spelt)], np.int64)
            ids = np.zeros(len(code[part]) + 2, np.int64)
            ids[:-2][good[part]] = known[which]
            first = np.flatnonzero(pair[part][:own])
            second = np.flatnonzero(triple[part][:own])
            one = ids[:own] << 2 * ID_BITS
            two = one | ids[1:own + 1] << ID_BITS
            self.trie.add(np.concatenate((one[good[part][:own]], two[first], two[second] | ids[second + 2])))
            if len(self.trie) > MOST_PHRASES:
                yield from self.spill(MOST_PHRASES // 2)
        for lang, n in zip(words.lang.dictionary.to_pylist(), np.bincount(spoken).tolist()):
            self.totals[lang] = self.totals.get(lang, 0) + n

    def spill(self, most: int) -> Iterator[pa.RecordBatch]:
        """Runs of phrases, at most ``RUN_ROWS`` rows at a time."""
        runs = self.trie.cut_down(most)
        if not runs:
            return
        tongue, spelt = (pa.array(x) for x in zip(*self.ids.keys()))
        rank = np.zeros(len(spelt) + 1, np.int64)
        rank[pc.sort_indices(pa.table([tongue, spelt], ["t", "s"]), [("t", "ascending"), ("s", "ascending")]).to_numpy() + 1] = \
            np.arange(1, len(spelt) + 1)
        for keys, counts in runs:
            parts = [keys >> 2 * ID_BITS, keys >> ID_BITS & MOST_IDS, keys & MOST_IDS]
            order = np.lexsort([rank[p] for p in reversed(parts)])
            for at in range(0, len(order), RUN_ROWS):
                rows = order[at:at + RUN_ROWS]
                first, second, third = (pa.array(p[rows] - 1, mask=p[rows] == 0) for p in parts)
                head = pc.binary_join_element_wise(spelt.take(first), spelt.take(second), " ", null_handling="skip")
                yield pa.record_batch([tongue.take(first), head, pc.fill_null(spelt.take(third), ""),
                                       pa.array(counts[rows])], ["lang", "head", "tail", "n"])

    def finish(self) -> Iterator[pa.RecordBatch]:
        yield from self.spill(0)
        if self.totals:
            none = pa.array([""] * len(self.totals))
            yield pa.record_batch([pa.array(list(self.totals)), none, none, pa.array(list(self.totals.values()))],
                                  ["lang", "head", "tail", "n"])


def _count(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    counter = _Counter(bits)
    for batch, data, offsets in text_slices(batches, limit=SLICE_BYTES):
        words = _words(batch, data, offsets)
        if len(words.spelt):
            yield from counter.add(words)
    yield from counter.finish()


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Words and phrases of two and three words that occur ``least`` times in a language.

    Columns: lang, head (the first two words), tail (the third, or empty) and
    n. The row with an empty head counts all words of its language.
    """
    texts = docs.select("text", F.coalesce(F.col("lang"), F.lit(UNKNOWN)).alias("lang"))
    shared = docs.sparkSession.sparkContext.broadcast(frequent_bits(texts, least))
    return (texts.mapInArrow(lambda batches: _count(batches, shared.value), COUNTS).repartition("lang", "head")
            .groupBy("lang", "head", "tail").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("head") == "")))


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)) in integers of up to 38 digits."""
    return F.expr(f"(1000000BD * CAST({a} AS DECIMAL(15,0)) * CAST({a} AS DECIMAL(15,0))) "
                  f"div (CAST({left} AS DECIMAL(18,0)) * CAST({right} AS DECIMAL(18,0)))")


def collocations(docs: DataFrame, least: int = 10, first: int = 2000) -> DataFrame:
    """The ``first`` phrases of every language by how firmly their words belong together.

    Texts are lower-cased (A to Z), cut at punctuation and line breaks, and
    split into words at blanks and tabs. Columns: lang, rank, phrase, a (its
    occurrences), l and r (those of its two parts), n (words of the language)
    and score, a million times a * a / (l * r). A phrase is cut where that is
    lowest. Phrases of two words that mostly stand in one frequent phrase of
    three are left out. A null lang is ``und``, a null text is empty, and
    repeated rows count again. Other columns are ignored.
    """
    counts = stored(phrase_counts(docs, least), "phrase-counts")
    totals = counts.where("head = ''").select(F.col("lang").alias("of"), F.col("n"))
    known = (counts.where("head != ''")
             .select("lang", F.concat_ws(" ", "head", F.when(F.col("tail") != "", F.col("tail"))).alias("phrase"),
                     F.col("n").alias("a")).withColumn("words", F.split("phrase", " ")))
    phrases = known.where(F.size("words") > 1)

    def joined(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(1, F.col("k")).alias("left"),
                       joined(F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    scored = (cuts.withColumn("score", _score("a", "l", "r")).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    longer = (phrases.where(size == 3)
              .select("lang", F.explode(F.array(joined(1, F.lit(2)), joined(2, F.lit(2)))).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    own = (scored.join(longer, ["lang", "phrase"], "left")
           .where(F.col("within").isNull() | (F.col("within") * 100 < F.col("a") * 50))
           .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = top_k_per_group(own, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], first, key_col="phrase")
    return (best.join(totals, F.col("lang") == F.col("of"))
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
