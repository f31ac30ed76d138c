"""Remove phrases that recur across documents, located by Aho-Corasick automata.

A phrase is a window of consecutive words. It is removed wherever it also
starts in a document with a smaller doc_id. Windows that may recur are found
first (see ``recurring``). They are dealt to shards by their lowest gram, so
that all occurrences of a phrase meet. A shard confirms the phrases that do
recur in different texts, compiles them into one automaton, and streams its
passages through it to locate every occurrence.

Phrases of crowded grams are dealt one by one, and those that a task has in
several texts are settled there but for the smallest doc_id, so that a line
that a third of all documents share does not gather in one shard.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.llm.recurring import distinct_texts, recurring_runs, text_key
from aerotrace.llm.text_batches import running_hash, span_hash, text_slices, whole_groups, words

GRAM_WORDS = 4
LONGEST_RUN = 16
#: Runs of one gram beyond which its phrases are dealt one by one.
CROWDED = 5000
NO_ID = sys.maxsize
SHARD_ROWS = 5000
OTHER = "\x00"


def _word_grams(length: int):
    def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, ends, before = words(data, offsets)
        sums = running_hash(span_hash(running_hash(data), starts, ends))
        at = np.arange(max(len(starts) - GRAM_WORDS + 1, 0))
        return span_hash(sums, at, at + GRAM_WORDS), before[:-1], before[1:] - length + 1
    return grams


def _passages(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The words of every run: route, key, first_id, start, words.

    Of equal passages in one slice only that of the smallest first_id keeps
    its words; the others are settled.
    """
    for batch, data, offsets in text_slices(batches):
        starts, ends, before = words(data, offsets)
        sums = running_hash(span_hash(running_hash(data), starts, ends))
        raw = data.tobytes()
        runs = batch.column("runs")
        sizes = np.diff(runs.offsets.to_numpy())
        text = np.repeat(np.arange(len(batch)), sizes)
        flat = runs.flatten()
        gram, run, crowded = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        first, count = run >> 16, run & 0xFFFF
        single = np.repeat(np.arange(len(run)), np.where(crowded, count, 1))
        turn = np.arange(len(single)) - np.searchsorted(single, single)
        text, first, gram, crowded = text[single], first[single] + turn, gram[single], crowded[single]
        count = np.where(crowded, 1, count[single])
        begin = before[text] + first
        end = begin + count + length - 1
        route = np.where(crowded, span_hash(sums, begin, end).view(np.int64), gram)
        keys, ids = batch.column("key").to_numpy()[text], batch.column("first_id").to_numpy()[text]
        spans = [raw[a:b] for a, b in zip(starts[begin].tolist(), ends[end - 1].tolist())]
        seen: dict[bytes, int] = {}
        for i in np.argsort(ids, kind="stable").tolist():
            if seen.setdefault(spans[i], ids[i]) < ids[i]:
                spans[i] = None
                route[i] = keys[i]  # nothing to look up, so any shard will do
        yield pa.record_batch([pa.array(route), pa.array(keys), pa.array(ids), pa.array(first << 16 | count),
                               pa.array(spans, pa.binary())], ["route", "key", "first_id", "run", "words"])


def _locate(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Windows of every passage that also start in a text with a smaller first_id."""
    for table in whole_groups(batches, ["route"], SHARD_ROWS):
        keys, ids, runs = (table.column(n).to_numpy() for n in ("key", "first_id", "run"))
        passages = table.column("words").to_pylist()
        distinct = {passage: passage.split() for passage in passages if passage is not None}
        # The smallest id of each passage and phrase; phrases in texts of two ids recur.
        owners: dict[bytes, tuple[int, int]] = {}
        for passage, own in zip(passages, ids.tolist()):
            if passage is not None:
                low, high = owners.get(passage, (own, own))
                owners[passage] = min(low, own), max(high, own)
        # Each word that occurs twice or more gets a sign of its own.
        signs: dict[bytes, str] = {}
        for passage, split in distinct.items():
            shared = owners[passage][0] != owners[passage][1]
            for word in split:
                signs[word] = "" if shared or word in signs else OTHER
        often = [word for word, sign in signs.items() if not sign]
        for number, word in enumerate(often, 1):
            signs[word] = chr(number if number < 0xD800 else number + 0x800)

        lines = {passage: "".join(map(signs.__getitem__, split)) for passage, split in distinct.items()}
        lowest: dict[str, int] = {}
        recurs: set[str] = set()
        for passage, line in lines.items():
            own, high = owners[passage]
            for at in range(len(line) - length + 1):
                phrase = line[at:at + length]
                low = lowest.setdefault(phrase, own)
                if low != high or own != high:
                    recurs.add(phrase)
                    if own < low:
                        lowest[phrase] = own
        automaton = ahocorasick.Automaton()
        for phrase in recurs:
            if OTHER not in phrase:
                automaton.add_word(phrase, lowest[phrase])
        located: dict[bytes, list[tuple[int, int]]] = {}
        if len(automaton):
            automaton.make_automaton()
            located = {passage: list(automaton.iter(line)) for passage, line in lines.items()}
        row, place, size = [], [], []
        for i, (passage, own, run) in enumerate(zip(passages, ids.tolist(), runs.tolist())):
            if passage is None:  # an equal passage with a smaller id was in the same slice
                row.append(i)
                place.append(run >> 16)
                size.append(run & 0xFFFF)
            else:
                for end, low in located.get(passage, ()):
                    if low < own:
                        row.append(i)
                        place.append((run >> 16) + end - length + 1)
                        size.append(1)
        if row:
            yield pa.record_batch([pa.array(keys[row]), pa.array(np.array(place) << 16 | np.array(size))],
                                  ["key", "run"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_slices(batches):
        starts, ends, before = words(data, offsets)
        runs = batch.column("runs")
        text = np.repeat(np.arange(len(batch)), np.diff(runs.offsets.to_numpy()))
        run = runs.flatten().to_numpy()
        begin = before[text] + (run >> 16)
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + (run & 0xFFFF) + length - 1, -1)
        kept = np.cumsum(change)[:-1] == 0
        raw, left = data.tobytes(), np.concatenate(([0], np.cumsum(kept)))[before]
        spans = [raw[a:b] for a, b in zip(starts[kept].tolist(), ends[kept].tolist())]
        out = [b" ".join(spans[a:b]) for a, b in zip(left.tolist(), left[1:].tolist())]
        total = np.diff(before)
        yield pa.record_batch([batch.column("key"), pa.array(total), pa.array(total - np.diff(left)),
                               pa.array(out, pa.binary())], ["key", "n_words", "n_removed", "kept"])


def remove_repeated_phrases(docs: DataFrame, length: int = 13, digest: bool = False) -> DataFrame:
    """doc_id, n_words, n_removed and kept: the words left, joined by blanks.

    Words are separated by ASCII white space. Every word in a window of
    ``length`` words is removed if the window's words also start in a document
    with a smaller doc_id; windows are judged on the texts as given. With
    ``digest``, kept is the SHA-256 of the UTF-8 text in place of the text.

    A null text has no words. Null is taken as the largest doc_id, and rows
    that share a doc_id do not count as smaller for each other. Every row
    gives one row; other columns are ignored.
    """
    texts = distinct_texts(docs)
    ids = docs.select(F.col("doc_id"), text_key().alias("key"))
    firsts = ids.groupBy("key").agg(F.coalesce(F.min("doc_id"), F.lit(NO_ID)).alias("first_id"))
    runs = recurring_runs(texts, _word_grams(length), length - GRAM_WORDS + 1,
                          LONGEST_RUN, CROWDED).join(firsts, "key")
    found = (texts.join(runs, "key").select("key", "text", "first_id", "runs")
             .mapInArrow(lambda batches: _passages(batches, length),
                         "route long, key long, first_id long, run long, words binary")
             .repartition("route").sortWithinPartitions("route")
             .mapInArrow(lambda batches: _locate(batches, length), "key long, run long")
             .groupBy("key").agg(F.collect_set("run").alias("runs")))
    kept = F.sha2("kept", 256) if digest else F.col("kept").cast("string")
    cut = (texts.join(found, "key", "left")
           .select("key", "text", F.coalesce("runs", F.array().cast("array<long>")).alias("runs"))
           .mapInArrow(lambda batches: _cut(batches, length), "key long, n_words long, n_removed long, kept binary")
           .select("key", "n_words", "n_removed", kept.alias("kept")).dropDuplicates(["key"]).join(firsts, "key"))
    # A later copy of a text recurs as a whole, if it has a window at all.
    copy = (F.coalesce("doc_id", F.lit(NO_ID)) > F.col("first_id")) & (F.col("n_words") >= length)
    nothing = F.sha2(F.lit(""), 256) if digest else F.lit("")
    return (ids.join(cut, "key")
            .select("doc_id", "n_words", F.when(copy, F.col("n_words")).otherwise(F.col("n_removed")).alias("n_removed"),
                    F.when(copy, nothing).otherwise(F.col("kept")).alias("kept")))
