"""Remove byte strings that occur twice in a corpus, found by suffix arrays.

Windows that may recur are found first (see ``recurring``) and dealt to shards
by their lowest gram, so that equal windows meet. Each shard sorts the suffixes
of its passages: by their first eight bytes, then by Larsson-Sadakane
refinement, where the rank of the suffix h bytes further on splits the groups
that are still equal and h doubles. Kasai's algorithm gives the common prefix
of neighbours in that order; where it reaches the window's length, both
windows are removed.

Grams with too many runs for one task are spread over several shards. Their
windows are merged across shards: each shard gives the digests of its distinct
windows, and sorted runs of digests are searched for each other's members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.llm.recurring import distinct_texts, recurring_runs, text_key
from aerotrace.llm.storage import stored
from aerotrace.llm.text_batches import mixed, running_hash, span_hash, spread, text_slices, whole_groups

GRAM_BYTES = 48
LONGEST_RUN = 256
CROWDED = 2500
SPREAD = 1024
SHARD_ROWS = 2500
#: A byte that no UTF-8 text contains.
END = 0xFF
#: Numbers from which on the first 7, 6, ... 1 of eight bytes are not all zero.
LEADING = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)


def _byte_grams(length: int):
    size = min(GRAM_BYTES, length)

    def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = np.arange(max(len(data) - size + 1, 0))
        return span_hash(running_hash(data), at, at + size), offsets[:-1], offsets[1:] - length + 1
    return grams


def _eight(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number, in order of the alphabet."""
    wide = np.concatenate((text, np.full(8, END, np.uint8))).astype(np.uint64)
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | wide[i:i + len(text)]
    return out


def suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted by their first ``depth`` bytes or more, and each one's rank.

    Suffixes that are equal as far as they were sorted have the same rank.
    """
    first = _eight(text)
    order = np.argsort(first)
    first = first[order]
    begin = np.concatenate(([True], first[1:] != first[:-1]))
    rank = np.zeros(len(text) + 2 * depth + 8, np.int64)  # past the end is rank 0
    head = np.maximum.accumulate(np.where(begin, np.arange(len(text)), 0))
    rank[order] = head + 1
    alone = begin & np.append(begin[1:], True)
    open_ = order[~alone]
    h = 8
    while h < depth and len(open_):
        key = rank[open_] << 32 | rank[open_ + h]
        turn = np.argsort(key)
        open_, key = open_[turn], key[turn]
        place = np.arange(len(key))
        group = key >> 32
        old = np.maximum.accumulate(np.where(np.concatenate(([True], group[1:] != group[:-1])), place, 0))
        begin = np.concatenate(([True], key[1:] != key[:-1]))
        new = np.maximum.accumulate(np.where(begin, place, 0))
        order[group - 1 + place - old] = open_
        rank[open_] = group + new - old
        open_ = open_[~(begin & np.append(begin[1:], True))]
        h *= 2
    return order, rank[:len(text)]


def common_prefixes(text: np.ndarray, order: np.ndarray, rank: np.ndarray, most: int,
                    lane: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix its predecessor in ``order`` and their common prefix, up to ``most``.

    A suffix shares at least one byte less with its predecessor than the
    suffix before it in the text did. The text is cut into lanes, along which
    this is used side by side. Suffixes of one rank share ``most`` bytes; as
    their order is arbitrary, the suffix after one of them starts anew.
    """
    size = len(text)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    word = np.concatenate((_eight(text), np.zeros(most + 16, np.uint64)))
    shared = np.zeros(size, np.int64)
    starts = np.arange(0, size, lane)
    length = np.zeros(len(starts), np.int64)
    loose = np.zeros(len(starts), bool)
    for step in range(min(lane, size)):
        at = starts[starts + step < size] + step
        length = np.maximum(length[:len(at)] - 1, 0)
        other = before[at]
        tied = (other >= 0) & (rank[at] == rank[other])
        length[(other < 0) | loose[:len(at)]] = 0
        length[tied] = most
        loose = tied
        going = np.flatnonzero((other >= 0) & ~tied)
        while len(going):
            differ = word[at[going] + length[going]] ^ word[other[going] + length[going]]
            equal = differ == 0
            length[going[~equal]] += 7 - np.searchsorted(LEADING, differ[~equal], "right")
            going = going[equal]
            length[going] += 8
            going = going[length[going] < most]
        length = np.minimum(length, most)
        shared[at] = length
    return before, shared


def _passages(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of every run: route, crowded, key, run, bytes.

    Of equal passages in one slice one keeps its bytes; all are settled.
    """
    done: set[int] = set()
    for batch, data, offsets in text_slices(batches):
        raw = data.tobytes()
        new = []
        for key in batch.column("key").to_pylist():
            new.append(key not in done)
            done.add(key)
        runs = batch.column("runs")
        text = np.repeat(np.arange(len(batch)), np.diff(runs.offsets.to_numpy()))
        flat = runs.flatten()
        gram, run, crowded = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        keep = np.array(new, bool)[text]
        text, gram, run, crowded = text[keep], gram[keep], run[keep], crowded[keep]
        keys = batch.column("key").to_numpy()[text]
        salt = mixed(keys.view(np.uint64)) % np.uint64(SPREAD)
        route = np.where(crowded, mixed(gram.view(np.uint64) ^ mixed(salt)).view(np.int64), gram)
        begin = offsets[text] + (run >> 16)
        end = begin + (run & 0xFFFF) + length - 1
        seen: dict[bytes, int] = {}
        spans: list[bytes | None] = []
        again: set[int] = set()
        for i, (a, b) in enumerate(zip(begin.tolist(), end.tolist())):
            span = raw[a:b]
            first = seen.setdefault(span, i)
            spans.append(span if first == i else None)
            if first != i:
                again.add(first)
        extra = np.fromiter(again, np.int64, len(again))
        rows = np.concatenate((np.arange(len(spans)), extra))
        spans += [None] * len(extra)
        # Settled rows have nothing to look up, so any shard will do.
        route = np.where([s is None for s in spans], keys[rows], route[rows]) if spans else route
        yield pa.record_batch([pa.array(route), pa.array(crowded[rows].astype(bool)), pa.array(keys[rows]),
                               pa.array(run[rows]), pa.array(spans, pa.binary())],
                              ["route", "crowded", "key", "run", "bytes"])


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows that recur in a shard, and digests of crowded windows.

    A row without digest is settled. One with a digest is a window that the
    other shards of its gram have to be asked about.
    """
    for table in whole_groups(batches, ["route"], SHARD_ROWS):
        keys, runs = table.column("key").to_numpy(), table.column("run").to_numpy()
        crowded = table.column("crowded").to_numpy(zero_copy_only=False).astype(bool)
        spans = table.column("bytes").to_pylist()
        settled = np.array([s is None for s in spans], bool)
        out = [(keys[settled], runs[settled])]
        once = _once(keys, runs, settled)
        if len(once):
            text = np.frombuffer(bytes([END]).join(spans[i] for i in once.tolist()) + bytes([END]), np.uint8)
            counts = runs[once] & 0xFFFF
            begin = np.cumsum(counts + length) - counts - length
            order, rank = suffix_array(text, length)
            before, shared = common_prefixes(text, order, rank, length)
            hit = np.flatnonzero(shared >= length)
            repeated = np.zeros(len(text), bool)
            repeated[hit] = True
            repeated[before[hit]] = True
            own = spread(begin, counts)
            row = np.repeat(once, counts)
            first = (runs[row] >> 16) + own - np.repeat(begin, counts)
            found = repeated[own]
            key, place = keys[row[found]], first[found]
            cut = np.flatnonzero(np.concatenate(
                ([True], (key[1:] != key[:-1]) | (place[1:] != place[:-1] + 1))) if len(key) else [])
            out.append((key[cut], place[cut] << 16 | np.diff(np.append(cut, len(key)))))
            # Of windows that are equal here, the first in order speaks for all.
            ask = own[crowded[row] & (shared[own] < length)]
            if len(ask):
                raw = text.tobytes()
                digests = [xxhash.xxh3_128_digest(raw[a:a + length]) for a in ask.tolist()]
                at = np.searchsorted(own, ask)
                yield pa.record_batch([pa.array(keys[row[at]]), pa.array(first[at] << 16 | 1),
                                       pa.array(digests, pa.binary())], ["key", "run", "digest"])
        key, run = (np.concatenate(x) for x in zip(*out))
        yield pa.record_batch([pa.array(key), pa.array(run), pa.nulls(len(key), pa.binary())],
                              ["key", "run", "digest"])


def _once(keys: np.ndarray, runs: np.ndarray, settled: np.ndarray) -> np.ndarray:
    """Rows that still have bytes, each run of a text once."""
    rows = np.flatnonzero(~settled)
    if not len(rows):
        return rows
    _, first = np.unique(np.stack((keys[rows], runs[rows])), axis=1, return_index=True)
    return rows[first]


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows whose digest another shard has too, by binary search in the sorted digests."""
    for table in whole_groups(batches, ["digest"]):
        digests = np.array(table.column("digest").to_pylist(), "S16")
        count = np.searchsorted(digests, digests, "right") - np.searchsorted(digests, digests, "left")
        yield from table.select(["key", "run"]).filter(pa.array(count > 1)).to_batches()


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_slices(batches):
        runs = batch.column("runs")
        text = np.repeat(np.arange(len(batch)), np.diff(runs.offsets.to_numpy()))
        run = runs.flatten().to_numpy()
        begin = offsets[text] + (run >> 16)
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + (run & 0xFFFF) + length - 1, -1)
        gone = np.cumsum(change)[:-1] > 0
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        starts = offsets[:-1][offsets[:-1] < len(data)]
        first[starts] = gone[starts]
        left = np.concatenate(([0], np.cumsum(~gone)))[offsets]
        spans = np.concatenate(([0], np.cumsum(first)))[offsets]
        kept = data[~gone].tobytes()
        yield pa.record_batch(
            [batch.column("key"), pa.array(np.diff(offsets)), pa.array(np.diff(offsets) - np.diff(left)),
             pa.array(np.diff(spans)), pa.array([kept[a:b] for a, b in zip(left.tolist(), left[1:].tolist())], pa.binary())],
            ["key", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, length: int = 200, digest: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept: the bytes left (BINARY).

    Every byte is removed that lies in a string of ``length`` bytes of UTF-8
    that also starts anywhere else, in the same or another row; all copies go.
    Strings are judged on the texts as given and never cross rows. n_spans
    counts the maximal removed runs. With ``digest``, kept is the SHA-256 of
    the bytes in place of them. A cut may split a character.

    A null text is empty. Every row gives one row, repeated rows and rows
    without doc_id included; other columns are ignored.
    """
    texts = distinct_texts(docs)
    width = length - min(GRAM_BYTES, length) + 1
    runs = recurring_runs(texts, _byte_grams(length), width, LONGEST_RUN, CROWDED, within=True)
    found = stored(texts.join(runs, "key").select("key", "text", "runs")
                   .mapInArrow(lambda batches: _passages(batches, length),
                               "route long, crowded boolean, key long, run long, bytes binary")
                   .repartition("route").sortWithinPartitions("route")
                   .mapInArrow(lambda batches: _repeats(batches, length), "key long, run long, digest binary"),
                   "repeated-bytes")
    across = (found.where("digest is not null").repartition("digest").sortWithinPartitions("digest")
              .mapInArrow(_across, "key long, run long"))
    gone = (found.where("digest is null").select("key", "run").unionByName(across)
            .groupBy("key").agg(F.collect_set("run").alias("runs")))
    kept = F.sha2("kept", 256) if digest else F.col("kept")
    cut = (texts.join(gone, "key", "left")
           .select("key", "text", F.coalesce("runs", F.array().cast("array<long>")).alias("runs"))
           .mapInArrow(lambda batches: _cut(batches, length),
                       "key long, n_bytes long, n_removed long, n_spans long, kept binary")
           .select("key", "n_bytes", "n_removed", "n_spans", kept.alias("kept")).dropDuplicates(["key"]))
    ids = docs.select("doc_id", text_key().alias("key"))
    cut = cut.join(ids.groupBy("key").agg(F.count("*").alias("copies")), "key")
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    nothing = F.sha2(F.lit(""), 256) if digest else F.lit(b"")
    return (ids.join(cut, "key")
            .select("doc_id", "n_bytes", F.when(whole, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
                    F.when(whole, F.lit(1).cast("long")).otherwise(F.col("n_spans")).alias("n_spans"),
                    F.when(whole, nothing).otherwise(F.col("kept")).alias("kept")))
