"""Byte-level BPE encoding and decoding with segment trees over byte positions.

A text is cut into pieces by the usual pattern of contractions, letters,
digits, other signs and white space; every piece is then merged on its own.
The leaf of a byte position holds the rank of the token pair that starts
there, and each inner node the leftmost lowest rank below it. The root thus
names the next merge. A merge changes three leaves (the pair itself and its
live neighbours), whose paths to the root are updated in logarithmic time.

The trees of all distinct pieces of one length class are rows of one array,
so a merge step runs for all of them at once. A very long piece has no others
to share its steps with, and gets a tree of its own in plain lists.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.llm.text_batches import running_hash, span_hash, spread, text_slices

RANKS_FILE = "byte_bpe_50k.tiktoken"
SLICE_BYTES = 2 << 20
TREE_CELLS = 1 << 18
#: Bytes from which a piece is merged on its own.
LONG_PIECE = 4096
NONE = np.int64(1) << 60
LETTER, NUMBER, SPACE, OTHER = range(4)
#: Code points that Unicode calls white space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: First and last of the letters and of the numbers that Unicode 16 added, which older tables of Python lack.
NEW_LETTERS = [(0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65),
               (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E),
               (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0),
               (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED),
               (0x1E5F0, 0x1E5F0)]
NEW_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
               (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]
#: Endings that are a piece of their own after an apostrophe.
SHORT_ENDINGS = ["s", "t", "m", "d"]
LONG_ENDINGS = ["re", "ve", "ll"]


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    first = {"L": LETTER, "N": NUMBER}
    kinds = np.array([first.get(unicodedata.category(chr(c))[0], OTHER)
                      for c in range(sys.maxunicode + 1)], np.uint8)
    kinds[WHITE_SPACE] = SPACE
    for kind, spans in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first_one, last_one in spans:
            kinds[first_one:last_one + 1] = kind
    return kinds


class Vocabulary:
    """Tokens by id, and the id that any two neighbouring tokens merge to."""

    def __init__(self, tokens: dict[bytes, int]):
        self.ids = tokens
        size = max(tokens.values()) + 1
        by_id = [b""] * size
        for token, rank in tokens.items():
            by_id[rank] = token
        self.bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self.lengths = np.array([len(t) for t in by_id], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.single = np.array([tokens[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted((tokens[t[:cut]] * size + tokens[t[cut:]], rank) for t, rank in tokens.items()
                       for cut in range(1, len(t)) if t[:cut] in tokens and t[cut:] in tokens)
        self.size = size
        self.merges = dict(pairs)
        self.pairs, self.merged = np.array(pairs, np.int64).reshape(-1, 2).T.copy()

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a file with a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of token pairs, ``NONE`` where two tokens do not merge."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], NONE)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where pieces start; pieces never cross texts.

    A piece is an apostrophe with one of the short endings; or letters,
    numbers or other signs, with a blank before them if there is one; or
    white space, whose last sign is left to the piece that follows.
    """
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    code = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    size = len(code)
    code = np.concatenate((code, np.zeros(4, np.uint32)))
    kind = _kinds()[code]
    new_text = np.zeros(size + 4, bool)
    new_text[np.searchsorted(lead, offsets)] = True
    new_text[size:] = True
    start = new_text.copy()
    start[1:] |= kind[1:] != kind[:-1]
    last_white = np.flatnonzero((kind[:size] == SPACE) & (kind[1:size + 1] != SPACE)
                                & ~new_text[1:size + 1])
    start[last_white] = True
    start[last_white[code[last_white] == 32] + 1] = False
    quote = np.flatnonzero((code[:size] == ord("'")) & start[:size] & ~new_text[1:size + 1])
    short = quote[np.isin(code[quote + 1], [ord(e) for e in SHORT_ENDINGS])]
    both = (code[quote + 1].astype(np.int64) << 32) + code[quote + 2]
    long = quote[np.isin(both, [(ord(a) << 32) + ord(b) for a, b in LONG_ENDINGS])
                 & ~new_text[quote + 2]]
    for at, length in ((short, 1), (long, 2)):
        start[at + 1] = False
        after = at + 1 + length
        start[after[(kind[after] == LETTER) & ~new_text[after]]] = True
    return lead[start[:size]]


def _merge(tokens: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Merge rows of byte tokens; cells that no token starts at become -1."""
    rows, width = tokens.shape
    column = np.arange(width)
    after = np.broadcast_to(column + 1, tokens.shape).copy()
    before = np.broadcast_to(column - 1, tokens.shape).copy()
    tree = np.full((rows, 2 * width), NONE)
    inside = column[:-1] + 1 < lengths[:, None]
    rank = vocabulary.rank(tokens[:, :-1], tokens[:, 1:])
    tree[:, width:-1] = np.where(inside & (rank < NONE), rank * width + column[:-1], NONE)
    half = width
    while half > 1:
        tree[:, half // 2:half] = np.minimum(tree[:, half:2 * half:2], tree[:, half + 1:2 * half:2])
        half //= 2
    row = np.arange(rows)
    while len(row := row[tree[row, 1] < NONE]):
        best = tree[row, 1]
        at, merged = best % width, best // width
        gone = after[row, at]
        right, left = after[row, gone], before[row, at]
        tokens[row, at], tokens[row, gone] = merged, -1
        after[row, at] = right
        has_right, has_left = right < lengths[row], left >= 0
        r, l = np.where(has_right, right, at), np.where(has_left, left, at)
        before[row[has_right], right[has_right]] = at[has_right]
        new = np.where(has_right, vocabulary.rank(merged, tokens[row, r]), NONE)
        tree[row, width + at] = np.where(new < NONE, new * width + at, NONE)
        tree[row, width + gone] = NONE
        new = vocabulary.rank(tokens[row, l], merged)
        tree[row[has_left], width + left[has_left]] = np.where(new < NONE, new * width + l, NONE)[has_left]
        nodes = [width + at, width + gone, width + l]
        while nodes[0][0] > 1:
            nodes = [n >> 1 for n in nodes]
            for n in nodes:
                tree[row, n] = np.minimum(tree[row, 2 * n], tree[row, 2 * n + 1])
    return tokens


def _merge_long(tokens: list[int], vocabulary: Vocabulary) -> list[int]:
    """Merge the byte tokens of one long piece.

    As in ``_merge``, the root is the leftmost pair of the lowest rank; a
    change climbs only as far as it alters a node.
    """
    size, merges = vocabulary.size, vocabulary.merges
    count = len(tokens)
    width = 1 << (count - 1).bit_length()
    none = int(NONE)
    tree = [none] * (2 * width)

    def leaf(at: int, right: int) -> int:
        rank = merges.get(tokens[at] * size + tokens[right]) if right < count else None
        return none if rank is None else rank * width + at

    def change(at: int, value: int) -> None:
        node = width + at
        while node and tree[node] != value:
            tree[node] = value
            node >>= 1
            a, b = tree[2 * node], tree[2 * node + 1]
            value = a if a < b else b

    tree[width:width + count] = [leaf(i, i + 1) for i in range(count)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    after = list(range(1, count + 1))
    before = list(range(-1, count))
    while (best := tree[1]) < none:
        merged, at = divmod(best, width)
        gone = after[at]
        right, left = after[gone], before[at]
        tokens[at], tokens[gone] = merged, -1
        after[at] = right
        before[right] = at
        change(gone, none)
        change(at, leaf(at, right))
        if left >= 0:
            change(left, leaf(left, at))
    return [t for t in tokens if t >= 0]


def encode_pieces(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                  vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in a row, and how many each piece has."""
    counts = np.ones(len(starts), np.int64)
    raw = data.tobytes()
    whole = np.array([vocabulary.ids.get(raw[a:a + n], -1)
                      for a, n in zip(starts.tolist(), lengths.tolist())], np.int64)
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    known = np.flatnonzero(whole >= 0)
    parts.append((known, whole[known]))
    for piece in np.flatnonzero((whole < 0) & (lengths >= LONG_PIECE)).tolist():
        a = int(starts[piece])
        ids = _merge_long(vocabulary.single[data[a:a + int(lengths[piece])]].tolist(), vocabulary)
        counts[piece] = len(ids)
        parts.append((np.full(len(ids), piece), np.array(ids, np.int64)))
    rest = np.flatnonzero((whole < 0) & (lengths < LONG_PIECE))
    width_of = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
    for width in np.unique(width_of[rest]).tolist():
        members = rest[width_of[rest] == width]
        step = max(1, TREE_CELLS // width)
        for at in range(0, len(members), step):
            some = members[at:at + step]
            cell = starts[some][:, None] + np.arange(width)
            inside = np.arange(width) < lengths[some][:, None]
            tokens = np.where(inside, vocabulary.single[data[np.where(inside, cell, 0)]], -1)
            tokens = _merge(tokens, lengths[some], vocabulary)
            live = tokens >= 0
            counts[some] = live.sum(axis=1)
            parts.append((np.repeat(some, counts[some]), tokens[live]))
    piece, ids = (np.concatenate(x) for x in zip(*parts))
    return ids[np.argsort(piece, kind="stable")], counts


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_slices(batches, limit=SLICE_BYTES):
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        _, first, which = np.unique(span_hash(running_hash(data), starts, ends),
                                    return_index=True, return_inverse=True)
        ids, counts = encode_pieces(data, starts[first], (ends - starts)[first], vocabulary)
        begins = np.cumsum(counts) - counts
        all_ids = ids[spread(begins[which], counts[which])].astype(np.int32)
        total = np.concatenate(([0], np.cumsum(counts[which])))
        edges = total[np.searchsorted(starts, offsets)].astype(np.int32)
        columns = [c for n, c in zip(batch.schema.names, batch.columns) if n != "text"]
        names = [n for n in batch.schema.names if n != "text"]
        yield pa.record_batch([*columns, pa.ListArray.from_arrays(pa.array(edges), pa.array(all_ids))],
                              [*names, "ids"])


def _decode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        at = 0
        sizes = np.diff(whole.column("ids").offsets.to_numpy())
        for end in _cuts(sizes):
            batch = whole.slice(at, end - at)
            ids = batch.column("ids").flatten().to_numpy()
            edges = np.concatenate(([0], np.cumsum(sizes[at:end])))
            lengths = vocabulary.lengths[ids]
            data = vocabulary.bytes[spread(vocabulary.starts[ids], lengths)]
            ends = np.concatenate(([0], np.cumsum(lengths)))[edges].astype(np.int32)
            text = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends),
                                                                   pa.py_buffer(data)])
            yield pa.record_batch([*batch.columns, text], [*batch.schema.names, "decoded"])
            at = end


def _cuts(sizes: np.ndarray) -> list[int]:
    """Ends of row ranges of about a million ids each."""
    part = np.cumsum(sizes) >> 20
    return [*(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(sizes)] if len(sizes) else []


def default_ranks_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """doc_id and ids (array of INT), the tokens of every whole text.

    The ids are those that tiktoken's ``encode_ordinary`` gives. A null or
    empty text has no tokens. Each row gives one row; other columns are
    ignored. The vocabulary, a file of fixed size, is broadcast.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(Vocabulary.read(ranks_path or default_ranks_path()))
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(lambda batches: _encode(batches, shared.value),
                           f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add decoded (BINARY), the bytes that the tokens in ids stand for."""
    spark = encoded.sparkSession
    shared = spark.sparkContext.broadcast(Vocabulary.read(ranks_path or default_ranks_path()))
    rows = encoded.withColumn("ids", F.coalesce("ids", F.array().cast("array<int>")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(lambda batches: _decode(batches, shared.value), f"{schema}, decoded binary")
