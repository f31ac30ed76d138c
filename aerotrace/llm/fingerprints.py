"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint sums up the word shingles of a text in 64 bits, so that texts
with mostly equal shingles differ in few bits. Fingerprints are compared in
groups. The 64 bits are cut into eight parts; two fingerprints that differ in
at most two bits agree in at least six parts, hence they meet in one of the 28
groups that ignore two parts. All fingerprints of a group differ in 16 bits at
most, which bounds its size however the data are skewed.

Within a group, a table of the Hamming distances to many reference
fingerprints (the pivots) discards pairs: by the triangle inequality no
coordinate of a linked pair differs by more than the allowed distance. What
the table leaves is verified bit by bit. A group returns the links of its
members to their lowest relative, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.llm.components import components, lowest_linked
from aerotrace.llm.storage import stored
from aerotrace.llm.text_batches import text_slices, whole_groups

PARTS = 8
PART_BITS = 64 // PARTS
PIVOTS = 24
SEED = 42


def _simhash(texts: list[bytes], length: int) -> np.ndarray:
    """Fingerprint of each text from its shingles of ``length`` words."""
    lines = [b" ".join(text.lower().split()) for text in texts]
    joined = b"\n".join(lines) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    gaps = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate(([0], gaps[:-1] + 1))
    filled = gaps > starts  # an empty text leaves an empty word
    starts, ends = starts[filled], gaps[filled]
    counts = np.diff(np.searchsorted(starts, np.cumsum([0, *(len(x) + 1 for x in lines)])))
    first = np.cumsum(counts) - counts
    shingles = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    at = np.repeat(first - np.cumsum(shingles) + shingles, shingles) + np.arange(shingles.sum())
    last = np.minimum(at + length, np.repeat(first + counts, shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in
                          zip(starts[at].tolist(), ends[last].tolist())), np.uint64, len(at))
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(shingles)
    if len(some):
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        sums = np.add.reduceat(bits, (np.cumsum(shingles) - shingles)[some], axis=0, dtype=np.int64)
        major = (2 * sums > shingles[some][:, None]).astype(np.uint8)
        out[some] = np.packbits(major, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and the 64-bit SimHash of each text (BIGINT, bits as they are).

    Words are separated by ASCII white space and lower-cased in A to Z. A
    text with fewer words than a shingle is one shingle; a text without
    words, or null, has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches):
            raw, at = data.tobytes(), offsets.tolist()
            prints = _simhash([raw[a:b] for a, b in zip(at, at[1:])], shingle_words)
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                  ["doc_id", "simhash"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, simhash long")


def _pivots() -> np.ndarray:
    return np.random.default_rng(SEED).integers(0, 1 << 64, PIVOTS, dtype=np.uint64)


def _group_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links from every fingerprint to the lowest one it is related to in its group."""
    pivots = _pivots()
    for table in whole_groups(batches, ["parts", "rest"]):
        rest = table.column("rest").to_numpy()
        parts = table.column("parts").to_numpy()
        prints = table.column("simhash").to_numpy().view(np.uint64)
        follows = (rest[1:] == rest[:-1]) & (parts[1:] == parts[:-1])
        group = np.concatenate(([0], np.cumsum(~follows)))
        near = np.flatnonzero(follows)
        member = np.unique(np.concatenate((near, near + 1)))
        group, prints = group[member], prints[member]
        distances = np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)
        label = np.arange(len(prints))
        left, step = np.arange(max(len(prints) - 1, 0)), 1
        found: list[np.ndarray] = []
        while len(left := left[left + step < len(prints)]) and len(
                left := left[group[left] == group[left + step]]):
            close = left[np.abs(distances[left] - distances[left + step]).max(axis=1) <= max_bits]
            close = close[np.bitwise_count(prints[close] ^ prints[close + step]) <= max_bits]
            found.append(np.stack((close, close + step)))
            if sum(x.shape[1] for x in found) > 1 << 20:
                label = lowest_linked(len(label), *np.concatenate(
                    [*found, np.stack((np.arange(len(label)), label))], axis=1))
                found = []
            step += 1
        if found:
            label = lowest_linked(len(label), *np.concatenate(
                [*found, np.stack((np.arange(len(label)), label))], axis=1))
        moved = label != np.arange(len(label))
        yield pa.record_batch([pa.array(prints[moved].view(np.int64)),
                               pa.array(prints[label[moved]].view(np.int64))], ["a", "b"])


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits.

    ``prints`` holds distinct values of ``simhash``. ``max_bits`` may be 0 to
    2, which the eight parts cover.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    masks = []
    for number, pair in enumerate(combinations(range(PARTS), 2)):
        ignored = sum(((1 << PART_BITS) - 1) << (p * PART_BITS) for p in pair)
        kept = ~ignored & (1 << 64) - 1
        kept -= (kept >> 63) << 64
        masks.append(F.struct(F.lit(number).alias("parts"),
                              F.col("simhash").bitwiseAND(F.lit(kept)).alias("rest")))
    groups = prints.select("simhash", F.explode(F.array(*masks)).alias("g")).select("g.*", "simhash")
    return (groups.repartition("rest", "parts").sortWithinPartitions("parts", "rest")
            .mapInArrow(lambda batches: _group_links(batches, max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, simhash and component_id of every document.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; component_id is the smallest doc_id that links reach.
    Each row of ``docs`` gives one row, repeated rows included. A null doc_id
    is no smallest one: a component of such rows only has a null
    component_id. Empty texts share fingerprint 0 and so are linked.
    """
    measured = stored(fingerprints(docs, shingle_words), "fingerprints")
    firsts = stored(measured.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "prints")
    linked = components(link_fingerprints(firsts.select("simhash"), max_bits))
    labelled = (firsts.join(linked, F.col("simhash") == F.col("node"), "left")
                .select("simhash", "first_id", F.coalesce("component", "simhash").alias("label")))
    lowest = labelled.groupBy(F.col("label").alias("l")).agg(F.min("first_id").alias("component_id"))
    members = stored(labelled.join(lowest, F.col("label") == F.col("l"))
                     .select(F.col("simhash").alias("p"), "component_id"), "print-components")
    return (measured.join(members, F.col("simhash") == F.col("p"))
            .select("doc_id", "simhash", "component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one document of each group stays.

    That is the one with the smallest doc_id; of several rows of the group
    with that doc_id, one stays. Unrelated texts that share a doc_id are in
    groups of their own. Rows without doc_id all stay, as nothing names them.
    Columns may have any names.
    """
    # With its text's hash a doc_id names one text, and the lowest such name one group.
    name = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    found = near_duplicates(docs.select(name.alias("doc_id"), "text"), shingle_words, max_bits)
    kept = stored(found.where("doc_id = component_id").select(
        F.col("doc_id.doc_id").alias("kept_id"), F.col("doc_id.text_hash").alias("kept_hash")).distinct(), "kept")
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"),
                         F.xxhash64("text").alias("text_hash"))
    turn = F.row_number().over(Window.partitionBy("kept_id", "kept_hash").orderBy("kept_hash"))
    named = (packed.join(kept, (F.col("id") == F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")))
             .withColumn("turn", turn)
             .where("turn = 1").select("row.*"))
    return named.unionByName(docs.where("doc_id is null"))
