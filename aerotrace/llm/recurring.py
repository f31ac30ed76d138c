"""Where texts may share passages: the common ground of the exact removers.

Two equal windows (of bytes or of words) contain the same short grams, so the
lowest gram hash in them is the same. Consecutive windows mostly have the same
lowest gram; such a run of windows is one row. A window can only recur if its
run's lowest gram occurs in another run, which drops most of a corpus before
any text is moved. Equal windows can also lie in one run, if its lowest gram
stands there more than once; where that counts, such a run is cut in two, so
that its gram recurs. Nothing that recurs is lost; what is left is compared
exactly by the callers.

Equal texts are worked on once. A text is known by its 64-bit hash; the chance
that any two of n different texts clash is about n * n / 2^65.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.llm.storage import stored
from aerotrace.llm.text_batches import text_slices

BATCH_TEXTS = 2000

#: (bytes, offsets) of many texts -> gram hashes, and first and last window start of each text
Grams = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def text_key(text: str = "text"):
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """key and text, with repeats of a text in one task left out.

    Sets the session's Arrow batches to ``BATCH_TEXTS`` rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column("key").to_pylist()
            new = []
            for key in keys:
                new.append(key not in seen)
                seen.add(key)
            yield batch.filter(pa.array(new, pa.bool_()))

    # Whole texts travel to Python and back several times; small batches bound their memory.
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)
    return (docs.select(text_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, "key long, text string"))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` neighbours, by running minima from block ends."""
    size = len(values) - width + 1
    if size <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:size], ahead[width - 1:len(values)])


def _runs(batches: Iterator[pa.RecordBatch], grams: Grams, width: int, longest: int,
          within: bool) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_slices(batches):
        values, first, last = grams(data, offsets)
        low = lowest(values, width)
        counts = np.maximum(last - first, 0)
        total = int(counts.sum())
        text = np.repeat(np.arange(len(batch)), counts)
        turn = np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
        at = first[text] + turn
        low = low[at]
        cut = np.ones(total, bool)
        cut[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1])
        if within:
            # A window that starts with the lowest gram, followed by one with the same lowest gram:
            # it stands again further on. Equal windows of a run always have such a place between them.
            again = np.flatnonzero(~cut[1:] & (values[at[:-1]] == low[:-1])) + 1
            _, earliest = np.unique(np.cumsum(cut)[again], return_index=True)
            cut[again[earliest]] = True
        begin = np.flatnonzero(cut)
        since = np.arange(total) - np.repeat(begin, np.diff(np.append(begin, total)))
        begin = np.flatnonzero(since % longest == 0)
        sizes = np.diff(np.append(begin, total))
        keys = batch.column("key").to_numpy()
        yield pa.record_batch([pa.array(low[begin].view(np.int64)), pa.array(keys[text[begin]]),
                               pa.array(turn[begin] << 16 | sizes)], ["gram", "key", "run"])


def _again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose gram also occurs in another row, given sorted and repeated ones.

    Texts that several tasks have repeat their rows, which counts for nothing.
    """
    held, recurs = None, False
    for batch in batches:
        table = pa.Table.from_batches([*([held] if held else []), batch]).combine_chunks()
        if not len(table):
            continue
        rows = np.stack([c.to_numpy() for c in table.columns])
        new = np.flatnonzero(np.concatenate(([True], (rows[:, 1:] != rows[:, :-1]).any(axis=0))))
        gram = rows[0, new]
        same = gram[1:] == gram[:-1]
        keep = np.concatenate(([recurs], same)) | np.append(same, False)
        yield from table.take(pa.array(new[:-1][keep[:-1]])).to_batches()
        held, recurs = table.slice(new[-1], 1).to_batches()[0], bool(keep[-1])
    if recurs:
        yield held


def recurring_runs(texts: DataFrame, grams: Grams, width: int, longest: int, crowded: int,
                   within: bool = False) -> DataFrame:
    """For each text the runs of windows that may recur: key, runs.

    ``runs`` is an array of (gram, run, crowded); run holds the first window
    and the number of windows (in the last 16 bits), ``longest`` at most.
    Crowded grams have more than ``crowded`` runs, too many for one task.
    Windows that recur only in their own text count if ``within`` is set.
    """
    found = stored(texts.mapInArrow(lambda batches: _runs(batches, grams, width, longest, within),
                                    "gram long, key long, run long")
                   .repartition("gram").sortWithinPartitions("gram", "key", "run")
                   .mapInArrow(_again, "gram long, key long, run long"), "recurring-runs")
    many = stored(found.groupBy("gram").count().where(F.col("count") > crowded)
                     .select(F.col("gram").alias("g"), F.lit(True).alias("c")), "crowded-grams")
    return (found.join(many, F.col("gram") == F.col("g"), "left")
            .groupBy("key").agg(F.collect_set(F.struct("gram", "run", F.coalesce("c", F.lit(False)).alias("crowded")))
                                .alias("runs")))
