"""Mix document sources to target weights with hash-threshold histograms.

Each source gets a word budget. Whole passes over a source cover as much of
its budget as they can; the rest is a sample of its documents: those whose
hash lies below a threshold. The threshold is found without sorting any
documents. Words are summed by source and hash bucket, the bucket where the
running sum meets the budget is located, and only the documents of that
bucket are split into finer buckets, until a bucket holds a single hash. A
source's smaller budgets are nested in its larger ones, as the hash order
never changes.

The document at the threshold does not fit. If much of the budget is left, for
instance because that document is most of its source, it is passed over and a
further threshold is sought behind it, among documents that fit. What is left in
the end goes to the one document that comes nearest.

Everything is built from Spark's own expressions, aggregates and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.llm.storage import stored

WORDS = r"[^\x20\x09-\x0D]+"
LEVEL_BITS = 16
LEVELS = 3
HASH_BITS = LEVEL_BITS * LEVELS
#: A source counts as on target when less than one part in so many is missing.
NEAR = 1000
ANY_SIZE = 1 << 62


def word_count(text: str = "text"):
    """Number of words in a text column, 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long")


def sampling_hash():
    """A fixed 48-bit hash of a document; equal rows have equal hashes."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3),
                   max_repeats: int = 3) -> DataFrame:
    """Word budget of every source: source, source_size, target.

    ``sizes`` has one row per source with its ``source_size``. Sources in
    code point order, null last, take the weights in turn and share the sum
    of all sizes. A budget stops at ``max_repeats`` times the size of its
    source; what is cut off is shared among the others by weight, again and
    again until no budget is above its limit.

    The limit of a source divided by its weight is the level at which it is
    full. With sources in that order, running sums give the level that the
    remaining ones share, so no repetition is needed. The windows run over
    one row per source.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limits = (sizes.withColumn("weight", F.get(cycle, turn))
              .withColumn("limit", F.col("source_size") * float(max_repeats))
              .withColumn("full_at", F.col("limit") / F.col("weight")))
    whole = Window.partitionBy()
    before = (Window.orderBy("full_at", F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (limits.withColumn("level", level)
            .withColumn("shared", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level")))
                        .over(whole))
            .select("source", "source_size",
                    F.least("limit", F.col("shared") * F.col("weight")).alias("target")))


def _span(start, below, cap):
    """Documents whose hash lies in [start, below) and whose size is ``cap`` words at most."""
    return F.array(F.struct(*[c.cast("long").alias(n) for c, n in ((start, "start"), (below, "below"), (cap, "cap"))]))


def _edges(slim: DataFrame, state: DataFrame) -> DataFrame:
    """Per open source: the last hash that starts within the budget, what is left there, and its words.

    Only documents from ``start`` on with at most ``cap`` words count.
    """
    found = state.where("open").select("s", "start", "cap", "rest", F.lit(0).cast("long").alias("prefix"))
    running = Window.partitionBy("s").orderBy("bucket")
    last = Window.partitionBy("s").orderBy(F.col("bucket").desc())
    for level in range(1, LEVELS + 1):
        shift = HASH_BITS - level * LEVEL_BITS
        histogram = (slim.where("size > 0")
                     .join(found, F.col("source").eqNullSafe(F.col("s")) & (F.col("hash") >= F.col("start"))
                           & (F.col("size") <= F.col("cap")) & (F.shiftright("hash", shift + LEVEL_BITS) == F.col("prefix")))
                     .groupBy("s", "start", "cap", "rest", F.shiftright("hash", shift).alias("bucket"))
                     .agg(F.sum("size").alias("words")))
        found = (histogram.withColumn("before", F.sum("words").over(running) - F.col("words"))
                 .where("before <= rest").withColumn("n", F.row_number().over(last)).where("n = 1")
                 .select("s", "start", "cap", (F.col("rest") - F.col("before")).alias("rest"),
                         F.col("bucket").alias("prefix"), "words"))
    return found.select(F.col("s").alias("of"), F.col("prefix").alias("edge"), F.col("rest").alias("left"), "words")


def _thresholds(slim: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole passes, and the spans of hashes of which one more is taken.

    Each round shrinks what is left below the size of a document passed over, so
    there are few. A source is done when it is near its target or when all
    documents that fit are in.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    state = (targets.withColumn("passes", passes.cast("long"))
             .select(F.col("source").alias("s"), "source_size", "target", "passes",
                     (F.col("target") - F.col("passes") * F.col("source_size")).alias("rest"),
                     F.lit(0).cast("long").alias("start"), F.lit(ANY_SIZE).alias("cap"))
             .withColumn("open", F.col("rest") > 0).withColumn("spans", F.filter(_span(F.lit(0), F.lit(0), F.lit(0)), lambda x: F.lit(False))))
    state = stored(state, "mix-state")
    while not state.where("open").isEmpty():
        fits = F.col("words") <= F.col("left")
        below = F.col("edge") + fits.cast("long")
        left = F.when(fits, F.col("left") - F.col("words")).otherwise(F.col("left"))
        joined = state.join(_edges(slim, state), F.col("s").eqNullSafe(F.col("of")) & F.col("open"), "left")
        found = F.col("edge").isNotNull()
        state = stored(joined.select(
            "s", "source_size", "target", "passes", F.when(found, left).otherwise(F.col("rest")).alias("rest"),
            F.when(found, F.col("edge") + 1).otherwise(F.col("start")).alias("start"),
            F.when(found, F.floor(left)).otherwise(F.col("cap")).alias("cap"),
            (found & ~fits & (left * NEAR > F.col("target"))).alias("open"),
            F.when(found, F.concat("spans", _span(F.col("start"), below, F.col("cap")))).otherwise(F.col("spans"))
            .alias("spans")), "mix-state")
    return _with_nearest(slim, state)


def _with_nearest(slim: DataFrame, state: DataFrame) -> DataFrame:
    """Add the one document, if any, with which a source comes nearer to its target."""
    free = (slim.where("size > 0").join(state.select("s", "rest", "spans"), F.col("source").eqNullSafe(F.col("s")))
            .where((F.col("size") < 2 * F.col("rest")) & ~_within())
            .groupBy("s", "hash", "rest").agg(F.sum("size").alias("words")))
    gap = F.abs(F.col("rest") - F.col("words"))
    best = (free.where(gap < F.col("rest")).groupBy(F.col("s").alias("of"))
            .agg(F.min(F.struct(gap.alias("gap"), "hash")).alias("one")))
    spans = F.when(F.col("one").isNull(), F.col("spans")).otherwise(
        F.concat("spans", _span(F.col("one.hash"), F.col("one.hash") + 1, F.lit(ANY_SIZE))))
    return (state.join(best, F.col("s").eqNullSafe(F.col("of")), "left")
            .select("s", "source_size", "target", "passes", spans.alias("spans")))


def _within():
    """Whether a document (hash, size) lies in one of its source's spans."""
    return F.exists("spans", lambda x: (F.col("hash") >= x["start"]) & (F.col("hash") < x["below"])
                    & (F.col("size") <= x["cap"]))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3),
             max_repeats: int = 3) -> tuple[DataFrame, DataFrame]:
    """Measured documents (doc_id, source, size, hash) and source thresholds."""
    slim = stored(docs.select("doc_id", "source", word_count().alias("size"),
                              sampling_hash().alias("hash")), "mix-sizes")
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, max_repeats), "mix-targets")
    return slim, stored(_thresholds(slim, targets), "mix-thresholds")


def _copies():
    return F.col("passes") + _within().cast("long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3),
                max_repeats: int = 3) -> DataFrame:
    """What the mix takes of every document.

    Returns doc_id, source, size (words), source_size, target (words that the
    mix takes from the source), copies (how often the document is taken) and
    taken (size times copies). A null text has no words. Null is a source of
    its own. Repeated rows are taken or left together. An empty table gives
    no rows; other columns of ``docs`` are ignored.
    """
    slim, thresholds = plan_mix(docs, weights, max_repeats)
    return (slim.join(thresholds, F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "source", "size", "source_size", "target",
                    _copies().alias("copies"), (F.col("size") * _copies()).alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3),
                    max_repeats: int = 3) -> DataFrame:
    """The rows of the mix: each document as often as the mix takes it.

    Columns are those of ``docs``, which may have any names. Null texts and
    sources, repeated rows and empty tables count as in ``mix_sources``.
    """
    _, thresholds = plan_mix(docs, weights, max_repeats)
    names = docs.columns
    packed = docs.select(F.struct(*names).alias("row"), F.col("source").alias("source"),
                         word_count().alias("size"), sampling_hash().alias("hash"))
    return (packed.join(thresholds, F.col("source").eqNullSafe(F.col("s")))
            .where(_copies() > 0)
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), _copies())).alias("copy"))
            .select("row.*"))
