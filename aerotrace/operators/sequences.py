"""Running totals along each key's ordered rows, balanced under skew.

A window partitioned by passenger puts all of one passenger's rows in one
task. When one passenger holds a large share of the table, that task holds
the same share. Instead, rows are range-partitioned on (key, order): Spark
samples the sort key to cut the table into ordered ranges of similar size,
so a large key spans several ranges. Unless their number is given, a larger
table gets more ranges, not larger ones. Each range computes its
local running totals; a small table of per-(range, key) totals then gives
every range the totals of the earlier ranges of the same key.

Work per task is bounded by one range, whatever the skew. The per-(range,
key) table has at most one row per key plus one per range boundary.

The range-partitioned rows are checkpointed to the shared checkpoint folder
before they branch into local totals and range offsets. Range bounds come
from sampling, and each plan that repeats the exchange samples afresh, so
without the checkpoint the two branches could disagree on the range of a
row. The checkpoint also cuts the lineage: a lost executor recomputes from
the written ranges, not from the source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.session import ensure_context_checkpoint_dir


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_ranges(df: DataFrame, key: str, order: Sequence[str], num_ranges: int | None = None) -> DataFrame:
    """``df`` cut into ranges of (key, order), nulls first, numbered in that order by ``_range``; written at once.

    Without ``num_ranges`` Spark cuts many and merges small neighbours.
    """
    ensure_context_checkpoint_dir(df.sparkSession)
    sort_key = [F.col(c).asc_nulls_first() for c in (key, *order)]
    ranged = df.repartitionByRange(num_ranges, *sort_key) if num_ranges else df.repartitionByRange(*sort_key)
    return ranged.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)


def ordered_prefix_sums(df: DataFrame, key: str, order: Sequence[str],
                        sums: Mapping[str, Column | str],
                        num_ranges: int | None = None) -> DataFrame:
    """Add exclusive running totals per ``key`` in ``order`` (nulls first).

    For each ``name -> expr`` in ``sums`` the output gains ``name``: the sum
    of ``expr`` over the rows of the same key that sort strictly earlier.
    Rows must be unique in (key, *order), which makes the order total.
    """
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    tmp = {name: f"_w_{name}" for name in sums}
    weighted = df.select("*", *[_as_col(e).alias(tmp[n]) for n, e in sums.items()])
    ranged = in_ranges(weighted, key, order, num_ranges)

    earlier = (Window.partitionBy("_range", key).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.select(
        "*", *[F.coalesce(F.sum(tmp[n]).over(earlier), F.lit(0)).alias(f"_l_{n}")
               for n in sums])

    totals = ranged.groupBy("_range", key).agg(
        *[F.sum(tmp[n]).alias(f"_t_{n}") for n in sums])
    before = (Window.partitionBy(key).orderBy("_range")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        "_range", key,
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}")
          for n in sums])

    joined = local.join(offsets, ["_range", key], "inner")
    result = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_l_{n}") + F.col(f"_o_{n}")).alias(n) for n in sums])
    return result
