"""Top-k selection that stays balanced when a group is large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order``; all rows, sorted, when ``k`` is None.

    ``orderBy().limit()`` plans as a take-ordered operator that keeps k rows
    per task and merges them, so no task sorts the whole input.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, key_col: str, buckets: int = 64,
                    rank_col: str = "rank") -> DataFrame:
    """Ranks 1..k within each group by ``order`` (a total order).

    A group may hold most of the rows, so ranking happens in two rounds:
    first within (group, hash bucket of ``key_col``), keeping k rows per
    bucket, then over the at most ``k * buckets`` survivors of each group.
    Every global top-k row is in its bucket's top k, so the result is exact.
    """
    bucket = F.pmod(F.xxhash64(F.col(key_col)), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    survivors = (df.withColumn("_bucket", bucket)
                 .withColumn("_local_rank", F.row_number().over(local))
                 .where(F.col("_local_rank") <= k)
                 .drop("_bucket", "_local_rank"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(final))
            .where(F.col(rank_col) <= k))
