"""Running totals stay exact and spread a hot key over several ranges."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from aerotrace.operators.sequences import in_ranges, ordered_prefix_sums


def test_hot_key_spans_ranges_and_totals_match_a_window(spark):
    rng = random.Random(7)
    rows = [(0 if rng.random() < 0.9 else rng.randint(1, 30), i, rng.choice([None, 1, 2, 3]))
            for i in range(5000)]
    df = spark.createDataFrame(rows, "k BIGINT, o BIGINT, w BIGINT")
    got = ordered_prefix_sums(df, "k", ["o"], {"s": F.coalesce("w", F.lit(0))}, num_ranges=8)
    earlier = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("s", F.coalesce(F.sum(F.coalesce("w", F.lit(0))).over(earlier),
                                         F.lit(0)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hot_key_lands_in_several_ranges(spark):
    df = spark.createDataFrame([(0, i) for i in range(4000)] + [(1, 0)], "k BIGINT, o BIGINT")
    ranged = df.repartitionByRange(8, "k", "o").select("k", F.spark_partition_id().alias("r"))
    assert ranged.where("k = 0").select("r").distinct().count() > 1


def test_nulls_sort_first_in_order(spark):
    df = spark.createDataFrame([(1, None, 1), (1, 2, 1), (1, 1, 1)], "k BIGINT, o BIGINT, w BIGINT")
    got = {r.o: r.s for r in ordered_prefix_sums(df, "k", ["o"], {"s": "w"}).collect()}
    assert got == {None: 0, 1: 1, 2: 2}


def test_larger_tables_get_more_ranges(spark):
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "100",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
             "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    for name, value in sizes.items():
        spark.conf.set(name, value)
    try:
        few, many = (in_ranges(spark.range(n).select(F.lit(1).alias("k"), F.xxhash64("id").alias("o")), "k", ["o"])
                     .groupBy("_range").agg(F.count(F.lit(1)).alias("n"), F.min("o").alias("low"), F.max("o").alias("high"))
                     .orderBy("_range").collect() for n in (10_000, 100_000))
    finally:
        for name in sizes:
            spark.conf.unset(name)
    assert len(many) > 4 * len(few)
    assert max(r.n for r in many) < 2 * max(r.n for r in few)
    assert all(a.high < b.low for a, b in zip(many, many[1:]))
