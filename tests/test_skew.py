"""One passenger with most of the rows is spread over tasks, and long chains end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from aerotrace.session import keep_tasks_small, split_skewed_joins

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def large_register(spark):
    """Settings under which small test tables behave like large ones."""
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    split_skewed_joins(spark)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up legs, two thirds of them of passenger 0."""
    legs = spark.range(150_000, numPartitions=8).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 5000).alias("passenger_id"),
        (F.col("id") % 40_000).alias("flight_id"), F.lit("uk").alias("origin"), F.lit("fr").alias("destination"),
        F.lit("2017-03-01").alias("flight_date"))
    people = spark.range(5000).select(F.col("id").alias("passenger_id"), F.lit("A").alias("first_name"),
                                      F.lit("B").alias("last_name"))
    return legs, people


def test_tasks_stay_small_with_few_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    keep_tasks_small(session)
    counts = session.range(3_000_000).groupBy("id").count()
    tasks = counts.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("n"))
    assert tasks.agg(F.max("n")).first()[0] < 1_000_000


def test_tasks_that_read_a_large_file_stay_small(spark, tmp_path):
    (spark.range(4_000_000).select(F.xxhash64("id").alias("n")).coalesce(1)
     .write.option("parquet.block.size", 1 << 20).parquet(f"{tmp_path}/large"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    keep_tasks_small(session)
    tasks = session.read.parquet(f"{tmp_path}/large").groupBy(F.spark_partition_id().alias("task")).count()
    assert tasks.agg(F.max("count")).first()[0] < 3_000_000


def test_partition_sizes_of_a_session_are_kept(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    keep_tasks_small(session)
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "32k"
