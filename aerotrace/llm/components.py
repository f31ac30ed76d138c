"""Connected components of links, inside a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.llm.storage import stored


def lowest_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For the nodes 0 to ``size`` - 1, the lowest node that links reach."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(jumped := label[label], label):
            label = jumped
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label


def components(links: DataFrame) -> DataFrame:
    """Lowest node of every component: node, component.

    ``links`` has two BIGINT columns, a and b; a link may be repeated or
    given in both directions. Only nodes with a link to another node are
    returned.

    Rounds of two steps turn each component into a star around its lowest
    node: every node's higher neighbours move to the lowest node it knows,
    then its lower ones do. Lowest neighbours are found by aggregation, so a
    node with very many links is no burden to one task. The loop ends when a
    round changes nothing.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .where("hi > lo").distinct(), "links")
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
        seen = now
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        lowest = (both.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
                  .select("u", F.least("u", "m").alias("m")))
        raised = (both.join(lowest, F.col("hi") == F.col("u")).where("lo > hi")
                  .select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct())
        lowest = raised.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
        lowered = (raised.join(lowest, F.col("hi") == F.col("u"))
                   .select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")),
                                             F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo"))))
                           .alias("e"))
                   .select("e.*").where("hi > lo").distinct())
        edges = stored(lowered, "links")
