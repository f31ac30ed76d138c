"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least c are at most epsilon = sqrt(2 - 2c)
apart. The vectors are turned to their principal axes and sorted by the cells
of a grid of width epsilon on the leading ones. The sorted sequence is cut
into intervals, which form a tree. Pairs of intervals are joined recursively
from the top of the tree: a pair whose bounding boxes are more than epsilon
apart is skipped with all that lies below it. What is left are pairs of short
intervals whose vectors are compared exactly.

Equal vectors are joined as one, with a count. A pair of intervals returns the
number of links of each vector and the links that connect the related ones,
never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.llm.components import components, lowest_linked
from aerotrace.llm.storage import stored
from aerotrace.llm.vectors import finite, matrix

#: Vectors that the principal axes are fitted on; they only steer the order.
SAMPLE = 10_000
GRID_AXES = 4
BOX_AXES = 8
INTERVAL = 512
FAN_OUT = 8
BOX = [f"{side}{i}" for side in ("low", "high") for i in range(BOX_AXES)]


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _principal_axes(vectors: DataFrame, count: int) -> dict[int, np.ndarray]:
    """Leading principal axes for each vector length, from a bounded sample."""
    share = min(1.0, SAMPLE / max(count, 1))
    picked = (vectors.where(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < share * (1 << 20))
              .select("width", "embedding").limit(2 * SAMPLE).toArrow())
    axes = {}
    for width in picked.column("width").unique().to_pylist():
        rows = _unit(matrix(picked.filter(pa.compute.equal(picked.column("width"), width)).column("embedding")))
        _, turned = np.linalg.eigh(np.atleast_2d(np.cov(rows.T, bias=True)))
        axes[width] = turned[:, ::-1][:, :BOX_AXES]
    return axes


def _places(batches: Iterator[pa.RecordBatch], axes: dict[int, np.ndarray],
            epsilon: float) -> Iterator[pa.RecordBatch]:
    """Add the grid cells and the coordinates on the leading axes."""
    for batch in batches:
        cells, points = np.zeros((len(batch), GRID_AXES), np.int32), np.zeros((len(batch), BOX_AXES))
        widths = batch.column("width").to_numpy()
        for width in np.unique(widths).tolist():
            at = np.flatnonzero(widths == width)
            if width in axes:
                rows = _unit(matrix(batch.column("embedding").take(pa.array(at)))) @ axes[width]
                points[at, :rows.shape[1]] = rows
        cells[:] = np.floor(points[:, :GRID_AXES] / epsilon)
        yield pa.record_batch([*batch.columns, *(pa.array(cells[:, i].copy()) for i in range(GRID_AXES)),
                               pa.FixedSizeListArray.from_arrays(pa.array(points.ravel()), BOX_AXES)
                               .cast(pa.list_(pa.float64()))],
                              [*batch.schema.names, *(f"cell{i}" for i in range(GRID_AXES)), "point"])


def _intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each sorted run of one label and width into intervals with bounding boxes."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        label, width = (table.column(n).to_numpy() for n in ("label", "width"))
        edges = [0, *(np.flatnonzero((label[1:] != label[:-1]) | (width[1:] != width[:-1])) + 1).tolist(), len(table)]
        for begin, end in zip(edges, edges[1:]):
            for a in range(begin, end, INTERVAL):
                part = table.slice(a, min(INTERVAL, end - a))
                points = matrix(part.column("point"))
                first = part.slice(0, 1)
                yield pa.record_batch(
                    [pa.array([int(label[a])]), pa.array([int(width[a])]),
                     *(first.column(f"cell{i}").combine_chunks() for i in range(GRID_AXES)),
                     *(pa.array([float(x)]) for x in (*points.min(axis=0), *points.max(axis=0))),
                     pa.array([part.column("node").to_pylist()], pa.list_(pa.int64())),
                     pa.array([part.column("copies").to_pylist()], pa.list_(pa.int64())),
                     pa.array([_unit(matrix(part.column("embedding"))).tobytes()])],
                    ["label", "width", *(f"cell{i}" for i in range(GRID_AXES)), *BOX, "nodes", "copies", "rows"])


def _near(epsilon: float):
    """Whether two boxes, with columns a_ and b_, may hold vectors within epsilon."""
    gaps = [F.greatest(F.col(f"a_low{i}") - F.col(f"b_high{i}"), F.col(f"b_low{i}") - F.col(f"a_high{i}"),
                       F.lit(0.0)) for i in range(BOX_AXES)]
    return sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]) <= (epsilon * (1 + 1e-9)) ** 2 + 1e-12


def _interval_pairs(boxes: DataFrame, epsilon: float) -> DataFrame:
    """Pairs (a <= b) of numbered intervals of one group that may hold links."""
    most = boxes.agg(F.max("number")).first()[0]
    if most is None:
        most = 0
    depth = max(0, math.ceil(math.log(most + 1, FAN_OUT))) if most else 0
    pairs = None
    for level in range(depth, -1, -1):
        tree = (boxes.withColumn("at", F.floor(F.col("number") / FAN_OUT ** level).cast("long"))
                .groupBy("label", "width", "at")
                .agg(*[(F.min if c.startswith("low") else F.max)(c).alias(c) for c in BOX]))
        a = tree.select("label", "width", F.col("at").alias("a"), *[F.col(c).alias(f"a_{c}") for c in BOX])
        b = tree.select("label", "width", F.col("at").alias("b"), *[F.col(c).alias(f"b_{c}") for c in BOX])
        if pairs is None:
            pairs = a.select("label", "width", "a", F.col("a").alias("b"))
        else:
            below = F.sequence(F.lit(0), F.lit(FAN_OUT - 1))
            pairs = (pairs.withColumn("i", F.explode(below)).withColumn("j", F.explode(below))
                     .select("label", "width", (F.col("a") * FAN_OUT + F.col("i")).alias("a"),
                             (F.col("b") * FAN_OUT + F.col("j")).alias("b")).where("a <= b"))
        pairs = (pairs.join(a, ["label", "width", "a"]).join(b, ["label", "width", "b"])
                 .where(_near(epsilon)).select("label", "width", "a", "b"))
    return pairs


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links within a pair of intervals: for each related vector, how many and its lowest relative."""
    for batch in batches:
        for row in range(len(batch)):
            one = {n: batch.column(n)[row] for n in batch.schema.names}
            same = one["a"].as_py() == one["b"].as_py()
            width = one["width"].as_py()
            rows = [np.frombuffer(one[f"{s}_rows"].as_buffer()).reshape(-1, width) for s in "ab"]
            nodes = [one[f"{s}_nodes"].values.to_numpy() for s in "ab"]
            copies = [one[f"{s}_copies"].values.to_numpy() for s in "ab"]
            linked = rows[0] @ rows[1].T >= least
            if same:
                np.fill_diagonal(linked, False)
                node, number = nodes[0], linked @ copies[0]
                left, right = np.nonzero(np.triu(linked))
            else:
                node = np.concatenate(nodes)
                number = np.concatenate((linked @ copies[1], linked.T @ copies[0]))
                left, right = np.nonzero(linked)
                right = right + len(nodes[0])
            low = lowest_linked(len(node), left, right)
            some = number > 0
            if some.any():
                yield pa.record_batch([pa.array(node[some]), pa.array(number[some].astype(np.int64)),
                                       pa.array(node[low[some]])], ["node", "links", "other"])


def link_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector.

    Vectors are linked if their labels are equal and not null and their cosine
    (in doubles) is at least ``least_cosine``, above 0. n_links counts the
    other rows linked directly, component_id is the smallest vec_id that links
    reach, and kept tells whether that is the row's own. Vectors that are null,
    empty, zero or hold null or non-finite components are linked with nothing,
    nor are vectors of different lengths or rows without vec_id. Rows that
    share a vec_id belong to one component. Every row gives one row.
    """
    epsilon = math.sqrt(2 - 2 * least_cosine)
    usable = finite() & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    same = stored(vectors.where(usable)
                  .groupBy(F.col("label").cast("long").alias("label"), F.size("embedding").alias("width"), "embedding")
                  .agg(F.min("vec_id").cast("long").alias("first_id"), F.count("*").alias("copies"))
                  .withColumn("node", F.monotonically_increasing_id()), "vectors")
    axes = _principal_axes(same, same.count())
    cells = [f"cell{i}" for i in range(GRID_AXES)]
    placed = (same.select("label", "width", "node", "copies", "embedding")
              .mapInArrow(lambda batches: _places(batches, axes, epsilon),
                          "label long, width int, node long, copies long, "
                          f"embedding {same.schema['embedding'].dataType.simpleString()}, "
                          + ", ".join(f"{c} int" for c in cells) + ", point array<double>"))
    cut = (placed.repartitionByRange("label", "width", *cells, "node")
           .sortWithinPartitions("label", "width", *cells, "node")
           .mapInArrow(_intervals, "label long, width long, " + ", ".join(f"{c} int" for c in cells) + ", "
                       + ", ".join(f"{b} double" for b in BOX) + ", nodes array<long>, copies array<long>, rows binary"))
    cut = stored(cut, "vector-intervals")
    order = Window.partitionBy("label", "width").orderBy(*cells, F.element_at("nodes", 1))
    numbered = stored(cut.select("label", "width", *BOX, F.element_at("nodes", 1).alias("first"),
                                 (F.row_number().over(order) - 1).cast("long").alias("number")), "vector-boxes")
    pairs = _interval_pairs(numbered, epsilon)
    whole = cut.withColumn("first", F.element_at("nodes", 1)).join(numbered.select("first", "number"), "first")
    a, b = (whole.select("label", "width", F.col("number").alias(s),
                         *[F.col(c).alias(f"{s}_{c}") for c in ("nodes", "copies", "rows")]) for s in "ab")
    found = stored(pairs.join(a, ["label", "width", "a"]).join(b, ["label", "width", "b"])
                   .mapInArrow(lambda batches: _compare(batches, least_cosine),
                               "node long, links long, other long"), "vector-links")

    ids = same.select("node", "first_id")
    direct = found.groupBy("node").agg(F.sum("links").alias("links"))
    edges = (found.select("node", "other").where("node != other").distinct().join(ids, "node")
             .join(ids.select(F.col("node").alias("other"), F.col("first_id").alias("b")), "other")
             .select(F.col("first_id").alias("a"), "b"))
    # Rows that share a vec_id tie their groups of equal vectors together.
    ties = (vectors.where(usable).groupBy("vec_id").agg(F.count("*").alias("n")).where("n > 1").select("vec_id"))
    tied = (vectors.where(usable).join(ties, "vec_id")
            .select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
            .join(same, ["label", "embedding"]).select(F.col("vec_id").cast("long").alias("a"), F.col("first_id").alias("b")))
    reached = components(edges.unionByName(tied))
    groups = stored(same.join(direct, "node", "left")
                    .join(reached.withColumnRenamed("node", "first_id"), "first_id", "left")
                    .select(F.col("label").alias("l"), F.col("embedding").alias("e"),
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "first_id").alias("component_id")), "vector-groups")
    own = vectors.select("vec_id", F.when(usable, F.col("label").cast("long")).alias("label"), "embedding")
    return (own.join(groups, (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", F.col("vec_id").cast("long")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
