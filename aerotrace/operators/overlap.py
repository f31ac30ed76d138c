"""Pairs of passengers with several flights in common, without forming all pairs.

``shared_counts`` counts the flights that pairs share. Most passengers of a
flight never meet again, so passengers are not paired by flight but by every two
of their flights: those who share n flights meet n(n-1)/2 times, which gives n,
and those who share one do not meet. Passengers with very many flights would
have too many twos and are paired by flight.

``shared_flights`` finds the flights themselves. Two passengers who share at least N flights must share one that is rare for
both: put each passenger's n flights in one common order, rare ones first, and
their first n - N + 1 have a flight in common. Only these meet in the join.
A pair that meets is first judged by two fixed-size sketches of all its flights,
which bound from above how many they can share; almost all pairs without
enough in common fall there. The rest are counted exactly.

``new_meetings`` keeps the counts of ``shared_counts`` current while bookings arrive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.storage import stored

PAIR = ["passenger_1_id", "passenger_2_id"]

#: 64-bit words in a sketch. The more flights a passenger has, the more it takes to tell them apart.
SKETCH_WORDS = 4
#: Passengers with more flights meet on all of them, so that none is ordered in a single task.
MOST_ORDERED = 10_000
#: Passengers with more flights are paired by flight, not by every two flights.
MOST_IN_TWOS = 128
#: Pairs that a task gathers before it hands them on.
PAIRS_AT_ONCE = 500_000


def shared_counts(flights: DataFrame, least: int = 2, within: str | None = None) -> DataFrame:
    """Pairs that share at least ``least`` flights, two or more, with n_flights_together.

    ``flights`` has distinct rows (passenger_id, flight_id) and is read several
    times, so it is best a stored table. ``within`` names a further column of whole
    numbers, such as a month: then flights are counted for each of its values
    alone, and it is in the result.
    """
    if least < 2:
        raise ValueError("pairs that share a single flight do not meet here")
    by = [within] if within else []
    flights = flights.select("passenger_id", "flight_id", *by)
    who = ["passenger_id", *by]
    busy = stored(flights.groupBy(*who).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MOST_IN_TWOS)
                  .select(*who, F.lit(True).alias("busy")), "busy-passengers")

    own = (flights.join(busy, who, "left_anti").groupBy(*who)
           .agg(F.sort_array(F.collect_list("flight_id")).alias("own")).where(F.size("own") >= least))
    twos = (own.select(*who, "own", F.posexplode("own").alias("i", "first")).where(F.col("i") < F.size("own") - 1)
            .select("first", "passenger_id", (F.col(within) if within else F.lit(0)).cast("long").alias("within"),
                    F.slice("own", F.col("i") + 2, F.size("own")).alias("later"))
            .repartition("first").sortWithinPartitions("first"))
    met = twos.mapInArrow(_meetings, "passenger_1_id long, passenger_2_id long, within long")
    few = met.groupBy(*PAIR, "within").agg(flights_of_meetings(F.count(F.lit(1))).alias("n_flights_together"))
    few = few.withColumnRenamed("within", within) if within else few.drop("within")

    marked = flights.join(busy.withColumnRenamed("busy", "marked"), who, "left")
    many = meet_marked(marked, ["flight_id", *by]).groupBy(*PAIR, *by).agg(F.count(F.lit(1)).alias("n_flights_together"))
    return few.unionByName(many).where(F.col("n_flights_together") >= least)


def new_meetings(earlier: DataFrame, fresh: DataFrame) -> DataFrame:
    """How often pairs meet anew on two flights that both have, once ``fresh`` bookings follow the ``earlier`` ones.

    Both have distinct rows (passenger_id, flight_id) and none in common. Over all
    arrivals, a pair that shares n flights gets n(n-1)/2 ``meetings``, from which
    ``flights_of_meetings`` tells n. Only passengers of flights with a fresh
    booking can meet anew, and only by twos that such a flight is part of.
    """
    touched = stored(fresh.select("flight_id", F.lit(True).alias("touched")).distinct(), "touched-flights")
    on_board = earlier.join(touched, "flight_id", "left_semi").select("passenger_id")
    who = stored(on_board.union(fresh.select("passenger_id")).distinct(), "on-board")
    known = (earlier.join(who, "passenger_id", "left_semi").join(touched, "flight_id", "left")
             .select("passenger_id", "flight_id", F.lit(False).alias("fresh"), F.coalesce("touched", F.lit(False)).alias("touched")))
    flights = stored(known.unionByName(fresh.select("passenger_id", "flight_id", F.lit(True).alias("fresh"),
                                                    F.lit(True).alias("touched"))), "flights")
    busy = stored(flights.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MOST_IN_TWOS)
                  .select("passenger_id", F.lit(True).alias("marked")), "busy-passengers")

    own = (flights.join(busy, "passenger_id", "left_anti").groupBy("passenger_id")
           .agg(F.sort_array(F.collect_list(F.struct("flight_id", "fresh", "touched"))).alias("own")))
    later = F.filter(F.slice("own", F.col("i") + 2, F.size("own")), lambda f: F.col("one.touched") | f["touched"])
    twos = (own.select("passenger_id", "own", F.posexplode("own").alias("i", "one")).where(F.col("i") < F.size("own") - 1)
            .select("passenger_id", "one", later.alias("later")).where(F.size("later") > 0)
            .select(F.col("one.flight_id").alias("first"), "passenger_id", F.lit(0).cast("long").alias("within"),
                    F.col("later.flight_id").alias("later"),
                    F.transform("later", lambda f: F.col("one.fresh") | f["fresh"]).alias("fresh"))
            .repartition("first").sortWithinPartitions("first"))
    few = (twos.mapInArrow(_meetings, "passenger_1_id long, passenger_2_id long, within long")
           .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("meetings")))

    before = F.count_if(~F.col("fresh_m") & ~F.col("fresh_o"))
    n, old = F.col("n"), F.col("old")
    many = (meet_marked(flights.drop("touched").join(busy, "passenger_id", "left"), ["flight_id"])
            .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"), before.alias("old"))
            .select(*PAIR, ((n * (n - 1) - old * (old - 1)) / 2).cast("long").alias("meetings")))
    return few.unionByName(many.where(F.col("meetings") > 0))


def flights_of_meetings(meetings: Column) -> Column:
    """The number n of shared flights of a pair that met n(n-1)/2 times, at least once."""
    return F.round((1 + F.sqrt(1 + 8 * meetings)) / 2).cast("long")


def meet_marked(rows: DataFrame, join_cols: list[str]) -> DataFrame:
    """Pairs of passengers who share ``join_cols``, if the column ``marked`` is true for at least one of them.

    Further columns return with the ending _m for a marked member and _o for the other one.
    """
    one, other = (rows.select(*join_cols, *[F.col(c).alias(f"{c}_{side}") for c in rows.columns if c not in join_cols])
                  for side in "mo")
    m, o = F.col("passenger_id_m"), F.col("passenger_id_o")
    once = (m < o) | ((m > o) & ~F.coalesce(F.col("marked_o"), F.lit(False)))
    return (one.where("marked_m").join(other, join_cols).where(once)
            .withColumns({PAIR[0]: F.least(m, o), PAIR[1]: F.greatest(m, o)}))


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each pair once for every two flights that both have; rows come in the order of ``first``.

    With a column ``fresh``, a list like ``later``, only where it is true for one of the pair.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        first = batch["first"].to_numpy()
        end = int(np.searchsorted(first, first[-1]))  # the last flight may go on in the next batch
        if end or waiting and waiting[-1]["first"][-1].as_py() != first[0]:
            yield from _meetings_of_flights(pa.Table.from_batches([*waiting, batch.slice(0, end)]))
            waiting = []
        waiting.append(batch.slice(end))
    if waiting:
        yield from _meetings_of_flights(pa.Table.from_batches(waiting))


def _meetings_of_flights(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    rows = rows.combine_chunks()
    first, passenger, within = (rows[c].to_numpy() for c in ("first", "passenger_id", "within"))
    row = np.repeat(np.arange(len(first)), rows["later"].combine_chunks().value_lengths().to_numpy())
    second = rows["later"].combine_chunks().flatten().to_numpy()
    # Equal twos get equal keys and so lie together; unequal ones with equal keys are told apart below.
    key = (first[row].view("u8") * np.uint64(0x9E3779B97F4A7C15) ^ second.view("u8")) * np.uint64(0xC2B2AE3D27D4EB4F)
    order = np.argsort(key)
    key, row, second = key[order], row[order], second[order]
    fresh = (rows["fresh"].combine_chunks().flatten().to_numpy(zero_copy_only=False)[order] if "fresh" in rows.column_names
             else np.ones(len(key), bool))
    found, size, step = [], 0, 1
    at = np.flatnonzero(key[1:] == key[:-1])
    while len(at):
        a, b = row[at], row[at + step]
        same = ((first[a] == first[b]) & (second[at] == second[at + step]) & (within[a] == within[b])
                & (fresh[at] | fresh[at + step]))
        a, b = a[same], b[same]
        found.append((np.minimum(passenger[a], passenger[b]), np.maximum(passenger[a], passenger[b]), within[a]))
        size += len(a)
        if size > PAIRS_AT_ONCE:
            yield _batch(found)
            found, size = [], 0
        step += 1
        at = at[at + step < len(key)]
        at = at[key[at] == key[at + step]]
    if size:
        yield _batch(found)


def _batch(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], [*PAIR, "within"])


def _sketch() -> list[Column]:
    """Parity of the flights that fall on each of the sketch's bits.

    Flights of both passengers cancel out when two sketches are compared, so
    the bits that differ are at most the flights that only one of them has.
    """
    bit = F.pmod(F.xxhash64("flight_id"), F.lit(64 * SKETCH_WORDS)).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(64)))
    return [F.bit_xor(F.when(F.floor(bit / 64) == i, mark).otherwise(F.lit(0))).alias(f"w{i}")
            for i in range(SKETCH_WORDS)]


def rare_flights(flights: DataFrame, least: int) -> DataFrame:
    """The flights on which passengers who share ``least`` flights must meet.

    ``flights`` has distinct rows (passenger_id, flight_id). Adds n, the
    passenger's flights, and its sketch. Passengers with fewer than ``least``
    flights are in no such pair and have no rows.
    """
    sizes = stored(flights.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("n"), *_sketch())
                   .where(F.col("n") >= least), "flight-sketches")
    loads = flights.groupBy("flight_id").agg(F.count(F.lit(1)).alias("load"))
    counted = flights.join(sizes, "passenger_id").join(loads, "flight_id")
    order = Window.partitionBy("passenger_id").orderBy("load", "flight_id")
    few = (counted.where(F.col("n") <= MOST_ORDERED).withColumn("place", F.row_number().over(order))
           .where(F.col("place") <= F.col("n") - least + 1).drop("place"))
    return few.unionByName(counted.where(F.col("n") > MOST_ORDERED)).drop("load")


def candidate_pairs(rare: DataFrame, least: int) -> DataFrame:
    """Pairs that meet on a rare flight and may share ``least``: fewer, other (by number of flights)."""
    words = [f"w{i}" for i in range(SKETCH_WORDS)]
    left, right = (rare.select("flight_id", *[F.col(c).alias(f"{c}_{side}") for c in ("passenger_id", "n", *words)])
                   for side in (1, 2))
    apart = sum((F.bit_count(F.col(f"{w}_1").bitwiseXOR(F.col(f"{w}_2"))) for w in words), F.lit(0))
    met = (left.join(right, "flight_id").where(F.col("passenger_id_1") < F.col("passenger_id_2"))
           .where(F.col("n_1") + F.col("n_2") - apart >= 2 * least))
    first_has_fewer = F.col("n_1") <= F.col("n_2")
    return met.select(F.when(first_has_fewer, F.col("passenger_id_1")).otherwise(F.col("passenger_id_2")).alias("fewer"),
                      F.when(first_has_fewer, F.col("passenger_id_2")).otherwise(F.col("passenger_id_1")).alias("other")
                      ).distinct()


def shared_flights(flights: DataFrame, least: int) -> DataFrame:
    """Every flight shared by a candidate pair, with the columns of both members.

    ``flights`` has distinct rows (passenger_id, flight_id) and any further
    columns, which return with the endings _1 and _2. All pairs that share at
    least ``least`` flights are there, with all of these; some others may be.
    """
    flights = stored(flights, "dated-flights")
    pairs = stored(candidate_pairs(rare_flights(flights.select("passenger_id", "flight_id"), least), least), "candidates")
    return flights_of(pairs, flights)


def by_fewer(pairs: DataFrame, flights: DataFrame) -> DataFrame:
    """The pairs as (fewer, other), so that a passenger with very many flights comes second."""
    busy = stored(flights.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MOST_IN_TWOS), "busy")
    for p in PAIR:
        pairs = pairs.join(busy.select(F.col("passenger_id").alias(p), F.col("n").alias(f"n_{p}")), p, "left")
    in_order = F.coalesce(f"n_{PAIR[0]}", F.lit(0)) <= F.coalesce(f"n_{PAIR[1]}", F.lit(0))
    return pairs.select(F.when(in_order, F.col(PAIR[0])).otherwise(F.col(PAIR[1])).alias("fewer"),
                        F.when(in_order, F.col(PAIR[1])).otherwise(F.col(PAIR[0])).alias("other"))


def flights_of(pairs: DataFrame, flights: DataFrame) -> DataFrame:
    """Every flight that the members of each pair (fewer, other) share, in the shape of ``shared_flights``.

    It costs a row for each flight of ``fewer``.
    """
    further = [c for c in flights.columns if c not in ("passenger_id", "flight_id")]
    one = flights.select(F.col("passenger_id").alias("fewer"), "flight_id", *[F.col(c).alias(f"{c}_f") for c in further])
    two = flights.select(F.col("passenger_id").alias("other"), "flight_id", *[F.col(c).alias(f"{c}_o") for c in further])
    both = pairs.join(one, "fewer").join(two, ["other", "flight_id"])
    first = F.col("fewer") < F.col("other")
    return both.select(
        F.least("fewer", "other").alias(PAIR[0]), F.greatest("fewer", "other").alias(PAIR[1]), "flight_id",
        *[F.when(first if side == 1 else ~first, F.col(f"{c}_f")).otherwise(F.col(f"{c}_o")).alias(f"{c}_{side}")
          for c in further for side in (1, 2)])
