"""Itineraries: each passenger's countries in travel order, and runs away
from home.

Travel order is (day, flight id, origin, destination), nulls first, and each
booking adds its origin, then its destination, skipping missing countries.
Legs need not connect; both ends count.

Nothing here gathers a passenger's itinerary into one row. Identical bookings
are first counted into blocks; running totals over the blocks
(``ordered_prefix_sums``) give each block its first position and the number
of home visits before it; blocks then expand into numbered visits. A trip is
the set of non-home visits sharing the same count of earlier home visits, so
every run measure is an ordinary aggregation over (passenger, trip).

Route strings of ``travel_routes`` are single rows, so their helpers work on
the token array of each row with higher-order functions and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotrace import HOME_COUNTRY
from aerotrace.functions import clean_country, leg_day, trimmed
from aerotrace.operators.register import registered
from aerotrace.operators.sequences import ordered_prefix_sums

TRAVEL_ORDER = ["flight_day", "flight_id", "origin", "destination"]
MEASURES = ("distinct", "first_visit", "raw")


def _is(country: Column, home: str) -> Column:
    return F.coalesce(country == F.lit(home), F.lit(False)).cast("long")


def booking_blocks(legs: DataFrame, passengers: DataFrame, home: str = HOME_COUNTRY,
                   by_month: bool = False, by_day: bool = False) -> DataFrame:
    """Registered bookings with identical rows merged into one block.

    With ``by_month`` each calendar month stands alone: passenger_id is then
    the struct (passenger_id, year, month), and bookings without a day drop.
    With ``by_day`` it is the struct (passenger_id, flight_day).

    Per block: ``n`` copies, ``per_copy`` visits and ``home_per_copy`` home
    visits in one copy, and (after ordering) ``start`` visits and
    ``home_before`` home visits of the passenger before the block.
    """
    typed = legs.select(
        "passenger_id", "flight_id",
        clean_country("origin").alias("origin"),
        clean_country("destination").alias("destination"),
        leg_day(legs).alias("flight_day"))
    # Repeats merge on the whole booking, which no passenger skews, before the join.
    blocks = (registered(typed.groupBy("passenger_id", *TRAVEL_ORDER)
                         .agg(F.count(F.lit(1)).alias("n")), passengers)
              .withColumn("per_copy", F.col("origin").isNotNull().cast("long")
                          + F.col("destination").isNotNull().cast("long"))
              .withColumn("home_per_copy", _is(F.col("origin"), home)
                          + _is(F.col("destination"), home)))
    if by_month:
        blocks = blocks.where(F.col("flight_day").isNotNull()).withColumn("passenger_id", F.struct(
            "passenger_id", F.year("flight_day").alias("year"), F.month("flight_day").alias("month")))
    if by_day:
        blocks = blocks.withColumn("passenger_id", F.struct("passenger_id", "flight_day"))
    return ordered_prefix_sums(
        blocks, "passenger_id", TRAVEL_ORDER,
        {"start": F.col("n") * F.col("per_copy"),
         "home_before": F.col("n") * F.col("home_per_copy")})


def numbered_visits(legs: DataFrame, passengers: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Visits with ``pos`` (1, 2, ...) and ``trip_no``, the home visits before."""
    return expand_blocks(booking_blocks(legs, passengers, home), home)


def expand_blocks(blocks: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Turn ordered booking blocks into numbered visits.

    A block of n copies expands into n * per_copy rows; repeats of one
    booking are few, so the expansion is bounded by the rows it stands for.
    """
    blocks = blocks.where(F.col("per_copy") > 0)
    sides = F.filter(
        F.array(F.struct(F.lit(0).alias("side"), F.col("origin").alias("country")),
                F.struct(F.lit(1).alias("side"), F.col("destination").alias("country"))),
        lambda s: s["country"].isNotNull())
    origin_home = _is(F.col("origin"), home)
    expanded = (blocks
                .select("passenger_id", "start", "home_before", "per_copy",
                        "home_per_copy", origin_home.alias("origin_home"),
                        F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("copy"),
                        sides.alias("sides"))
                .select("*", F.posexplode("sides").alias("j", "visit")))
    pos = F.col("start") + F.col("copy") * F.col("per_copy") + F.col("j") + 1
    homes = (F.col("home_before") + F.col("copy") * F.col("home_per_copy")
             + F.when(F.col("j") == 1, F.col("origin_home")).otherwise(F.lit(0)))
    return expanded.select(
        "passenger_id", pos.alias("pos"), F.col("visit.country").alias("country"),
        homes.alias("trip_no"))


def visits(legs: DataFrame, passengers: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """(passenger_id, pos, country): every non-null country in travel order."""
    return numbered_visits(legs, passengers, home).select(
        "passenger_id", F.col("pos").cast("int").alias("pos"), "country")


def trips(legs: DataFrame, passengers: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """One row per maximal run of non-home visits.

    ``trip_no`` is the number of home visits before the run; runs before the
    first and after the last home visit count.
    """
    return _trips(numbered_visits(legs, passengers, home), home).select(
        "passenger_id", *[F.col(c).cast("int").alias(c) for c in ("trip_no", "n_visits", "n_countries")])


def trips_by_month(legs: DataFrame, passengers: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Trips away from home, each passenger's calendar month taken alone."""
    numbered = expand_blocks(booking_blocks(legs, passengers, home, by_month=True), home)
    return _trips(numbered, home).select("passenger_id.*", "trip_no", "n_visits", "n_countries")


def _trips(numbered: DataFrame, home: str) -> DataFrame:
    away = numbered.where(F.col("country") != home)
    return (away.groupBy("passenger_id", "trip_no")
            .agg(F.count(F.lit(1)).alias("n_visits"),
                 F.count_distinct("country").alias("n_countries")))


def first_visits(legs: DataFrame, passengers: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Every home visit and the first visit to each other country, in order.

    One aggregation over the numbered visits: the key is (passenger,
    country) for other countries, whose minimum position is the first
    visit, and (passenger, position) for home visits, so each of those is
    its own group and kept.
    """
    return _first_visits(numbered_visits(legs, passengers, home), home).select(
        "passenger_id", F.col("pos").cast("int").alias("pos"), "country",
        F.col("trip_no").cast("int").alias("trip_no"))


def _first_visits(numbered: DataFrame, home: str) -> DataFrame:
    home_pos = F.when(F.col("country") == home, F.col("pos"))
    return (numbered.groupBy("passenger_id", "country", home_pos.alias("home_pos"))
            .agg(F.min(F.struct("pos", "trip_no")).alias("f"))
            .select("passenger_id", "f.pos", "country", "f.trip_no"))


def longest_run(legs: DataFrame, passengers: DataFrame, measure: str = "distinct",
                home: str = HOME_COUNTRY) -> DataFrame:
    """Per passenger with a booking, the longest run away from ``home``.

    ``distinct``: most distinct countries in one trip (the question as asked).
    ``first_visit``: longest trip after dropping repeat visits across the
    whole history. ``raw``: longest trip, repeats included. A passenger who
    never leaves home gets 0.
    """
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}")
    blocks = booking_blocks(legs, passengers, home)
    numbered = expand_blocks(blocks, home)
    if measure == "first_visit":
        kept = _first_visits(numbered, home).where(F.col("country") != home)
        per_trip = (kept.groupBy("passenger_id", "trip_no")
                    .agg(F.count(F.lit(1)).alias("run")))
    else:
        run = "n_countries" if measure == "distinct" else "n_visits"
        per_trip = _trips(numbered, home).select("passenger_id", F.col(run).alias("run"))
    best = per_trip.groupBy("passenger_id").agg(F.max("run").alias("run"))
    flyers = registered(legs.select("passenger_id").distinct(), passengers)
    return (flyers.join(best, "passenger_id", "left")
            .select("passenger_id",
                    F.coalesce(F.col("run"), F.lit(0)).cast("bigint").alias("longest_run")))


# ---- stretches that can be joined ----------------------------------------

#: What the longest run needs to know of a stretch of visits. ``head`` has the
#: countries before its first home visit and ``tail`` those after its last; without
#: a home visit both have all. ``best`` is the longest run between two home visits.
STRETCH = "struct<home: boolean, head: array<string>, tail: array<string>, best: int>"


def day_stretches(legs: DataFrame, passengers: DataFrame | None, home: str = HOME_COUNTRY) -> DataFrame:
    """(passenger_id, flight_day, stretch) for every day with a booking, also a null day.

    A stretch holds each country twice at most, however many visits it covers.
    """
    visits_ = expand_blocks(booking_blocks(legs, passengers, home, by_day=True), home)
    at_home = F.col("country") == home
    runs = (visits_.groupBy("passenger_id", "trip_no")
            .agg(F.collect_set(F.when(~at_home, F.col("country"))).alias("away"), F.bool_or(at_home).alias("closed")))
    nowhere = F.array().cast("array<string>")
    closed = F.col("closed")
    found = (runs.groupBy("passenger_id")
             .agg(F.bool_or(closed).alias("home"), F.min_by("away", "trip_no").alias("head"),
                  F.max_by(F.when(closed, nowhere).otherwise(F.col("away")), F.col("trip_no")).alias("tail"),
                  F.coalesce(F.max(F.when(closed & (F.col("trip_no") > 0), F.size("away"))), F.lit(0)).alias("best"))
             .select(F.col("passenger_id.passenger_id").alias("p"), F.col("passenger_id.flight_day").alias("d"),
                     F.struct("home", "head", "tail", "best").cast(STRETCH).alias("stretch")))
    booked = registered(legs.select("passenger_id", leg_day(legs).alias("flight_day")).distinct(), passengers)
    empty = F.struct(F.lit(False), nowhere, nowhere, F.lit(0)).cast(STRETCH)
    same = (F.col("passenger_id") == F.col("p")) & F.col("flight_day").eqNullSafe(F.col("d"))
    return booked.join(found, same, "left").select("passenger_id", "flight_day", F.coalesce("stretch", empty).alias("stretch"))


def _follow(one: Column, next_one: Column) -> Column:
    """The stretch that two neighbouring ones make."""
    between = F.when(one["home"] & next_one["home"], F.size(F.array_union(one["tail"], next_one["head"]))).otherwise(0)
    return F.struct(
        (one["home"] | next_one["home"]).alias("home"),
        F.when(one["home"], one["head"]).otherwise(F.array_union(one["head"], next_one["head"])).alias("head"),
        F.when(next_one["home"], next_one["tail"]).otherwise(F.array_union(one["tail"], next_one["tail"])).alias("tail"),
        F.greatest(one["best"], next_one["best"], between).alias("best")).cast(STRETCH)


def longest_run_of_stretches(stretches: DataFrame) -> DataFrame:
    """Most distinct countries in one trip, from the stretches of a passenger's days.

    A passenger has one stretch a day, so the list that is joined up is bounded
    by the calendar.
    """
    start = F.struct(F.lit(False), F.array(), F.array(), F.lit(0)).cast(STRETCH)
    days = F.array_sort(F.collect_list(F.struct("flight_day", "stretch")))
    whole = F.aggregate("days", start, lambda done, day: _follow(done, day["stretch"]))
    return (stretches.groupBy("passenger_id").agg(days.alias("days")).select("passenger_id", whole.alias("s"))
            .select("passenger_id", F.greatest("s.best", F.size("s.head"), F.size("s.tail")).cast("bigint")
                    .alias("longest_run")))


def top_longest_runs(runs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` passengers with the longest runs, ties to the lower id."""
    return runs.orderBy(F.desc("longest_run"), F.asc("passenger_id")).limit(k)


# ---- route strings -------------------------------------------------------

def route_tokens(route: Column | str) -> Column:
    """Split at commas, trim each token, drop empty tokens; case kept."""
    col = F.col(route) if isinstance(route, str) else route
    return F.filter(F.transform(F.split(col, ",", -1), trimmed),
                    lambda t: t != "")


def visits_from_routes(routes: DataFrame) -> DataFrame:
    """One numbered row per kept token of each route string."""
    return (routes.where(F.col("route").isNotNull())
            .select("route_id", "passenger_id",
                    F.posexplode(route_tokens("route")).alias("p", "country"))
            .select("route_id", "passenger_id", (F.col("p") + 1).cast("int").alias("pos"),
                    "country"))


def _first_visit_tokens(tokens: Column, home: str) -> Column:
    """Home tokens and the first occurrence of every other token, in order."""
    return F.filter(tokens, lambda t, i: (t == F.lit(home))
                    | (F.array_position(tokens, t) == i + 1))


def _raw_run(tokens: Column, home: str) -> Column:
    init = F.struct(F.lit(0).alias("cur"), F.lit(0).alias("best"))

    def step(acc, t):
        cur = acc["cur"] + 1
        return F.when(t == F.lit(home), F.struct(F.lit(0).alias("cur"), acc["best"].alias("best"))) \
            .otherwise(F.struct(cur.alias("cur"), F.greatest(acc["best"], cur).alias("best")))
    return F.aggregate(tokens, init, step, lambda acc: acc["best"])


def _distinct_run(tokens: Column, home: str) -> Column:
    init = F.struct(F.array().cast("array<string>").alias("cur"), F.lit(0).alias("best"))

    def step(acc, t):
        grown = F.when(F.array_contains(acc["cur"], t), acc["cur"]) \
            .otherwise(F.concat(acc["cur"], F.array(t)))
        return F.when(t == F.lit(home),
                      F.struct(F.array().cast("array<string>").alias("cur"),
                               acc["best"].alias("best"))) \
            .otherwise(F.struct(grown.alias("cur"),
                                F.greatest(acc["best"], F.size(grown)).alias("best")))
    return F.aggregate(tokens, init, step, lambda acc: acc["best"])


def route_runs(routes: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """The three run measures of each route string."""
    tokens = route_tokens("route")
    return (routes.where(F.col("route").isNotNull())
            .select("route_id", tokens.alias("t"))
            .select("route_id",
                    _raw_run(F.col("t"), home).cast("bigint").alias("raw_run"),
                    _distinct_run(F.col("t"), home).cast("bigint").alias("distinct_run"),
                    _raw_run(_first_visit_tokens(F.col("t"), home), home)
                    .cast("bigint").alias("first_visit_run")))


def route_first_visits(routes: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Each route string with repeat visits to non-home countries removed."""
    return (routes.where(F.col("route").isNotNull())
            .select("route_id", route_tokens("route").alias("t"))
            # Kept apart from the filter below, which would split the route for every token.
            .select("route_id", F.array_join(_first_visit_tokens(F.col("t"), home), ",").alias("kept")))
