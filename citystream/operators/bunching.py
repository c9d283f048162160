"""Bus bunching: two buses of one route close together for five minutes.

Per route, readings are applied in (event_time, seq, msg_partition) order and
each one replaces its bus's latest position; every pair containing that bus
is then evaluated against the other bus's latest position.

``bunching`` passes over each route's readings once, in time order, and keeps
only the latest positions and the pairs that are close (``operators/fleet.py``).
The buses of a busy route are split into classes, and every pair of classes is
a group of its own.  So what is shuffled are readings, never pairs.

The functions before ``by_class_pair`` show single pairs step by step: their
evaluations, deadlines and outcomes.  They hold a row for each pair and hour,
which suits a few buses rather than a fleet.

Candidate pairs
    A pair can only alert if it has two readings within 200 m and 90 s of
    each other (the two positions at a firing deadline).  Such readings share
    a cell of space and time.  Only cells that hold several buses go on, and
    only distinct (cell, bus) rows are joined, never readings.

Hours worth evaluating
    A candidate pair is evaluated only in hours in which some known position
    of one bus (its last one from before the hour included) lies near one of
    the other's.  In any other hour all evaluations are far, and one far row
    at the first report after a near hour stands for them.  So a reading is
    compared with the buses around it at that time, not with every bus its
    own ever met, and one task orders the readings of two buses in one hour.

Bunching state
    A pair's evaluations split into runs of close evaluations separated by
    far ones.  In a run, the first evaluation arms a deadline
    D = time + 300 s.  D fires if the run is still going (no far evaluation at
    or before D); it alerts when the older position at firing is at most 90 s
    before D, otherwise the next evaluation after D re-arms.  So a run has at
    most one alert, at the end of a chain of stale deadlines.  For every
    evaluation the outcome of arming it is precomputed with an as-of lookup
    (the last evaluation at or before its deadline).  The chains are then
    shortened by pointer doubling: every round halves the steps left, so a day
    of stale deadlines takes a handful of rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citystream.functions.geo import EARTH_RADIUS_METRES, haversine_metres
from citystream.operators.fleet import Entries, Fleet
from citystream.operators.scan import MAX, SUM, running, time_chunk
from citystream.sources.staging import Steps

CLOSE_METRES = 200.0
HOLD_MILLIS = 300_000
FRESH_MILLIS = 90_000
DURATION_SECONDS = 300
HOUR_MILLIS = 3_600_000
ROUTE_ORDER = ["t_ms", "seq", "msg_partition"]
PAIR_KEYS = ["route_id", "bus_id_1", "bus_id_2"]
#: Buses of one cell that a single task pairs with all others there.
CROWD = 100
#: A route's buses are split into classes of about this many buses, and readings, at most.
BUSES_PER_CLASS, READINGS_PER_CLASS = 2_000, 2_000_000

ALERT, STALE, CANCEL = "alert", "stale", "cancel"


def route_readings(buses: DataFrame) -> DataFrame:
    """Clean readings with bus and route, times in whole milliseconds."""
    return (buses.where(F.col("bus_id").isNotNull() & F.col("route_id").isNotNull())
            .select("route_id", "bus_id", "msg_partition", "seq", "lat", "lon",
                    F.unix_millis("event_time").alias("t_ms")))


def _surface(lat: Column, lon: Column) -> list[Column]:
    """Metres along three axes; two points are never further apart here than along the ground."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [F.lit(EARTH_RADIUS_METRES) * axis
            for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def candidate_pairs(readings: DataFrame, radius_metres: float = CLOSE_METRES,
                    window_millis: int = FRESH_MILLIS, crowd: int = CROWD) -> DataFrame:
    """Pairs of buses on one route with readings within ``radius_metres`` and ``window_millis``.

    Pairs without such readings can never alert, so this filter is exact for
    the alerts.  Cells are twice as wide as the reach on every axis.  A
    reading counts in its own cell and, if it lies within reach of the lower
    border, in the cell below, so two readings within reach share a cell.

    Buses parked at a depot, or all reporting (0, 0), crowd one cell.  Its
    pairs are made in several tasks: one side is split by a hash of the bus,
    the other copied to each part.
    """
    cells = readings.select("route_id", "bus_id", *[
        F.array_distinct(F.array(F.floor(value / (2 * reach)), F.floor((value - reach) / (2 * reach)))).alias(name)
        for name, value, reach in zip("xyzt", [*_surface(F.col("lat"), F.col("lon")), F.col("t_ms")],
                                      [radius_metres + 1] * 3 + [window_millis + 1])])
    for axis in "xyzt":
        cells = cells.withColumn(axis, F.explode(axis))
    cell = ["route_id", *"xyzt"]
    shared = (cells.groupBy(*cell).agg(F.collect_set("bus_id").alias("buses")).where(F.size("buses") > 1)
              .select(*cell, F.ceil(F.size("buses") / crowd).cast("int").alias("parts"),
                      F.explode("buses").alias("bus_id")))
    copied = shared.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    split = shared.select(*cell, F.col("bus_id").alias("other_id"),
                          F.pmod(F.xxhash64("bus_id"), "parts").cast("int").alias("part"))
    return (copied.join(split, [*cell, "part"]).where(F.col("bus_id") < F.col("other_id"))
            .select("route_id", F.col("bus_id").alias("bus_id_1"), F.col("other_id").alias("bus_id_2")).distinct())


_CELL_SPAN = 1 << 20
_NEIGHBOURS = [(x * _CELL_SPAN + y) * _CELL_SPAN + z for x, y, z in product((-1, 0, 1), repeat=3)]


def _cell_id(lat: Column, lon: Column, radius_metres: float) -> Column:
    """One number per cell of space, such that neighbouring cells differ by ``_NEIGHBOURS``."""
    x, y, z = [F.floor(axis / (radius_metres + 1)).cast("bigint") for axis in _surface(lat, lon)]
    return (x * _CELL_SPAN + y) * _CELL_SPAN + z


def pair_hours(readings: DataFrame, pairs: DataFrame, radius_metres: float = CLOSE_METRES) -> DataFrame:
    """For each pair and hour in which one of its buses reports: what is known, and whether they can be close.

    Columns: pair keys, hour, before_1 and before_2 (last positions from
    earlier hours), first_1 and first_2 (first report in the hour), near and
    was_near (the same for the pair's hour before this one).
    """
    position = F.struct(*ROUTE_ORDER, "lat", "lon")
    hours = (readings.withColumn("hour", time_chunk(F.col("t_ms"), HOUR_MILLIS)).groupBy("route_id", "bus_id", "hour")
             .agg(F.max(position).alias("last"), F.min("t_ms").alias("first"),
                  F.collect_set(_cell_id(F.col("lat"), F.col("lon"), radius_metres)).alias("cells")))
    sides = pairs.select(*PAIR_KEYS, F.posexplode(F.array("bus_id_1", "bus_id_2")).alias("side", "bus_id"))
    both = hours.join(sides, ["route_id", "bus_id"]).groupBy(*PAIR_KEYS, "hour").agg(*[
        F.max(F.when(F.col("side") == side - 1, F.col(name))).alias(f"{name}_{side}")
        for side in (1, 2) for name in ("last", "first", "cells")])
    in_order = Window.partitionBy(*PAIR_KEYS).orderBy("hour")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    known = both.select("*", *[F.last(f"last_{side}", ignorenulls=True).over(earlier).alias(f"before_{side}")
                               for side in (1, 2)])

    def places(side: int) -> Column:
        before = F.col(f"before_{side}")
        held = F.array_compact(F.array(_cell_id(before["lat"], before["lon"], radius_metres)))
        return F.concat(F.coalesce(F.col(f"cells_{side}"), F.array().cast("array<bigint>")), held)

    around = F.flatten(F.transform(places(2), lambda c: F.array(*[c + step for step in _NEIGHBOURS])))
    marked = known.withColumn("near", F.arrays_overlap(places(1), around))
    return marked.select(*PAIR_KEYS, "hour", "before_1", "before_2", "first_1", "first_2", "near",
                         F.coalesce(F.lag("near").over(in_order), F.lit(False)).alias("was_near"))


def pair_evaluations(readings: DataFrame, hours: DataFrame) -> DataFrame:
    """The evaluations of each pair in its near hours, and one far row where a near hour is left.

    Columns: pair keys, t_ms, seq and msg_partition of the reading, other_t_ms
    (time of the other bus's position) and distance_metres.
    """
    sides = hours.where("near").select(*PAIR_KEYS, "hour", F.inline(F.array(
        F.struct(F.lit(1).alias("side"), F.col("bus_id_1").alias("bus_id"), F.col("before_2").alias("before")),
        F.struct(F.lit(2).alias("side"), F.col("bus_id_2").alias("bus_id"), F.col("before_1").alias("before")))))
    rows = (readings.withColumn("hour", time_chunk(F.col("t_ms"), HOUR_MILLIS))
            .join(sides, ["route_id", "bus_id", "hour"]))
    position = F.struct(*ROUTE_ORDER, "lat", "lon")
    so_far = Window.partitionBy(*PAIR_KEYS, "hour").orderBy(*ROUTE_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    latest = [F.max(F.when(F.col("side") == side, position)).over(so_far) for side in (1, 2)]
    other = F.greatest("before", F.when(F.col("side") == 1, latest[1]).otherwise(latest[0]))
    near = (rows.withColumn("other", other).where(F.col("other").isNotNull())
            .select(*PAIR_KEYS, *ROUTE_ORDER, F.col("other.t_ms").alias("other_t_ms"),
                    haversine_metres(F.col("lat"), F.col("lon"), F.col("other.lat"), F.col("other.lon"))
                    .alias("distance_metres")))
    left_at = F.least("first_1", "first_2")
    parted = (hours.where(~F.col("near") & F.col("was_near") & F.col("before_1").isNotNull()
                          & F.col("before_2").isNotNull())
              .select(*PAIR_KEYS, left_at.alias("t_ms"), F.lit(0).cast("bigint").alias("seq"),
                      F.lit(0).alias("msg_partition"), left_at.alias("other_t_ms"),
                      F.lit(float("inf")).alias("distance_metres")))
    return near.unionByName(parted)


def arming_outcomes(evals: DataFrame, steps: Steps, close_metres: float = CLOSE_METRES, hold_millis: int = HOLD_MILLIS,
                    fresh_millis: int = FRESH_MILLIS, chunk_millis: int = 3_600_000) -> DataFrame:
    """For every close evaluation: what happens if it arms the pair.

    Evaluations are numbered per pair (``g``) and a run is identified by the
    number of far evaluations before it.  Columns: pair keys, run_id, g,
    is_start (first evaluation of its run), deadline_ms, outcome (alert,
    stale or cancel), next_g (the evaluation that re-arms after a stale
    deadline, if any) and the distance at firing.
    """
    rows = (evals.withColumn("_far", F.col("distance_metres") > F.lit(close_metres))
            .withColumn("_chunk", time_chunk(F.col("t_ms"), chunk_millis)))
    counted = running(rows, PAIR_KEYS, "_chunk", ROUTE_ORDER, {
        "g": (SUM, F.lit(1)),
        "_far_n": (SUM, F.col("_far").cast("int")),
    })
    counted = steps.write(counted.drop("_chunk"), "counted")
    close = (counted.where(~F.col("_far"))
             .select(*PAIR_KEYS, F.col("_far_n").alias("run_id"), "g", "t_ms", "seq", "msg_partition",
                     "other_t_ms", "distance_metres"))
    run_ends = (counted.where(F.col("_far"))
                .select(*PAIR_KEYS, (F.col("_far_n") - 1).alias("run_id"), F.col("t_ms").alias("run_end_ms")))
    runs = (close.groupBy(*PAIR_KEYS, "run_id").agg(F.min("g").alias("first_g"), F.max("g").alias("last_g"))
            .join(run_ends, [*PAIR_KEYS, "run_id"], "left"))

    # As-of lookup: for each close evaluation's deadline, the last evaluation
    # of its run at or before the deadline (evaluations sort before probes).
    state = F.struct("g", F.least("t_ms", "other_t_ms").alias("older_ms"), "distance_metres")
    evals_side = close.select(*PAIR_KEYS, "run_id", "t_ms", F.lit(0).alias("_kind"), "seq", "msg_partition",
                              state.alias("_state"), F.lit(None).cast("bigint").alias("probe_g"))
    probes = close.select(*PAIR_KEYS, "run_id", (F.col("t_ms") + F.lit(hold_millis)).alias("t_ms"),
                          F.lit(1).alias("_kind"), "seq", "msg_partition",
                          F.when(F.lit(False), state).alias("_state"), F.col("g").alias("probe_g"))
    timeline = (evals_side.unionByName(probes)
                .withColumn("_chunk", time_chunk(F.col("t_ms"), chunk_millis)))
    looked_up = running(timeline, [*PAIR_KEYS, "run_id"], "_chunk", ["t_ms", "_kind", "seq", "msg_partition"],
                        {"_at_deadline": (MAX, F.col("_state"))})
    armed = (looked_up.where(F.col("_kind") == 1)
             .select(*PAIR_KEYS, "run_id", F.col("probe_g").alias("g"), F.col("t_ms").alias("deadline_ms"),
                     F.col("_at_deadline.g").alias("fired_g"), F.col("_at_deadline.older_ms").alias("older_ms"),
                     F.col("_at_deadline.distance_metres").alias("distance_metres"))
             .join(runs, [*PAIR_KEYS, "run_id"]))
    fires = F.col("run_end_ms").isNull() | (F.col("run_end_ms") > F.col("deadline_ms"))
    fresh = F.col("older_ms") >= F.col("deadline_ms") - F.lit(fresh_millis)
    outcome = F.when(~fires, F.lit(CANCEL)).when(fresh, F.lit(ALERT)).otherwise(F.lit(STALE))
    next_g = F.when(F.col("fired_g") < F.col("last_g"), F.col("fired_g") + 1)
    return armed.select(*PAIR_KEYS, "run_id", "g", (F.col("g") == F.col("first_g")).alias("is_start"),
                        "deadline_ms", outcome.alias("outcome"), next_g.alias("next_g"), "distance_metres")


def follow_chains(outcomes: DataFrame, steps: Steps) -> tuple[DataFrame, int]:
    """The alert at the end of each run's chain of stale deadlines, and the number of rounds it took.

    Every link leads from a stale evaluation to the one that re-arms.  A round
    lets each link skip to where its target's own link leads, which doubles its
    reach, until no target has a link.
    """
    run = [*PAIR_KEYS, "run_id"]
    links = steps.write(outcomes.where((F.col("outcome") == STALE) & F.col("next_g").isNotNull())
                        .select(*run, "g", F.col("next_g").alias("to"), F.lit(True).alias("moved")), "links-0")
    rounds = 0
    while not links.where("moved").isEmpty():
        ahead = links.select(*run, F.col("g").alias("to"), F.col("to").alias("further"))
        skipped = links.drop("moved").join(ahead, [*run, "to"], "left")
        rounds += 1
        links = steps.write(skipped.select(*run, "g", F.coalesce("further", "to").alias("to"),
                                           F.col("further").isNotNull().alias("moved")), f"links-{rounds}")
        steps.remove(f"links-{rounds - 1}")
    ends = (outcomes.where("is_start").select(*run, "g").join(links.drop("moved"), [*run, "g"], "left")
            .select(*run, F.coalesce("to", "g").alias("g")))
    alerts = steps.write(outcomes.where(F.col("outcome") == ALERT).join(ends, [*run, "g"]), "alerts")
    steps.remove(f"links-{rounds}")
    return alerts, rounds


def by_class_pair(readings: DataFrame, classes: int | Column) -> DataFrame:
    """Split each route's buses into classes and send a reading to every pair of classes that holds its own.

    Two buses of different classes meet in the group of these two classes, and
    two of one class in the group of that class with itself, so each bus pair
    belongs to one group and a busy route is spread over many tasks.  A reading
    is copied ``classes`` times.  Adds low_class, high_class and bus_class.
    """
    classes = classes if isinstance(classes, Column) else F.lit(classes)
    return (readings.withColumn("bus_class", F.pmod(F.xxhash64("bus_id"), classes).cast("int"))
            .withColumn("met", F.explode(F.sequence(F.lit(0), classes - 1)))
            .withColumn("low_class", F.least("bus_class", "met")).withColumn("high_class", F.greatest("bus_class", "met"))
            .drop("met"))


def follow_fleets(readings: DataFrame, close_metres: float = CLOSE_METRES, hold_millis: int = HOLD_MILLIS,
                  fresh_millis: int = FRESH_MILLIS) -> DataFrame:
    """Alerts of readings that carry their class pair: pair keys, deadline_ms and distance_metres.

    Spark brings each group's readings together in time order.  A task passes
    over them once and holds only the latest position of each bus.
    """
    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, fleet, alerts = None, None, []

        def fire(before: float) -> None:
            alerts.extend((group[0], *alert) for alert in fleet.fire(before, fresh_millis))

        for batch in batches:
            for *key, t, bus, lat, lon, bus_class in batch.itertuples(index=False, name=None):
                if key != group:
                    if fleet:
                        fire(float("inf"))
                    group, fleet = key, Fleet(Entries(), Entries(), Entries(), [], same_class=key[1] == key[2])
                fire(t)
                fleet.move(bus, t, lat, lon, bus_class, close_metres, hold_millis)
            yield pd.DataFrame(alerts, columns=columns)
            alerts.clear()
        if fleet:
            fire(float("inf"))
            yield pd.DataFrame(alerts, columns=columns)

    columns = [*PAIR_KEYS, "deadline_ms", "distance_metres"]
    keys = ["route_id", "low_class", "high_class"]
    # With a number given, Spark does not merge groups into a few large tasks: they are small in bytes, but take long.
    tasks = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (readings.repartition(tasks, *keys).sortWithinPartitions(*keys, *ROUTE_ORDER)
            .select(*keys, "t_ms", "bus_id", "lat", "lon", "bus_class")
            .mapInPandas(follow, "route_id string, bus_id_1 string, bus_id_2 string, deadline_ms long, "
                                 "distance_metres double"))


def bunching(buses: DataFrame, close_metres: float = CLOSE_METRES, hold_millis: int = HOLD_MILLIS,
             fresh_millis: int = FRESH_MILLIS) -> DataFrame:
    """Bunching alerts: route, bus pair, deadline time and distance at firing (1 decimal, half-even)."""
    steps = Steps(buses.sparkSession, "bunching")
    readings = steps.write(route_readings(buses), "readings")
    classes = F.greatest(F.ceil(F.approx_count_distinct("bus_id") / BUSES_PER_CLASS),
                         F.ceil(F.count("*") / READINGS_PER_CLASS)).cast("int")
    routes = steps.write(readings.groupBy("route_id").agg(classes.alias("classes")), "routes")
    spread = by_class_pair(readings.join(routes, "route_id"), F.col("classes"))
    alerts = steps.write(follow_fleets(spread, close_metres, hold_millis, fresh_millis), "alerts")
    steps.remove("readings", "routes")
    return alerts.select("route_id", "bus_id_1", "bus_id_2", F.timestamp_millis("deadline_ms").alias("event_time"),
                         "distance_metres")
