"""Bus bunching against a row-by-row model of the rules."""

import random

from pyspark.sql import functions as F

from citystream.operators import bunching as B
from citystream.operators.fleet import Entries, Fleet
from citystream.sources.staging import Steps
from tests import brute_force as BF

BUS_SCHEMA = "msg_partition int, seq bigint, bus_id string, route_id string, lat double, lon double, t long"
T0 = 1_777_000_000_000


def _buses(spark, rows):
    data = [(part, seq, bus, route, lat, lon, t) for route, bus, t, seq, part, lat, lon in rows]
    return (spark.createDataFrame(data, BUS_SCHEMA)
            .withColumn("event_time", F.timestamp_millis("t")).drop("t"))


def _to_model(spark, df):
    rows = df.select("route_id", "bus_id_1", "bus_id_2", F.unix_millis("event_time").alias("ms"),
                     "distance_metres").collect()
    return sorted((r.route_id, r.bus_id_1, r.bus_id_2, r.ms, r.distance_metres) for r in rows)


def test_parked_buses_with_rare_reports_take_few_rounds(spark):
    # Two buses at one stop report every ten minutes for twelve hours, too rarely for fresh positions.
    rows = [("N9", f"n{i % 2}", T0 + 600_000 * (i // 2), i, 0, 48.2 + 0.0003 * (i % 2), 16.37) for i in range(144)]
    # Then both report every 20 s.
    rows += [("N9", f"n{i % 2}", T0 + 600_000 * 72 + 10_000 * i, 144 + i, 0, 48.2 + 0.0003 * (i % 2), 16.37)
             for i in range(90)]
    steps = Steps(spark, "test-parked")
    readings = B.route_readings(_buses(spark, rows))
    evals = B.pair_evaluations(readings, B.pair_hours(readings, B.candidate_pairs(readings)))
    alerts, rounds = B.follow_chains(steps.write(B.arming_outcomes(evals, steps), "outcomes"), steps)
    assert rounds <= 8 and alerts.count() == 1
    assert _to_model(spark, B.bunching(_buses(spark, rows))) == BF.bunching_alerts(rows)


def test_pair_that_parts_and_meets_hours_later(spark):
    rows, seq = [], 0
    for minute in range(0, 600):
        for bus in ("p", "q"):
            # Together in the first and the last hours; in between q drives elsewhere, and p is silent for a while.
            apart = 0.2 if bus == "q" and 65 <= minute < 430 else 0.0
            if bus == "p" and 180 <= minute < 300:
                continue
            rows.append(("M", bus, T0 + 60_000 * minute, seq, 0, 48.2 + apart, 16.37))
            seq += 1
    readings = B.route_readings(_buses(spark, rows))
    hours = B.pair_hours(readings, B.candidate_pairs(readings)).collect()
    assert sum(not h.near for h in hours) >= 4
    got = _to_model(spark, B.bunching(_buses(spark, rows)))
    assert got == BF.bunching_alerts(rows) and len(got) == 2


def test_crowded_cell_pairs_every_bus_once(spark):
    rows = [("Z", f"z{i:02}", T0 + i, i, 0, 0.0, 0.0) for i in range(30)]
    pairs = B.candidate_pairs(B.route_readings(_buses(spark, rows)), crowd=4).collect()
    assert len(pairs) == len(set(pairs)) == 30 * 29 // 2


def _pair_track(route, a, b, points, start_seq=0):
    """points: (t_offset_s, bus, metres apart north of a fixed point) -> reading rows."""
    rows = []
    for i, (sec, bus, north) in enumerate(points):
        lat = 12.97 + north / 111_195.0
        rows.append((route, bus, T0 + sec * 1000, start_seq + i, 0, lat, 77.59))
    return rows


def _steady(route, a, b, seconds, gap_fn, step=30, start=0):
    pts = []
    for s in range(start, start + seconds + 1, step):
        pts.append((s, a, 0.0))
        pts.append((s, b, gap_fn(s)))
    return pts


def test_boundary_cases_match_model(spark):
    rows = []
    # Separates at 299 s: no alert.
    rows += _pair_track("A", "a1", "a2", _steady("A", "a1", "a2", 600, lambda s: 50.0 if s < 299 else 500.0, step=1),
                        0)
    # Close for 20 min, apart, close for 6 min: two alerts.
    gap = lambda s: 50.0 if s <= 1200 or s >= 1500 else 900.0
    rows += _pair_track("B", "b1", "b2", _steady("B", "b1", "b2", 1900, gap), 100_000)
    # Close buses on different routes: no alert.
    rows += _pair_track("C", "c1", "c1x", [(s, "c1", 0.0) for s in range(0, 700, 30)], 200_000)
    rows += _pair_track("D", "d1", "d1x", [(s, "d1", 10.0) for s in range(0, 700, 30)], 300_000)
    # Older position 90 s old at the deadline (alerts) and 91 s old (stale, then re-armed).
    for route, silent in (("E", 210), ("F", 209)):
        pts = [(0, f"{route}1", 0.0), (0, f"{route}2", 20.0)]
        pts += [(s, f"{route}1", 0.0) for s in range(30, 1200, 30)]
        pts += [(s, f"{route}2", 20.0) for s in range(30, silent + 1, 30)]
        pts += [(s, f"{route}2", 20.0) for s in range(600, 1200, 30)]
        rows += _pair_track(route, f"{route}1", f"{route}2", sorted(pts), 400_000 + len(rows))
    got = _to_model(spark, B.bunching(_buses(spark, rows)))
    assert got == BF.bunching_alerts(rows)
    by_route = {}
    for r in got:
        by_route.setdefault(r[0], []).append(r)
    assert "A" not in by_route and "C" not in by_route and "D" not in by_route
    assert len(by_route["B"]) == 2


def test_random_routes_match_model(spark):
    rng = random.Random(5)
    rows, seq = [], 0
    for route in range(40):
        buses = [f"r{route}b{i}" for i in range(rng.randint(2, 4))]
        t = 0
        north = {b: rng.uniform(0, 400) for b in buses}
        for _ in range(rng.randint(10, 70)):
            t += rng.choice([0, 5, 20, 30, 30, 60, 95, 200])
            bus = rng.choice(buses)
            north[bus] = max(0.0, north[bus] + rng.uniform(-120, 120))
            rows.append((f"R{route}", bus, T0 + t * 1000 + rng.choice([0, 0, 1]), seq, rng.randint(0, 2),
                         12.97 + north[bus] / 111_195.0, 77.59))
            seq += 1
    got = _to_model(spark, B.bunching(_buses(spark, rows)))
    expected = BF.bunching_alerts(rows)
    assert got == expected
    assert len(expected) > 5


def test_candidate_pairs_keep_every_close_pair(spark):
    rng = random.Random(9)
    rows = [("R", f"b{i}", T0 + i, i, 0, rng.uniform(-60, 60), rng.uniform(-170, 170)) for i in range(60)]
    rows += [("R", f"n{i}", T0 + 100 + i, 100 + i, 0, rows[i][5] + 0.0017, rows[i][6]) for i in range(60)]
    readings = B.route_readings(_buses(spark, rows))
    cand = {(r.bus_id_1, r.bus_id_2) for r in B.candidate_pairs(readings).collect()}
    for i in range(len(rows)):
        for j in range(i + 1, len(rows)):
            a, b = rows[i], rows[j]
            if BF.haversine(a[5], a[6], b[5], b[6]) <= 200:
                assert tuple(sorted([a[1], b[1]])) in cand


def test_buses_spread_over_many_tasks_match_model(spark, monkeypatch):
    monkeypatch.setattr(B, "BUSES_PER_CLASS", 2)
    rng = random.Random(3)
    rows = [("S", f"s{bus}", T0 + 20_000 * step + bus, 12 * step + bus, 0,
             12.97 + (rng.uniform(0, 20) + 130 * (bus % 4)) / 111_195.0, 77.59)
            for step in range(40) for bus in range(12)]
    got = _to_model(spark, B.bunching(_buses(spark, rows)))
    assert got == BF.bunching_alerts(rows) and len(got) > 20


def test_one_deadline_for_all_buses_that_a_reading_meets():
    fleet = Fleet(Entries(), Entries(), Entries(), [], same_class=True)
    for bus in range(100):
        fleet.move(f"b{bus}", T0 + bus, 48.2, 16.37, 0, 200.0, 300_000)
    assert len(fleet._queue) == 99 and len(fleet.deadlines) == 100 * 99 // 2


def test_routes_are_followed_in_many_tasks(spark):
    rows = [(f"W{route}", f"w{route}-{bus}", T0 + bus, bus, 0, 48.2, 16.37) for route in range(20) for bus in range(2)]
    followed = B.follow_fleets(B.by_class_pair(B.route_readings(_buses(spark, rows)), 1))
    assert followed.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1


def test_number_of_pairs_follows_the_table():
    rng = random.Random(8)
    fleet = Fleet(Entries(), Entries(), Entries(), [], same_class=True)
    for step in range(2_000):
        list(fleet.fire(T0 + 5_000 * step, 90_000))
        fleet.move(f"b{rng.randrange(30)}", T0 + 5_000 * step, 48.2 + rng.uniform(0, 0.005), 16.37, 0, 200.0, 300_000)
    assert fleet._n_pairs.any() and (fleet._n_pairs == (fleet._pairs != 0).sum(axis=1)).all()
    assert (fleet._pairs == fleet._pairs.T).all()
