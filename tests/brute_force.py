"""Row-by-row models of the detectors, written straight from their rules, for comparison."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    a = min(max(a, 0.0), 1.0)
    return 2 * 6_371_000.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def aqi_alerts(rows, threshold=300):
    """rows: (sensor, seq, partition, t_ms, aqi); returns alerting (partition, seq)."""
    last = {}
    out = []
    for sensor, seq, part, t_ms, aqi in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if aqi > threshold and (sensor not in last or t_ms > last[sensor]):
            last[sensor] = t_ms
            out.append((part, seq))
    return sorted(out)


def gridlock_alerts(rows, n=3, limit=180.0):
    """rows: (junction, seq, partition, wait); returns alerting (partition, seq)."""
    counter = defaultdict(int)
    out = []
    for junction, seq, part, wait in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        counter[junction] = counter[junction] + 1 if wait > limit else 0
        if counter[junction] == n:
            out.append((part, seq))
    return sorted(out)


def bunching_alerts(rows, close=200.0, hold=300_000, fresh=90_000):
    """rows: (route, bus, t_ms, seq, partition, lat, lon); returns (route, b1, b2, deadline, distance)."""
    alerts = []
    by_route = defaultdict(list)
    for r in rows:
        by_route[r[0]].append(r)
    for route, readings in by_route.items():
        pos = {}
        state = {}
        deadline = {}

        def fire_until(limit):
            while True:
                due = [(d, p) for p, d in deadline.items() if d is not None and (limit is None or d < limit)]
                if not due:
                    return
                d, pair = min(due)
                deadline[pair] = None
                b1, b2 = pair
                older = min(pos[b1][0], pos[b2][0])
                if older >= d - fresh:
                    dist = haversine(pos[b1][1], pos[b1][2], pos[b2][1], pos[b2][2])
                    rounded = float(Decimal(repr(dist)).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN))
                    alerts.append((route, b1, b2, d, rounded))
                    state[pair] = "alerted"
                else:
                    state[pair] = "idle"

        for _, bus, t, seq, part, lat, lon in sorted(readings, key=lambda r: (r[2], r[3], r[4])):
            fire_until(t)
            pos[bus] = (t, lat, lon)
            for other in list(pos):
                if other == bus:
                    continue
                pair = tuple(sorted([bus, other]))
                d = haversine(lat, lon, pos[other][1], pos[other][2])
                if d <= close:
                    if state.get(pair, "idle") == "idle":
                        state[pair] = "armed"
                        deadline[pair] = max(t, pos[other][0]) + hold
                else:
                    state[pair] = "idle"
                    deadline[pair] = None
        fire_until(None)
    return sorted(alerts)
