"""The grid in which live bunching keeps its buses."""

import random

import numpy as np

from citystream.streaming.detectors import _cell, _cells_around, _Entries, _Fleet, _haversine


class CountedMap:
    """A map state that counts what is read and written."""

    def __init__(self):
        self.held, self.touched = {}, set()

    def exists(self):
        return bool(self.held)

    def containsKey(self, key):
        self.touched.add(key)
        return key in self.held

    def getValue(self, key):
        return self.held[key]

    def updateValue(self, key, value):
        self.touched.add(key)
        self.held[key] = value

    def removeKey(self, key):
        del self.held[key]


def test_close_positions_lie_in_the_cells_around():
    rng = random.Random(7)
    for _ in range(3000):
        lat, lon = rng.choice([0, 12.97, -45, 71, 0.0021, -0.0001]) + rng.uniform(-0.01, 0.01), rng.choice([77.59, 180, -180, 0])
        lon = (lon + rng.uniform(-0.01, 0.01) + 180) % 360 - 180
        other = lat + rng.uniform(-0.002, 0.002), (lon + rng.uniform(-0.006, 0.006) + 180) % 360 - 180
        if _haversine(lat, lon, np.array([other[0]]), np.array([other[1]]))[0] <= 200:
            assert _cell(*other) in _cells_around(lat, lon)


def test_one_bus_touches_only_its_surroundings():
    cells, places, partners = CountedMap(), CountedMap(), CountedMap()

    def move(readings, deadlines=()):
        for state in (cells, places, partners):
            state.touched = set()
        fleet = _Fleet(_Entries(cells), _Entries(places), _Entries(partners), list(deadlines), same_class=True)
        for bus, t, lat in readings:
            fleet.move(bus, t, lat, 77.59, 0, 200, 300)
        alerts = list(fleet.fire(1_000, 90))
        fleet.write_back()
        return alerts

    assert move([(f"B{i}", 0, 12 + i / 10) for i in range(50)]) == []  # far from each other
    assert move([("B7", 250, 12.8001)]) == []  # B8 has not reported for too long when the pair is due
    assert partners.held == {}
    assert len(cells.touched) <= 11 and places.touched <= {("B7",), ("B8",)} and partners.touched <= {("B7",), ("B8",)}
    assert len(places.held) == 50 and sum(len(value[0]) for value in cells.held.values()) == 50
