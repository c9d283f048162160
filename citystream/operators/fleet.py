"""The latest positions of buses and which pairs are close, kept up to date reading by reading.

Readings are applied in time order.  A reading is compared with all known buses
at once.  Every pair that becomes close by one reading has the same deadline, so
deadlines form a queue with one entry per reading, however many buses are near.

The fleet can start from stored state.  It then reads only the surroundings of
the buses that move, and writes back only what changed.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from decimal import ROUND_HALF_EVEN, Decimal
from itertools import groupby
from math import cos, radians, sin

import numpy as np

from citystream.functions.geo import EARTH_RADIUS_METRES

#: Stored states of a pair; other pairs are idle.
ARMED, ALERTED = 1, 2
#: What the table of pairs holds: zero for idle pairs, this for alerted ones, else the deadline plus ``_DUE``.
_ALERTED, _DUE = -1, 1 << 62

#: Rows of grid cells per degree of latitude: cells are about 222 m high, more than the distance that counts as close.
CELL_ROWS = 500


def haversine(lat: float, lon: float, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    """Great-circle distances in metres from one point to many."""
    p1, p2 = np.radians(lat), np.radians(lats)
    h = np.sin(np.radians(lats - lat) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lons - lon) / 2) ** 2
    h = np.clip(h, 0.0, 1.0)
    return 2 * EARTH_RADIUS_METRES * np.arctan2(np.sqrt(h), np.sqrt(1 - h))


def _round_half_even(x: float, places: int = 1) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN))


def _columns(row: int) -> int:
    """Cells in one row of the grid around the earth, none narrower than they are high."""
    widest = min(90.0, max(abs(row), abs(row + 1)) / CELL_ROWS)
    return max(1, int(360 * CELL_ROWS * np.cos(np.radians(widest))))


def cell_of(lat: float, lon: float, up: int = 0) -> tuple[int, int]:
    """The cell of a position, or the one that lies ``up`` rows from it at the same longitude."""
    row = int(np.floor(lat * CELL_ROWS)) + up
    return row, int((lon + 180) % 360 / 360 * _columns(row))


def cells_around(lat: float, lon: float) -> set[tuple[int, int]]:
    """The cells that hold every position within one cell's height."""
    near = [cell_of(lat, lon, up) for up in (-1, 0, 1)]
    return {(row, (column + step) % _columns(row)) for row, column in near for step in (-1, 0, 1)}


class Entries:
    """A map state of which single entries are read when they are needed and written back when they changed.

    Without a state there is nothing to read.
    """

    def __init__(self, state=None):
        self._state, self.is_empty = state, state is None or not state.exists()
        self._known: dict[tuple, tuple | None] = {}
        self._changed: set[tuple] = set()

    def get(self, *key) -> tuple | None:
        if self.is_empty and key not in self._changed:
            return None
        if key not in self._known:
            found = self._state.getValue(key) if self._state.containsKey(key) else None
            self._known[key] = found and tuple(found)
        return self._known[key]

    def put(self, key: tuple, value: tuple | None) -> None:
        self._known[key] = value
        self._changed.add(key)

    def write_back(self) -> None:
        for key in self._changed:
            if self._known[key] is not None:
                self._state.updateValue(key, self._known[key])
            elif not self.is_empty and self._state.containsKey(key):
                self._state.removeKey(key)


class Fleet:
    """Latest positions of a group's buses and the pairs that are armed or alerted.

    ``cells`` holds the stored buses of each grid cell, ``places`` the cell of each bus, ``partners`` the pairs of each
    bus and ``deadlines`` those of the armed pairs.  Unless ``same_class``, only buses of different classes meet.
    """

    def __init__(self, cells: Entries, places: Entries, partners: Entries, deadlines: list[tuple], same_class: bool):
        self.cells, self.places, self.partners, self.same_class = cells, places, partners, same_class
        self._numbers: dict[str, int] = {}
        self._names: list[str] = []
        self._t, self._class = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self._position, self._direction = np.zeros((2, 0)), np.zeros((3, 0))
        self._pairs, self._changed = np.zeros((0, 0), np.int64), np.zeros(0, bool)
        self._n_pairs = np.zeros(0, np.int64)  # of each bus, without idle ones
        self._moved: set[int] = set()
        self._cells_read: set[tuple] = set()
        self._pairs_read: set[int] = set()
        self._queue = deque((deadline, self._number(one), np.array([self._number(pair[2]) for pair in pairs]))
                            for (deadline, one), pairs in groupby(sorted(deadlines), lambda pair: pair[:2]))

    def _number(self, bus: str) -> int:
        """The place of a bus in the arrays; a new one has no position yet."""
        number = self._numbers.get(bus)
        if number is None:
            number = self._numbers[bus] = len(self._names)
            self._names.append(bus)
            if number == len(self._t):
                more = 16 + number // 2
                self._t, self._class, self._changed, self._n_pairs = [
                    np.pad(array, (0, more)) for array in (self._t, self._class, self._changed, self._n_pairs)]
                self._position, self._direction = [
                    np.pad(array, ((0, 0), (0, more)), constant_values=np.nan) for array in (self._position, self._direction)]
                pairs = np.zeros((number + more, number + more), np.int64)
                pairs[:number, :number] = self._pairs
                self._pairs = pairs
        return number

    def _place(self, number: int, t: int, lat: float, lon: float, bus_class: int) -> None:
        self._t[number], self._class[number], self._position[:, number] = t, bus_class, (lat, lon)
        self._direction[:, number] = _direction(lat, lon)

    def _read_cell(self, cell: tuple) -> None:
        if cell not in self._cells_read:
            self._cells_read.add(cell)
            for bus, *rest in (self.cells.get(*cell) or ([],))[0]:
                number = self._number(bus)
                if np.isnan(self._position[0, number]):
                    self._place(number, *rest)

    def _read_pairs(self, number: int) -> None:
        """Fetch the stored pairs of a bus, except those that its partner's pairs already brought."""
        if number not in self._pairs_read:
            self._pairs_read.add(number)
            for bus, state, deadline in (self.partners.get(self._names[number]) or ([],))[0]:
                other = self._number(bus)
                if other not in self._pairs_read:
                    self._set_pairs(number, np.array([other]), _ALERTED if state == ALERTED else deadline + _DUE, 1)

    def _set_pairs(self, number: int, others: np.ndarray, value: int, more: int) -> None:
        """Set the pairs of a bus with ``others``; ``more`` is 1 if they were idle, -1 if they become idle, else 0."""
        self._pairs[number][others] = self._pairs[:, number][others] = value
        if more:
            self._n_pairs[others] += more
            self._n_pairs[number] += more * others.size

    def move(self, bus: str, t: int, lat: float, lon: float, bus_class: int, close: float, hold: int) -> None:
        """Apply one reading: arm the pairs that are close and idle, forget those that are not close."""
        number = self._number(bus)
        if not self.cells.is_empty:
            self._read_pairs(number)
            for cell in cells_around(lat, lon):
                self._read_cell(cell)
        self._place(number, t, lat, lon, bus_class)
        self._moved.add(number)
        known = len(self._names)
        # The cosine of the angle between two positions says how far apart they are; only near the limit it is not exact.
        limit = cos(close / EARTH_RADIUS_METRES)
        cosines = self._direction[:, number] @ self._direction[:, :known]
        cosines[number] = -1
        near = (cosines >= limit - _DOUBT).nonzero()[0]
        if near.size and not self.same_class:
            near = near[self._class[near] != bus_class]
        if near.size and np.count_nonzero(cosines[near] < limit + _DOUBT):
            far = near[haversine(lat, lon, *self._position[:, near]) > close]
            cosines[far] = -1
            near = near[cosines[near] > -1]
        pairs = self._pairs[number]
        held = pairs[near]
        n_held = np.count_nonzero(held)
        if self._n_pairs[number] > n_held:
            before = (pairs[:known] != 0).nonzero()[0]
            parted = before[~(cosines[before] >= limit - _DOUBT)]
            self._set_pairs(number, parted, 0, -1)
            self._changed[parted] = self._changed[number] = True
        if near.size > n_held:
            met = near[held == 0]
            self._set_pairs(number, met, t + hold + _DUE, 1)
            self._changed[met] = self._changed[number] = True
            self._queue.append((t + hold, number, met))

    def fire(self, before: float, fresh: int) -> Iterator[tuple]:
        """Alerts of the deadlines earlier than ``before``, as (bus, bus, deadline, distance)."""
        while self._queue and self._queue[0][0] < before:
            deadline, number, others = self._queue.popleft()
            if not self.cells.is_empty:
                self._read_pairs(number)
            others = others[self._pairs[number][others] == deadline + _DUE]  # the rest parted in the meantime
            if not others.size:
                continue
            if not self.cells.is_empty:
                for missing in (n for n in (number, *others) if np.isnan(self._position[0, n])):
                    self._read_cell(self.places.get(self._names[missing]))
            in_time = (self._t[others] >= deadline - fresh) & (self._t[number] >= deadline - fresh)
            alerted = others[in_time]
            self._changed[others] = self._changed[number] = True
            if alerted.size < others.size:
                self._set_pairs(number, others[~in_time], 0, -1)
            if alerted.size:
                self._set_pairs(number, alerted, _ALERTED, 0)
                distances = haversine(*self._position[:, number], *self._position[:, alerted])
                for other, distance in zip(alerted, distances):
                    yield (*sorted((self._names[number], self._names[other])), deadline,
                           _round_half_even(float(distance)))

    @property
    def deadlines(self) -> list[tuple]:
        """Deadline and buses of the pairs that are armed."""
        return [(deadline, self._names[number], self._names[other]) for deadline, number, others in self._queue
                for other in others if number not in self._pairs_read and other not in self._pairs_read
                and not self.cells.is_empty or self._pairs[number, other] == deadline + _DUE]

    def write_back(self) -> None:
        joined, left = defaultdict(dict), defaultdict(set)
        for number in self._moved:
            bus, (lat, lon) = self._names[number], self._position[:, number].tolist()
            before, cell = self.places.get(bus), cell_of(lat, lon)
            joined[cell][bus] = int(self._t[number]), lat, lon, int(self._class[number])
            if before != cell:
                self.places.put((bus,), cell)
                if before:
                    left[before].add(bus)
        for cell in joined.keys() | left.keys():
            buses = {bus: tuple(rest) for bus, *rest in (self.cells.get(*cell) or ([],))[0] if bus not in left[cell]}
            buses |= joined[cell]
            self.cells.put(cell, ([(bus, *rest) for bus, rest in buses.items()],) if buses else None)
        for number in self._changed.nonzero()[0].tolist():
            bus = self._names[number]
            others = [] if number in self._pairs_read else [
                tuple(pair) for pair in (self.partners.get(bus) or ([],))[0]
                if self._numbers.get(pair[0]) not in self._pairs_read]
            for other in self._pairs[number].nonzero()[0].tolist():
                value = int(self._pairs[number, other])
                others.append((self._names[other], *((ALERTED, 0) if value == _ALERTED else (ARMED, value - _DUE))))
            self.partners.put((bus,), (others,) if others else None)
        for entries in (self.cells, self.places, self.partners):
            entries.write_back()


#: By how much the cosine of a small angle may be off.
_DOUBT = 2e-15


def _direction(lat: float, lon: float) -> tuple[float, float, float]:
    """The direction of a position from the centre of the earth, as a vector of length one."""
    lat, lon = radians(lat), radians(lon)
    return cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
