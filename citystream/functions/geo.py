"""Great-circle distance and bus-pair identity as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for all distances.
EARTH_RADIUS_METRES = 6_371_000.0


def haversine_metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres between two (lat, lon) points in degrees.

    The inner term is clamped to [0, 1]: rounding can push it a hair outside,
    and the square root of a tiny negative number would give NaN.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_METRES) * F.atan2(F.sqrt(a), F.sqrt(1 - a))
