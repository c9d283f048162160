"""Running aggregates in arrival order per key, split so no key is a single task.

The detectors need ordered, keyed logic: "the latest alerted time so far",
"how many consecutive breaches end here", "the other bus's latest position".
Each of these is a running max or running sum, and both are associative, so
they can be computed as a two-level prefix scan:

1. rows are split into chunks of their key by an order-preserving chunk id
   (for example ``seq div 2^20``), and a window over ``(key, chunk)``
   computes the running value inside each chunk;
2. per-chunk totals (one row per chunk) get an exclusive prefix over the
   key's earlier chunks;
3. each row combines its chunk's prefix with its in-chunk running value.

A key that holds a third of all rows is spread over many chunks and so over
many tasks; the only per-key step works on one row per chunk.  Both window
passes read the same hash exchange on ``(key, chunk)``, which Spark reuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX, SUM = "max", "sum"

_AGG = {MAX: F.max, SUM: F.sum}


def _combine(kind: str, prior: Column, local: Column) -> Column:
    if kind == MAX:
        return F.greatest(prior, local)
    return F.coalesce(prior, F.lit(0)) + F.coalesce(local, F.lit(0))


def running(df: DataFrame, keys: list[str], chunk: str, order: list[Column | str],
            aggs: dict[str, tuple[str, Column]], inclusive: bool = True,
            outer_chunk_bits: int | None = None) -> DataFrame:
    """Add running aggregates per key in ``order``.

    ``aggs`` maps an output column to ``(kind, value)`` with kind ``"max"``
    (values may be structs; nulls are skipped) or ``"sum"``.  With
    ``inclusive`` the current row counts, else only earlier rows.  ``chunk``
    names a non-negative integer column that never decreases along ``order``
    within a key.  Key columns must be non-null.

    When one key has very many chunks (a scan over a whole topic has a single
    key), ``outer_chunk_bits`` runs the per-chunk prefix itself as a running
    aggregate over coarser chunks ``chunk >> outer_chunk_bits``, so that step
    is split across tasks too.
    """
    frame_end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    values = df
    for name, (_, value) in aggs.items():
        values = values.withColumn(f"_v_{name}", value)
    local = values.select("*", *[_AGG[kind](f"_v_{name}").over(local_w).alias(f"_l_{name}")
                                 for name, (kind, _) in aggs.items()])
    chunk_totals = local.groupBy(*keys, chunk).agg(*[_AGG[kind](f"_v_{name}").alias(f"_c_{name}")
                                                     for name, (kind, _) in aggs.items()])
    if outer_chunk_bits:
        outer = f"_outer_{chunk}"
        coarse = chunk_totals.withColumn(outer, F.shiftright(F.col(chunk), outer_chunk_bits))
        prefixes = running(coarse, keys, outer, [chunk],
                           {f"_p_{name}": (kind, F.col(f"_c_{name}")) for name, (kind, _) in aggs.items()},
                           inclusive=False).select(*keys, chunk, *[f"_p_{name}" for name in aggs])
    else:
        before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
        prefixes = chunk_totals.select(*keys, chunk, *[_AGG[kind](f"_c_{name}").over(before).alias(f"_p_{name}")
                                                       for name, (kind, _) in aggs.items()])
    joined = local.join(prefixes, on=[*keys, chunk], how="inner")
    out = joined
    for name, (kind, _) in aggs.items():
        out = out.withColumn(name, _combine(kind, F.col(f"_p_{name}"), F.col(f"_l_{name}")))
    drop = [f"_{p}_{name}" for name in aggs for p in ("v", "l", "p")]
    return out.drop(*drop)


def seq_chunk(seq: Column, chunk_bits: int = 20) -> Column:
    """Order-preserving chunk id from an arrival offset: ``seq div 2^chunk_bits``."""
    return F.shiftright(seq, chunk_bits)


def time_chunk(millis: Column, chunk_millis: int = 3_600_000) -> Column:
    """Order-preserving chunk id from a time in milliseconds (hour chunks by default)."""
    return F.floor(millis / F.lit(chunk_millis)).cast("bigint")
