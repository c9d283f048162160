"""Consumer lag from snapshots of consumer-group positions.

A snapshot row holds one partition's log-end offset and the group's
committed offset.  Lag per group and snapshot is the sum over partitions of
``log_end - committed``, skipping unknown (null) and negative lag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def distinct_snapshots(offsets: DataFrame) -> DataFrame:
    """Identical snapshot rows (captured twice) count once."""
    return offsets.distinct()


def consumer_lag(offsets: DataFrame) -> DataFrame:
    """Total lag per (sampled_at, consumer_group); 0 when no partition has a known lag."""
    lag = F.col("log_end") - F.col("committed")
    known = F.when(F.col("committed").isNotNull() & (lag >= 0), lag)
    return (distinct_snapshots(offsets)
            .groupBy("sampled_at", "consumer_group")
            .agg(F.coalesce(F.sum(known), F.lit(0)).cast("bigint").alias("total_lag")))


def consumer_lag_pivot(lag: DataFrame, prefix_a: str, prefix_b: str) -> DataFrame:
    """Lag of two groups side by side for every capture run, numbered by time within the run.

    A group named ``<prefix><run>`` belongs to that run.  A run lasts for
    minutes, so its snapshots are numbered together.
    """
    group = F.col("consumer_group")
    first, second = group.startswith(prefix_a), group.startswith(prefix_b)
    run = (F.when(first, F.substring(group, len(prefix_a) + 1, 1 << 20))
           .when(second, F.substring(group, len(prefix_b) + 1, 1 << 20)))
    pivoted = (lag.where(first | second).groupBy(run.alias("run"), "sampled_at")
               .agg(F.max(F.when(first, F.col("total_lag"))).alias("lag_a"),
                    F.max(F.when(~first, F.col("total_lag"))).alias("lag_b")))
    position = F.row_number().over(Window.partitionBy("run").orderBy("sampled_at"))
    return pivoted.select("run", position.alias("position"), "sampled_at", "lag_a", "lag_b")


def consumer_lag_summary(lag: DataFrame) -> DataFrame:
    """Samples, mean, maximum and final lag per group, with the first and last snapshot times."""
    return (lag.groupBy("consumer_group")
            .agg(F.count(F.lit(1)).alias("samples"), F.avg("total_lag").alias("mean_lag"),
                 F.max("total_lag").alias("max_lag"),
                 F.max_by("total_lag", "sampled_at").alias("final_lag"),
                 F.min("sampled_at").alias("first_sampled_at"), F.max("sampled_at").alias("last_sampled_at")))


def partition_lag_latest(offsets: DataFrame) -> DataFrame:
    """Latest snapshot row per (group, topic, partition), with its lag (negative kept, null when unknown)."""
    latest = (distinct_snapshots(offsets)
              .groupBy("consumer_group", "topic", "partition_id")
              .agg(F.max_by(F.struct("sampled_at", "log_end", "committed"), "sampled_at").alias("r")))
    return latest.select("consumer_group", "topic", "partition_id", "r.sampled_at", "r.log_end", "r.committed",
                         (F.col("r.log_end") - F.col("r.committed")).alias("lag"))
