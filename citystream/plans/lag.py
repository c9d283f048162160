"""Consumer lag jobs over snapshots of consumer-group positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citystream.operators import lag as L
from citystream.sources.reference import read_group_offsets

# Name prefixes of the two priority consumer groups of the signal topic.
HIGH_PRIORITY_PREFIX = "signals-high-"
STANDARD_PRIORITY_PREFIX = "signals-standard-"


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog per consumer group at each snapshot."""
    return L.consumer_lag(read_group_offsets(spark, data_dir))


def consumer_lag_pivot(spark: SparkSession, data_dir: str, prefix_a: str = HIGH_PRIORITY_PREFIX,
                       prefix_b: str = STANDARD_PRIORITY_PREFIX) -> DataFrame:
    """High- against standard-priority lag over time, for every capture run."""
    return L.consumer_lag_pivot(consumer_lag(spark, data_dir), prefix_a, prefix_b)


def consumer_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum and final backlog per consumer group."""
    return L.consumer_lag_summary(consumer_lag(spark, data_dir))


def partition_lag_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest position and lag of each group on each partition."""
    return L.partition_lag_latest(read_group_offsets(spark, data_dir))


# Reference SQL (DuckDB) for the lag jobs.
CONSUMER_LAG_SQL = """
WITH o AS (SELECT DISTINCT * FROM group_offsets)
SELECT sampled_at AT TIME ZONE 'UTC' AS sampled_at, consumer_group,
       CAST(coalesce(sum(log_end - committed) FILTER (WHERE committed IS NOT NULL AND log_end - committed >= 0), 0)
            AS BIGINT) AS total_lag
FROM o GROUP BY ALL
"""

CONSUMER_LAG_SUMMARY_SQL = f"""
WITH l AS ({CONSUMER_LAG_SQL})
SELECT consumer_group, CAST(count(*) AS BIGINT) AS samples, avg(total_lag) AS mean_lag, max(total_lag) AS max_lag,
       arg_max(total_lag, sampled_at) AS final_lag, min(sampled_at) AS first_sampled_at, max(sampled_at) AS last_sampled_at
FROM l GROUP BY ALL
"""

PARTITION_LAG_LATEST_SQL = """
WITH o AS (SELECT DISTINCT * FROM group_offsets),
r AS (SELECT *, row_number() OVER (PARTITION BY consumer_group, topic, partition_id ORDER BY sampled_at DESC) AS rn FROM o)
SELECT consumer_group, topic, partition_id, sampled_at AT TIME ZONE 'UTC' AS sampled_at, log_end, committed,
       log_end - committed AS lag
FROM r WHERE rn = 1
"""

CONSUMER_LAG_PIVOT_SQL = f"""
WITH l AS ({CONSUMER_LAG_SQL}),
h AS (SELECT substr(consumer_group, 14) AS run, sampled_at, total_lag AS lag_a FROM l
      WHERE starts_with(consumer_group, 'signals-high-')),
s AS (SELECT substr(consumer_group, 18) AS run, sampled_at, total_lag AS lag_b FROM l
      WHERE starts_with(consumer_group, 'signals-standard-'))
SELECT run, CAST(row_number() OVER (PARTITION BY run ORDER BY sampled_at) AS INTEGER) AS position, sampled_at, lag_a, lag_b
FROM h FULL JOIN s USING (run, sampled_at)
"""
