"""Air-quality jobs: rolling AQI, health advisories and daily zone summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citystream.operators import air as A
from citystream.operators import quality as Q
from citystream.plans.inputs import CLEAN_AIR_QUALITY_SQL, messages
from citystream.sources.messages import AIR_QUALITY
from citystream.sources.reference import read_zone_profile

AQI_FIELDS = ["zone", "aqi"]


def clean_air(spark: SparkSession, data_dir: str, fields: list[str] | None = AQI_FIELDS) -> DataFrame:
    return Q.clean(messages(spark, data_dir, AIR_QUALITY), AIR_QUALITY, fields)


def rolling_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 10-minute mean AQI per zone, sliding every minute."""
    return A.rolling_aqi(clean_air(spark, data_dir))


def health_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unhealthy rolling windows with the zone's population and schools."""
    return A.health_advisories(rolling_aqi(spark, data_dir), read_zone_profile(spark, data_dir))


def advisory_minutes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advisory minutes and worst rolling AQI per zone and day."""
    return A.advisory_minutes_daily(health_advisories(spark, data_dir))


def zone_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily readings, mean, peak and hazardous AQI per zone."""
    return A.zone_daily_aqi(clean_air(spark, data_dir))


def zone_aqi_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median and 95th-percentile AQI per zone."""
    return A.zone_aqi_quantiles(clean_air(spark, data_dir))


def health_advisory_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health advisories as keyed JSON messages for the advisory topic."""
    from citystream.operators.messages import health_advisory_messages as encode
    return encode(health_advisories(spark, data_dir))


def advisory_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each zone's unhealthy-air advisory began and ended, its peak and the residents affected."""
    return A.advisory_episodes(health_advisories(spark, data_dir))


# Reference SQL (DuckDB) for the air-quality jobs.
ROLLING_AQI_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_AIR_QUALITY_SQL}) AS a WHERE zone IS NOT NULL),
w AS (SELECT zone, aqi, make_timestamp(((epoch_us(event_time) // 60000000) - k) * 60000000) AS window_start
      FROM c, range(0, 10) AS t(k))
SELECT zone, window_start, window_start + INTERVAL 10 MINUTE AS window_end, avg(aqi) AS rolling_avg_aqi,
       CAST(count(*) AS BIGINT) AS readings
FROM w GROUP BY zone, window_start
"""

HEALTH_ADVISORIES_SQL = f"""
SELECT r.zone, z.zone_name, z.population, z.number_of_schools, r.window_start, r.window_end, r.rolling_avg_aqi,
       r.readings, 'UNHEALTHY' AS advisory_level
FROM ({ROLLING_AQI_SQL}) AS r JOIN zone_profile AS z ON r.zone = z.zone
WHERE r.rolling_avg_aqi > 150
"""

ADVISORY_MINUTES_DAILY_SQL = f"""
SELECT zone, CAST(window_start AS DATE) AS date, CAST(count(*) AS BIGINT) AS advisory_windows,
       max(rolling_avg_aqi) AS worst_rolling_aqi, any_value(population) AS population
FROM ({HEALTH_ADVISORIES_SQL}) AS h GROUP BY ALL
"""

ZONE_DAILY_AQI_SQL = f"""
SELECT zone, CAST(event_time AS DATE) AS date, CAST(count(*) AS BIGINT) AS readings, avg(aqi) AS avg_aqi,
       max(aqi) AS max_aqi, CAST(count(*) FILTER (WHERE aqi > 300) AS BIGINT) AS hazardous
FROM ({CLEAN_AIR_QUALITY_SQL}) AS a WHERE zone IS NOT NULL GROUP BY ALL
"""

ADVISORY_EPISODES_SQL = f"""
WITH h AS ({HEALTH_ADVISORIES_SQL}),
b AS (SELECT *, NOT EXISTS (SELECT 1 FROM h AS o WHERE o.zone = h.zone AND o.window_start < h.window_start
                            AND o.window_end >= h.window_start) AS begins FROM h),
e AS (SELECT *, sum(begins::INT) OVER (PARTITION BY zone ORDER BY window_start) AS episode FROM b)
SELECT zone, any_value(zone_name) AS zone_name, any_value(population) AS population, min(window_start) AS started_at,
       max(window_end) AS ended_at, CAST(count(*) AS BIGINT) AS windows, max(rolling_avg_aqi) AS peak_aqi
FROM e GROUP BY zone, episode
"""
