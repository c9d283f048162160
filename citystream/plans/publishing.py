"""Publishing of job results as messages, to a topic or to a folder of JSON lines."""

from __future__ import annotations

from pyspark.sql import SparkSession

from citystream.plans import air, energy, incidents, quality, routes
from citystream.sources.sinks import write_messages

# The feeds that other systems read, with the job that encodes each one.
FEEDS = {
    "ward-energy": energy.ward_energy_messages,
    "health-advisories": air.health_advisory_messages,
    "enriched-buses": routes.enriched_bus_messages,
    "dead-letters": quality.dlq_messages,
    "incidents": incidents.incident_messages,
    "route-schedule": routes.route_schedule_publish,
}


def publish(spark: SparkSession, data_dir: str, feed: str, path: str | None = None,
            kafka_servers: str | None = None, topic: str | None = None) -> None:
    """Write the messages of one of ``FEEDS`` to a Kafka topic, or append them to the folder ``path``."""
    write_messages(FEEDS[feed](spark, data_dir), path, kafka_servers, topic)
