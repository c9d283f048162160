"""Shared fixtures: a local Spark session and helpers that build small landed message logs."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

from citystream.sources.messages import MESSAGE_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("citystream-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="citystream-test-ckpt-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (no default: it must be set)."""
    return os.environ["TEST_DATA_DIR"]


def ts(text: str) -> datetime:
    """A UTC instant from ISO text."""
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)


def messages(spark, rows):
    """A landed message log from (offset, partition, key, payload, ingested_at) tuples.

    ``payload`` may be a dict (encoded as compact JSON) or raw text; None stays None.
    """
    data = []
    for offset, partition, key, payload, ingested in rows:
        text = json.dumps(payload, separators=(",", ":")) if isinstance(payload, dict) else payload
        data.append((offset, partition, key, text, ts(ingested) if isinstance(ingested, str) else ingested))
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def sequential(spark, payloads, key_field=None, partition=0, ingested="2026-05-04T00:00:00Z"):
    """A log with one message per payload, offsets 0..n-1 in one partition."""
    rows = []
    for i, payload in enumerate(payloads):
        key = payload.get(key_field) if (key_field and isinstance(payload, dict)) else None
        rows.append((i, partition, key, payload, ingested))
    return messages(spark, rows)
