"""Published feeds read back from their folders."""

import os

import pytest

from citystream.plans.publishing import FEEDS, publish


@pytest.mark.parametrize("feed", FEEDS)
def test_published_messages_can_be_read_back(spark, test_data_dir, tmp_path, feed):
    data_dir, path = os.path.join(test_data_dir, "odd"), str(tmp_path / feed)
    publish(spark, data_dir, feed, path)
    written = spark.read.schema("key string, value string").json(path)
    expected = FEEDS[feed](spark, data_dir).select("key", "value")
    if feed == "incidents":  # its messages carry the time of detection
        assert written.count() == expected.count() > 0 and written.where("key is not null or value is null").isEmpty()
    else:
        assert written.exceptAll(expected).isEmpty() and expected.exceptAll(written).isEmpty() and not written.isEmpty()
