"""Jobs that stream a stored topic whose table is a folder of several files."""

from __future__ import annotations

import pytest
from telemetra.operators.parse import parse_gps_messages
from telemetra.plans import jobs
from tests.golden import golden_messages, messages


@pytest.fixture()
def raw_topic(spark, scratch):
    """A folder of tables with the golden events in four files."""
    golden_messages(spark).repartition(4, "msg_offset").write.parquet(f"{scratch}/gps_messages.parquet")
    return scratch


def test_streams_read_every_file_of_the_raw_topic(spark, raw_topic):
    batch = jobs.enrich_gps_events(spark, raw_topic)
    streamed = jobs.enrich_gps_stream(spark, raw_topic)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect()))
    assert jobs.publish_enriched_events(spark, raw_topic).count() == batch.count() == 8


def test_minute_trend_counts_every_file(spark, raw_topic):
    trend = jobs.minute_trend_stream(spark, raw_topic).collect()
    assert len(trend) == 7 and sum(row["event_count"] for row in trend) == 8
