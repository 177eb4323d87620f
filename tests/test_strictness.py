"""What counts as one JSON object or a timestamp, and outputs after crashes and from no input.

All payloads are made up for the tests, some of them damaged on purpose.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from telemetra.operators.parse import parse_dashboard_messages, parse_gps_messages
from telemetra.plans import jobs
from telemetra.schema import batch_offsets_schema, topic_dump_schema

PAYLOADS = {
    ' \n{"vehicle_id":"V"}\r\n': "V",
    '{"vehicle_id":"V","x":[{"a":1}]}': "V",
    '{"vehicle_id":"V"} {"a":1}': None,
    '{"vehicle_id":"V"},{"a":1}': None,
    '{"vehicle_id":"V"}}': None,
    '{"vehicle_id":"V"}] {"b":1}': None,
    '{"vehicle_id":"V"},{"_end":true}] {"b":1}': None,
    "{'vehicle_id':'V'}": None,
    '[{"vehicle_id":"V"}]': None,
    '{"vehicle_id":"V"': None,
    "": None,
}


@pytest.mark.parametrize("parse", [parse_gps_messages, parse_dashboard_messages])
def test_only_one_complete_object_is_read(spark, parse):
    rows = [(0, i, None, p.encode()) for i, p in enumerate(PAYLOADS)]
    found = parse(spark.createDataFrame(rows, topic_dump_schema())).collect()
    assert {r.msg_offset: r.vehicle_id for r in found} == dict(enumerate(PAYLOADS.values()))


@pytest.mark.parametrize("parse", [parse_gps_messages, parse_dashboard_messages])
def test_text_fields_keep_a_number_as_it_was_written(spark, parse):
    payloads = {
        '{"vehicle_id": 1.50}': "1.50",
        '{"x":{"vehicle_id":3.10},"s":"a \\" , b","vehicle_id":-2.0e+1 , "z":1}': "-2.0e+1",
        '{"x":[1.0,{"y":[{}]}],"vehicle_id":"1.50"}': "1.50",
        '{"vehicle_id":"2 \\u00e9"}': "2 é",
        '{"vehicle_id":"7","y":{"vehicle_id":7.0}}': "7",
    }
    rows = [(0, i, None, p.encode()) for i, p in enumerate(payloads)]
    found = parse(spark.createDataFrame(rows, topic_dump_schema())).collect()
    assert {r.msg_offset: r.vehicle_id for r in found} == dict(enumerate(payloads.values()))


def test_only_the_bare_token_is_not_a_number(spark):
    payloads = ['{"speed":NaN}', '{"x":{"speed":"x"},"speed": NaN}', '{"speed":NaN,"x":{"speed":"x"}}', '{"speed":"NaN"}', '{"x":{"speed":NaN},"speed":"NaN"}', '{"speed":"Infinity"}']
    rows = [(0, i, None, p.encode()) for i, p in enumerate(payloads)]
    found = parse_gps_messages(spark.createDataFrame(rows, topic_dump_schema())).orderBy("msg_offset").collect()
    assert [str(r.speed) for r in found] == ["nan", "nan", "nan", "None", "None", "None"]


def test_timestamp_with_a_trailing_newline_is_no_event_time(spark):
    rows = [(0, i, None, f'{{"timestamp":"2024-05-01T10:00:00{end}"}}'.encode()) for i, end in enumerate(("Z", "Z\\n", "\\n", ""))]
    found = parse_gps_messages(spark.createDataFrame(rows, topic_dump_schema())).orderBy("msg_offset").collect()
    assert [r.event_time is not None for r in found] == [True, False, False, True]


@pytest.mark.parametrize("job", [jobs.validate_wire_events, jobs.batch_metrics_reports, jobs.fleet_stream_fan_out])
def test_jobs_on_empty_tables(spark, scratch, job):
    tables = {"gps_messages": topic_dump_schema(), "batch_offsets": batch_offsets_schema()}
    for name, schema in tables.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    assert all(r["rows"] == 0 for r in job(spark, scratch).collect())
