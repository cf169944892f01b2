"""Texts that are almost, but not exactly, what a decoder takes.  All are made up."""

import pytest

from lotwise.functions.codecs import decode_json, event_time, is_json_document, is_json_object, json_object, parse_wire_time, with_json
from lotwise.functions.envelopes import SPACE_VALUE_FIELDS, unwrap
from lotwise.functions.schemas import SENSOR_READING

NOT_ONE_OBJECT = ['{"id":"a"}{"id":"b"}', '{"id":"a"} junk }', '{"id":"a"}}', '{"id":"a"}]', '{"id":"a"},{"id":"b"}',
                  '{"id":"a"},"v":{"id":"b"}', "{'id':'a'}", '{"id":"a"', "", "[]", "1", None]


def test_only_one_object_is_decoded(spark):
    rows = spark.createDataFrame([(t,) for t in [' {"id":"a"}\n', *NOT_ONE_OBJECT]], "t string").select(
        decode_json("t", SENSOR_READING).alias("r"), is_json_object(json_object("t"), "t").alias("ok")).collect()
    assert rows[0].r.id == "a" and rows[0].ok
    assert all(r.r is None and not r.ok for r in rows[1:])


def test_decoded_column_is_the_same(spark):
    texts = spark.createDataFrame([(t,) for t in ['{"id":"a","state":1,"vehicle_id":7}', *NOT_ONE_OBJECT]], "t string")
    rows = with_json(texts.withColumn("r", decode_json("t", SENSOR_READING)), "once", "t", SENSOR_READING).collect()
    assert len(rows) == 1 + len(NOT_ONE_OBJECT) and all(r.r == r.once for r in rows)


def test_mistyped_fields_are_null_alone(spark):
    text = '{"id":5,"state":true,"vehicle_id":7,"created_at":{"a":1}}'
    r = spark.createDataFrame([(text,)], "t string").select(decode_json("t", SENSOR_READING).alias("r")).first().r
    assert (r.id, r.state, r.vehicle_id, r.created_at) == (None, None, 7, None)


def test_envelopes_are_decoded_as_strictly(spark):
    texts = ['{"schema":{},"payload":{"state":"in"}}', '{"schema":{},"payload":{"state":1}}', '{"payload":{"state":"in"}} {}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(unwrap("t", SPACE_VALUE_FIELDS).alias("p")).collect()
    assert [r.p and r.p.state for r in rows] == ["in", None, None]


@pytest.mark.parametrize("text, valid", [("1", True), (' "a" ', True), ("null", True), ("1 2", False), ("1,2", False), ("1]", False),
                                         ("{}", True), ('1,"v":2', False), ("", False), (None, False)])
def test_one_json_value(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(is_json_document("t")).first()[0] is valid


def test_times_out_of_form_or_range_are_null(spark):
    times = ["2026-03-01 10:00:00.147000", "2026-03-01 10:00:00.147", "2026-03-01 10:00:00", "2026-03-01 10:00:00.1470000"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(parse_wire_time("t").alias("t")).collect()
    assert [r.t is not None for r in rows] == [True, False, False, False]
    millis = spark.createDataFrame([(99999999999999999,), (-99999999999999999,), (0,)], "m long").select(event_time("m").alias("t")).collect()
    assert [r.t is not None for r in millis] == [False, False, True]
