"""Values that single bad records bring in; all records are made up for the tests."""

import json

from conftest import topic
from pyspark.sql import functions as F

from campusflow.functions.json import parse_object, reject_reason
from campusflow.functions.time import from_millis, from_seconds
from campusflow.operators.dimensions import source_names
from campusflow.operators.facts import keyed_export
from campusflow.sources.topics import first_copies


def test_times_in_too_fine_units_are_null(spark):
    rows = spark.createDataFrame([(1_749_000_000_000_000_000,), (1_749_000_000_000,)], "t long")
    got = rows.select(from_millis(F.col("t")).alias("ms"), from_seconds(F.col("t")).alias("s")).collect()
    assert got[0].ms is None and got[0].s is None
    assert got[1].ms is not None and got[1].s is None


def test_keyed_export_keeps_null_columns(spark):
    row = keyed_export(spark.createDataFrame([(7, None)], "id long, name string"), "id").first()
    assert json.loads(row.value) == {"id": 7, "name": None}


def test_source_without_a_latest_name_is_left_out(spark):
    def change(i, name, ts):
        return {"op": "u", "ts_ms": ts, "source": {"table": "base_source"}, "after": {"id": i, "source_site": name, "source_url": "u"}}

    feed = topic(spark, [change(1, "old", 1), change(1, None, 2), change(2, "two", 1)])
    assert [(r.id, r.source_site) for r in source_names(feed).collect()] == [(2, "two")]


def test_text_after_an_object_is_rejected(spark):
    texts = ['{"a":1} x', '{"a":1}]', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},"b":{}', ' {"a":[1,2]} \n']
    rows = spark.createDataFrame([(t,) for t in texts], "value string")
    got = rows.select(reject_reason(F.col("value")).alias("why"), parse_object(F.col("value")).isNull().alias("none")).collect()
    assert [r.why for r in got] == ["not_json"] * 5 + [None]
    assert [r.none for r in got] == [True] * 5 + [False]


def test_positions_may_have_any_offset(spark):
    late = (1 << 62) + 1
    rows = spark.sql(f"SELECT 3 AS kafka_partition, {late} AS kafka_offset, TIMESTAMP '2025-06-02' AS kafka_time, X'01' AS _text_key, 'a' AS f")
    again = rows.selectExpr("kafka_partition + 1 AS kafka_partition", "5L AS kafka_offset", "kafka_time", "_text_key", "f")
    assert [(r.kafka_partition, r.kafka_offset) for r in first_copies(rows.union(again), ["f"]).collect()] == [(3, late)]
