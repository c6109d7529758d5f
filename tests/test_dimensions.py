"""Change rows, routing rules and dimension upserts on made-up feeds."""

from conftest import change, topic

from campusflow.operators import changelog as C
from campusflow.operators import dimensions as D

BASE_TS = 1_749_000_000  # seconds


def rule(op, source, sink, cols, ts_ms, pk=None, before=None):
    after = None if op == "d" else {"source_table": source, "sink_table": sink, "sink_columns": cols, "sink_pk": pk,
                                    "sink_extend": None}
    return {"before": before, "after": after, "source": {"table": "table_process"}, "op": op, "ts_ms": ts_ms}


def test_changelog_keeps_valid_changes_once(spark):
    # Made-up feed: a repeated delivery, another database, markers, a null image, a delete and a JSON array.
    feed = topic(spark, [
        change("cart_info", {"id": 1, "cart_price": 10.5}, BASE_TS),
        change("cart_info", {"id": 1, "cart_price": 10.5}, BASE_TS),
        change("cart_info", {"id": 2}, BASE_TS, database="campus_audit"),
        change("cart_info", {}, BASE_TS, type_="bootstrap-start"),
        change("cart_info", {}, BASE_TS, type_="bootstrap-insert"),
        {"database": "campus", "table": "cart_info", "type": "insert", "ts": BASE_TS, "data": None},
        change("cart_info", {"id": 3}, BASE_TS, type_="delete"),
        "[1]",
    ])
    rows = sorted((r.kafka_offset, r.change_type, dict(r.data)) for r in C.changelog_rows(feed).collect())
    assert rows == [(0, "insert", {"id": "1", "cart_price": "10.5"}), (4, "bootstrap-insert", {})]


def test_upsert_last_write_wins_and_absent_columns_become_null(spark):
    cols = "id,course_name,subject_id,origin_price,deleted"
    config = topic(spark, [rule("r", "course_info", "dim_course_info", cols, 0)])
    catalog = topic(spark, [
        change("course_info", {"id": 1, "course_name": "a", "subject_id": 5, "origin_price": 9.9, "deleted": "0"},
               BASE_TS, "bootstrap-insert"),
        change("course_info", {"id": 1, "course_name": "b"}, BASE_TS + 10, "update"),
        change("course_info", {"id": 1}, BASE_TS + 20, "delete"),
        change("course_info", {"id": 2, "course_name": "c"}, BASE_TS, "bootstrap-insert"),
    ])
    got = {r.id: (r.course_name, r.subject_id, r.origin_price) for r in D.dimension_upsert(catalog).collect()}
    assert got == {1: ("b", None, None), 2: ("c", None, None)}
    synced = {(r.sink_table, r.pk): dict(r.row) for r in D.dimension_sync(catalog, config).collect()}
    assert synced[("dim_course_info", "1")] == {"id": "1", "course_name": "b", "subject_id": None,
                                                "origin_price": None, "deleted": None}


def test_upsert_is_idempotent(spark):
    current = spark.createDataFrame([(1, "a", 0)], "id int, name string, v int")
    changes = spark.createDataFrame([(1, "b", 5), (2, "c", 1)], "id int, name string, v int")
    once = D.upsert(current, changes, ["id"], ["v"])
    twice = D.upsert(once.withColumn("v", __import__("pyspark.sql.functions").sql.functions.lit(0)),
                     changes, ["id"], ["v"])
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect()) == [(1, "b"), (2, "c")]


def test_rules_apply_by_event_time(spark):
    ms = BASE_TS * 1000
    config = topic(spark, [
        rule("r", "video_info", "dim_video_info", "id,chapter_id", ms),
        rule("u", "video_info", "dim_video_info", "id,chapter_id,video_name,video_name", ms + 100_000),
        rule("d", "video_info", None, None, ms + 200_000,
             before={"source_table": "video_info", "sink_table": "dim_video_info"}),
        {"op": "r", "ts_ms": ms, "source": {"table": "base_source"}, "after": {"id": 1, "source_site": "x"}},
    ])
    catalog = topic(spark, [
        change("video_info", {"id": 1, "chapter_id": 7, "video_name": "v"}, BASE_TS - 10),
        change("video_info", {"id": 2, "chapter_id": 8, "video_name": "w"}, BASE_TS + 50),
        change("video_info", {"id": 3, "chapter_id": 9, "video_name": "x"}, BASE_TS + 150),
        change("video_info", {"id": 4, "chapter_id": 9, "video_name": "y"}, BASE_TS + 250),
        change("other", {"id": 5}, BASE_TS + 50),
    ])
    got = {r.pk: dict(r.row) for r in D.dimension_sync(catalog, config).collect()}
    assert got == {"2": {"id": "2", "chapter_id": "8"},
                   "3": {"id": "3", "chapter_id": "9", "video_name": "x"}}


def test_source_names_take_the_latest_rename(spark):
    config = topic(spark, [
        {"op": "r", "ts_ms": 1, "source": {"table": "base_source"}, "after": {"id": 3, "source_site": "A"}},
        {"op": "u", "ts_ms": 9, "source": {"table": "base_source"}, "after": {"id": 3, "source_site": "A Plus"}},
        {"op": "d", "ts_ms": 12, "source": {"table": "base_source"}, "before": {"id": 3}},
    ])
    assert [(r.id, r.source_site) for r in D.source_names(config).collect()] == [(3, "A Plus")]


def test_course_hierarchy_keeps_courses_with_missing_links(spark):
    dims = spark.createDataFrame([
        ("dim_course_info", "1", {"course_name": "c1", "subject_id": "10"}),
        ("dim_course_info", "2", {"course_name": "c2", "subject_id": "99"}),
        ("dim_base_subject_info", "10", {"subject_name": "s", "category_id": "100"}),
        ("dim_base_category_info", "100", {"category_name": "k"}),
    ], "sink_table string, pk string, row map<string,string>")
    got = sorted(tuple(r) for r in D.course_hierarchy(dims).collect())
    assert got == [(1, "c1", 10, "s", 100, "k"), (2, "c2", 99, None, None, None)]


def test_lookup_miss_policies(spark):
    import pytest

    facts = spark.createDataFrame([(1, "a"), (2, "b")], "video_id bigint, x string")
    dim = spark.createDataFrame([(1, 10)], "pk bigint, chapter_id bigint")
    assert D.lookup(facts, dim, "video_id", "pk", ["chapter_id"]).count() == 1
    kept = sorted(tuple(r) for r in D.lookup(facts, dim, "video_id", "pk", ["chapter_id"], "null").collect())
    assert kept == [(1, "a", 10), (2, "b", None)]
    with pytest.raises(Exception):
        D.lookup(facts, dim, "video_id", "pk", ["chapter_id"], "error").collect()
