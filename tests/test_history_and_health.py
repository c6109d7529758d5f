"""Dimension versions, feed health, the funnel, retention and written result tables, on small made-up inputs."""

import datetime as dt

from conftest import change, log, ms, topic

from campusflow.operators import dimensions as D
from campusflow.operators import reports as R
from campusflow.operators import summaries as S
from campusflow.operators.feeds import feed_health
from campusflow.plans import queries as q

UTC = dt.timezone.utc
DAY = dt.date(2025, 6, 10)


def at(second, day=10):
    return dt.datetime(2025, 6, day, 9, 0, second, tzinfo=UTC)


def test_dimension_history_starts_a_version_only_where_the_row_changes(spark):
    t0 = ms(2025, 6, 2) // 1000
    rule = {"op": "r", "ts_ms": 0, "source": {"table": "table_process"}, "before": None,
            "after": {"source_table": "course_info", "sink_table": "dim_course", "sink_columns": "id,name,price"}}
    names = [(0, "a", 605), (10, "a", 605.0), (20, "b", 605), (20, "c", 605), (30, "a", 605)]
    changes = [change("course_info", {"id": 1, "name": name, "price": price}, t0 + s) for s, name, price in names]
    gone = change("course_info", {"id": 1, "name": "a", "price": 605}, t0 + 40, "delete")
    catalog = topic(spark, [*changes, changes[0], gone])
    rows = D.dimension_history(catalog, topic(spark, [rule])).orderBy("valid_from").selectExpr(
        "pk", "row.name AS name", "unix_seconds(valid_from) AS a", "unix_seconds(valid_to) AS b").collect()
    assert [tuple(r) for r in rows] == [
        ("1", "a", t0, t0 + 20), ("1", "c", t0 + 20, t0 + 30), ("1", "a", t0 + 30, None)]


def test_feed_health_counts_gaps_rejects_repeats_and_delay(spark):
    start = ms(2025, 6, 2)
    first = log(ts=start - 2500)
    feed = topic(spark, [first, None, "[1]", "{broken", first, {"ts": "5"}, log(ts=start + 6000)])
    gappy = feed.filter("kafka_offset <> 5")
    row = feed_health({"app_log": gappy}).drop("topic", "kafka_partition").first()
    assert tuple(row) == (0, 6, 6, 1, 1, 1, 1, 1, 6.5)
    later = feed_health({"app_log": gappy}, {"app_log": {0: 4}}).first()
    assert (later.first_offset, later.record_ct, later.missing_ct, later.repeat_ct) == (4, 2, 1, 0)
    other = gappy.filter("kafka_offset = 0").selectExpr("1 AS kafka_partition", "kafka_offset", "kafka_time", "value")
    repeats = {r.kafka_partition: r.repeat_ct for r in feed_health({"app_log": gappy.union(other)}).collect()}
    assert repeats == {0: 1, 1: 1}


def test_feed_health_reads_seconds_and_ignores_times_that_are_not_whole(spark):
    start = ms(2025, 6, 2) // 1000
    feed = topic(spark, [{"ts": start - 3}, {"ts": str(start - 99)}, {"ts": start - 50.5}])
    assert feed_health({"db_changes": feed}).first().max_delay_sec == 3.0
    assert feed_health({"db_changes": feed.filter("kafka_offset > 0")}).first().max_delay_sec is None


def test_comments_per_course_keep_those_without_a_course(spark):
    comments = spark.createDataFrame([(1, at(0)), (1, at(1)), (None, at(1)), (2, at(5)), (1, None)],
                                     "course_id bigint, event_time timestamp")
    names = spark.createDataFrame([(1, "x")], "course_id bigint, course_name string")
    rows = S.comment_window(comments, names).collect()
    assert {(r.course_id, r.course_name, r.comment_ct, r.stt.astimezone(UTC)) for r in rows} == {
        (1, "x", 2, at(0)), (None, None, 1, at(0)), (2, None, 1, at(5))}


def test_funnel_has_every_stage_of_a_day(spark):
    pages = spark.createDataFrame([(at(0), 4, 0), (at(5), 4, 2)],
                                  "stt timestamp, home_uv_ct bigint, course_detail_uv_ct bigint")
    carts = spark.createDataFrame([(at(0), 3), (at(0, 11), 1)], "stt timestamp, cart_add_uu_ct bigint")
    payers = spark.createDataFrame([], "stt timestamp, payment_suc_unique_user_count bigint")
    got = {(r.dt.day, r.stage): (r.visitors, r.rate) for r in R.purchase_funnel(pages, carts, payers).collect()}
    assert got == {(10, "home"): (8, None), (10, "course_detail"): (2, 0.25), (10, "cart"): (3, 1.5),
                   (10, "payment"): (0, 0.0), (11, "home"): (0, None), (11, "course_detail"): (0, None),
                   (11, "cart"): (1, None), (11, "payment"): (0, 0.0)}


def test_retention_counts_a_user_once_from_the_earliest_registration(spark):
    next_day, before = DAY + dt.timedelta(1), DAY - dt.timedelta(1)
    registers = spark.createDataFrame([(1, DAY), (1, next_day), (2, DAY), (2, None), (3, None), (None, DAY)],
                                      "user_id bigint, date_id date")
    visits = spark.createDataFrame([("1", DAY), ("1", next_day), ("2", before), ("2", next_day), ("3", DAY), ("9", DAY)],
                                   "uid string, dt date")
    rows = {tuple(r) for r in R.registration_retention(registers, visits).collect()}
    assert rows == {(DAY, 0, 2, 1, 0.5), (DAY, 1, 2, 2, 1.0)}


def test_jobs_write_their_tables_and_replace_only_rewritten_dates(spark, tmp_path):
    def inputs(name, *seconds):
        folder = str(tmp_path / name)
        rows = [change("user_info", {"id": s, "create_time": "2025-06-10 00:00:00"}, s) for s in seconds]
        topic(spark, [*rows, "not json"]).write.parquet(f"{folder}/db_changes.parquet")
        return folder

    first, second = ms(2025, 6, 10) // 1000, ms(2025, 6, 11) // 1000
    out = str(tmp_path / "out")
    assert q.register_window(spark, inputs("a", first, second), out=out).count() == 2
    q.register_window(spark, inputs("b", second, second + 1), out=out)
    days = spark.read.parquet(f"{out}/register_window").groupBy("dt").sum("register_ct").collect()
    assert {r[0].day: r[1] for r in days} == {10: 1, 11: 2}
    assert q.changelog_rows(spark, inputs("c", first), out=out).count() == 1
    assert spark.read.parquet(f"{out}/db_changes_rejects").first().reason == "not_json"
    assert q.register_window(spark, inputs("d"), out=str(tmp_path / "none")).count() == 0
