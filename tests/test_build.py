"""The warehouse build writes every table; refreshing it rewrites only what changed."""

import datetime as dt
import os

from pyspark.sql import functions as F

from campusflow.plans import jobs
from campusflow.plans import queries as q
from campusflow.sources.catalog import FACTS, SUMMARIES, Catalog


def test_build_and_report_from_written_summaries(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    out = str(tmp_path / "warehouse")
    paths = jobs.build(spark, folder, out)
    assert set(FACTS) | set(SUMMARIES) <= set(paths)
    assert os.path.isdir(f"{out}/dims/dim_course_info") and os.path.isdir(f"{out}/export/order_details")
    written = spark.read.parquet(paths["traffic_window"])
    assert "dt" in written.columns and written.count() == q.traffic_window(spark, folder).count()
    for report in ("report_bounce_rate", "report_course_orders", "report_hourly_play", "report_user_changes"):
        day = 20250610
        a = jobs.report_from_tables(spark, out, report, day)
        b = getattr(q, report)(spark, folder, day)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, report


def same_rows(a, b):
    cols = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in a.dtypes]
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


def test_refresh_gives_what_a_whole_build_gives(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    rows = jobs.warehouse_build(spark, folder, f"{tmp_path}/whole").collect()
    counts = {(r.table_name, r.dt): r.row_count for r in rows}
    whole, later = Catalog(spark, f"{tmp_path}/whole"), Catalog(spark, f"{tmp_path}/later")
    changed = jobs.warehouse_refresh(spark, folder, out=later.folder).collect()
    assert all(r.rows_after == counts.get((r.table_name, r.dt), 0) for r in changed)
    assert any(r.dt < dt.date(2025, 6, 10) for r in changed) and any(r.rows_before == 0 for r in changed)
    for name in ("traffic_window", "course_order_window", "question_answer_window", "video_play_window"):
        direct = getattr(q, name)(spark, folder)
        assert same_rows(whole.table(name), direct) and same_rows(later.table(name), direct), name
    for name in ("bounce_facts", "payment_facts", "exam_answer_facts"):
        direct = getattr(q, name)(spark, folder)
        assert same_rows(whole.table(name).select(*direct.columns), direct), name
    assert jobs.refresh(spark, folder, later.folder).count() == 0


def test_only_changed_dates_are_rewritten(spark, tmp_path):
    def plays(*rows):
        at = [(dt.datetime(2025, 6, day, 1, tzinfo=dt.timezone.utc), *rest) for day, *rest in rows]
        return {"video_play_window": spark.createDataFrame(
            [(t, t, chapter, None, 1, seconds, viewers, None) for t, chapter, seconds, viewers in at], SUMMARIES["video_play_window"])}

    def files():
        root = tables.path("video_play_window")
        return {day: sorted(os.listdir(f"{root}/{day}")) for day in os.listdir(root) if day.startswith("dt=")}

    tables = Catalog(spark, str(tmp_path))
    tables.write(plays((1, 1, 0.3, 1), (1, 2, 5.0, None), (2, 1, 1.0, 1), (3, 1, 1.0, 1), (4, None, 1.0, 1)))
    before = files()
    new = plays((1, 2, 5.0, None), (1, 1, 0.1 + 0.2, 1), (2, 1, 1.0, None), (4, None, 1.0, 1), (5, 1, 1.0, 1), (5, 1, 1.0, 1))
    changed = {r.dt.day: (r.rows_before, r.rows_after) for r in tables.replace_changed(new).collect()}
    assert changed == {2: (1, 1), 3: (1, 0), 5: (0, 2)}
    after = files()
    assert after["dt=2025-06-01"] == before["dt=2025-06-01"] and after["dt=2025-06-04"] == before["dt=2025-06-04"]
    assert same_rows(tables.table("video_play_window"), new["video_play_window"])
    assert tables.replace_changed(new).count() == 0


def test_summary_jdbc_round_trip(spark):
    from campusflow.sources import sinks, tables

    # An in-memory embedded database inside this process; it opens no port.
    url = "jdbc:derby:memory:campusflow_tests;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    summary = spark.createDataFrame([(dt.datetime(2025, 6, 10, 1, tzinfo=dt.timezone.utc), 3)],
                                    "stt timestamp, register_ct bigint")
    sinks.write_summary_jdbc(summary, url, "REGISTER_WINDOW", props, batch_rows=2)
    rows = tables.read_jdbc(spark, url, "REGISTER_WINDOW", props).collect()
    assert [(r.register_ct, str(r.dt)) for r in rows] == [(3, "2025-06-10")]
