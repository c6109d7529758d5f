"""Window summaries and per-day reports on small made-up inputs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from campusflow.operators import reports as R
from campusflow.operators import summaries as S

UTC = dt.timezone.utc


def at(h, m=0, s=0):
    return dt.datetime(2025, 6, 10, h, m, s, tzinfo=UTC)


def test_exam_averages_are_per_distinct_user(spark):
    exams = spark.createDataFrame(
        [(1, 5, 9, 7, 100, Decimal("60"), at(1)), (2, 5, 9, 7, 50, Decimal("80"), at(1, 30))],
        "exam_id bigint, course_id bigint, paper_id bigint, user_id bigint, duration_sec bigint, "
        "total_score decimal(16,2), event_time timestamp")
    row = S.exam_window(exams, "course_id").first()
    assert (row.exam_num, row.avg_score, row.avg_during_sec) == (1, 140.0, 150.0)
    grades = S.paper_grade_window(exams).first()
    assert (grades.great_group, grades.mid_group, grades.ct) == (1, 1, 2)


def test_video_viewers_are_distinct_users(spark):
    videos = spark.createDataFrame([("12345", 10.0, "a", at(9)), ("12345", 30.0, "b", at(9, 0, 1)),
                                    ("12345", None, "", at(9, 0, 2))],
                                   "video_id string, play_sec double, uid string, event_time timestamp")
    chapters = spark.createDataFrame([(12345, 77)], "pk bigint, chapter_id bigint")
    names = spark.createDataFrame([(77, "ch")], "pk bigint, chapter_name string")
    row = S.video_play_window(videos, chapters, names, "1 hour").first()
    assert (row.chapter_name, row.play_count, row.viewer_count, row.avg_sec_per_viewer) == ("ch", 3, 2, 20.0)


def test_payment_user_window_counts_new_payers(spark):
    rows = spark.createDataFrame([(1, at(9), True), (2, at(9, 0, 1), True)],
                                 "user_id bigint, event_time timestamp, is_first_ever boolean")
    row = S.payment_user_window(rows).first()
    assert (row.payment_suc_unique_user_count, row.payment_suc_new_user_count) == (2, 2)


def test_rows_without_time_have_no_window(spark):
    rows = spark.createDataFrame([(None,), (at(1),)], "event_time timestamp")
    assert S.register_window(rows).count() == 1


def test_course_reviews_round_half_up_and_zero_five_star_share(spark):
    reviews = spark.createDataFrame([("X", 2, 8, 1, at(1)), ("Y", 1, 4, 0, at(2))],
                                    "course_name string, review_ct bigint, star_sum bigint, five_star_ct bigint, "
                                    "stt timestamp")
    got = {r.course_name: (r.avg_score, r.uu_count, r.favor_rate)
           for r in R.report_course_reviews(reviews, 20250610).collect()}
    assert got == {"X": (4.0, 2, 50.0), "Y": (4.0, 1, 0.0)}


def test_hourly_play_has_every_hour(spark):
    plays = spark.createDataFrame([(at(9), 40.0, 2, 1)],
                                  "stt timestamp, play_sec_sum double, viewer_count bigint, play_count bigint")
    rows = R.report_hourly_play(plays, 20250610).orderBy("hr").collect()
    assert len(rows) == 24 and rows[9].play_sec_sum == 40.0 and rows[9].sec_per_viewer == 20.0
    assert sum(r.play_sec_sum for r in rows) == 40.0
    totals = R.report_play_totals(plays, 20250611).first()
    assert (totals.play_count, totals.viewer_count) == (0, 0)


def test_visitor_comparison_lays_out_five_metrics(spark):
    traffic = spark.createDataFrame([(at(1), "1", 3, 10, 2, 1, 4000)],
                                    "stt timestamp, is_new string, uv_ct bigint, pv_ct bigint, sv_ct bigint, "
                                    "uj_ct bigint, dur_sum bigint")
    rows = R.report_visitor_comparison(R.report_visitor_type(traffic, 20250610)).collect()
    assert [r.type for r in rows] == ["uv_ct", "pv_ct", "uj_rate", "avg_dur_sec", "avg_pv_ct"]
    assert [r.new for r in rows] == [3.0, 10.0, 0.5, 2.0, 5.0] and all(r.old is None for r in rows)


def test_user_changes_always_three_rows(spark):
    active = spark.createDataFrame([(at(1), 5, 2)], "stt timestamp, active_ct bigint, back_ct bigint")
    registers = spark.createDataFrame([], "stt timestamp, register_ct bigint")
    got = {r.type: r.value for r in R.report_user_changes(active, registers, 20250610).collect()}
    assert got == {"backCt": 2, "activeCt": 5, "newCt": 0}


def test_revenue_reconciliation(spark):
    facts = spark.createDataFrame([(Decimal("10.50"), at(1))], "split_final_amount decimal(16,2), event_time timestamp")
    course = spark.createDataFrame([(Decimal("10.50"), at(1))], "order_amount decimal(20,2), stt timestamp")
    source = spark.createDataFrame([], "amount decimal(20,2), stt timestamp")
    row = R.revenue_reconciliation(facts, course, source).first()
    assert (row.line_amount, row.course_amount, row.source_amount, row.matches) == \
        (Decimal("10.50"), Decimal("10.50"), Decimal("0.00"), False)


def test_report_ratios_are_null_without_sessions(spark):
    traffic = spark.createDataFrame([(at(1), "1", None, None, 0, 0, 3, 0)],
                                    "stt timestamp, sc string, source_site string, source_url string, "
                                    "uv_ct bigint, sv_ct bigint, pv_ct bigint, uj_ct bigint").withColumn(
        "dur_sum", F.lit(5).cast("long"))
    assert R.report_bounce_rate(traffic, 20250610).first().bounce_rate is None


def test_traffic_of_one_day_needs_only_the_pages_around_it(spark, tmp_path):
    from conftest import log, ms, topic

    from campusflow.operators.reports import on_day
    from campusflow.plans.queries import Warehouse

    entry, inner = {"page_id": "home"}, {"page_id": "course_list", "last_page_id": "home"}
    night = ms(2025, 6, 10, 23, 59, 59)
    records = [
        log("new", ms(2025, 6, 9, 8), uid="1", is_new="1", page=entry), log("new", ms(2025, 6, 10, 8), uid="1", is_new="1", page=entry),
        log("stays", night, uid="2", page=entry), log("stays", night + 2000, uid="2", page=inner),
        log("leaves", night, uid="3", page=entry), log("leaves", night + 3_600_000, uid="3", page=inner),
        # A page without a time comes last of its device.
        log("timeless", night, uid="4", page=entry), log("timeless", night + 7_200_000, uid="4", page=inner), log("timeless", None, uid="4", page=inner),
        log("unsure", night, uid="5", page=entry), log("unsure", None, uid="5", page=inner),
    ]
    topic(spark, records).write.parquet(str(tmp_path / "app_log.parquet"))
    spark.createDataFrame([(1, "site", "url")], "id bigint, source_site string, source_url string").write.parquet(str(tmp_path / "source_snapshot.parquet"))
    whole, day = (Warehouse(spark, str(tmp_path), day=day) for day in (None, 20250610))
    rows = [sorted(on_day(w.traffic_window(), 20250610).collect(), key=str) for w in (whole, day)]
    assert rows[0] == rows[1] and sum(r.uj_ct for r in rows[0]) == 3
    assert (whole.pages().count(), day.pages().count()) == (11, 9)
