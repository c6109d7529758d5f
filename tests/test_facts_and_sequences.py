"""Trade, exam and history-flag jobs on made-up feeds."""

import datetime as dt
from decimal import Decimal

from conftest import change, log, topic

from campusflow.operators import changelog as C
from campusflow.operators import facts as X
from campusflow.operators import logs as L
from campusflow.operators import sequences as Q

BASE_TS = 1_749_000_000


def snapshots(spark):
    sources = spark.createDataFrame([(1, "Site A", "https://a/")], "id bigint, source_site string, source_url string")
    provinces = spark.createDataFrame([(3, "Prov 3")], "id bigint, name string")
    return sources, provinces


def test_one_fact_per_order_line_whatever_the_session_length(spark):
    app_log = topic(spark, [log(sid="s1", sc="1", ts=(BASE_TS - 9) * 1000), log(sid="s1", sc="2", ts=(BASE_TS - 5) * 1000),
                            log(sid="s1", sc="2", ts=(BASE_TS - 2) * 1000)])
    db = topic(spark, [
        change("order_info", {"id": 1, "province_id": 3, "session_id": "s1"}, BASE_TS),
        change("order_detail", {"id": 11, "order_id": 1, "user_id": 7, "course_id": 5, "final_amount": 10.50}, BASE_TS),
        change("order_detail", {"id": 12, "order_id": 1, "user_id": 7, "course_id": 6, "final_amount": 1}, BASE_TS + 11),
        change("payment_info", {"order_id": 1, "payment_status": 1602, "payment_type": "1101"}, BASE_TS + 20),
        change("payment_info", {"order_id": 1, "payment_status": 1602, "payment_type": "1101"}, BASE_TS + 30, "update"),
    ])
    sources, provinces = snapshots(spark)
    changes = C.changelog_rows(db)
    facts = X.order_detail_facts(changes, L.session_sources(app_log), sources, provinces)
    rows = facts.collect()
    assert [(r.order_detail_id, r.split_final_amount, r.source_code, r.province_name) for r in rows] == \
        [(11, Decimal("10.50"), "1", "Prov 3")]
    pays = X.payment_facts(changes, facts, "25 seconds").collect()
    assert [(p.order_detail_id, int(p.event_time.timestamp())) for p in pays] == [(11, BASE_TS + 20)]
    assert X.payment_facts(changes, facts, "15 seconds").count() == 0


def test_exam_facts_use_latest_totals_and_join_paper_and_question(spark):
    db = topic(spark, [
        change("test_exam", {"id": 1, "paper_id": 9, "user_id": 7, "score": 60, "duration_sec": 100}, BASE_TS),
        change("test_exam", {"id": 1, "paper_id": 9, "user_id": 7, "score": 75, "duration_sec": 100}, BASE_TS + 50,
               "update"),
        change("test_exam_question", {"exam_id": 1, "paper_id": 9, "question_id": 4, "user_id": 7,
                                      "is_correct": "1", "score": 2}, BASE_TS),
        change("test_exam_question", {"exam_id": 2, "paper_id": 8, "question_id": 4, "user_id": 7,
                                      "is_correct": "0", "score": 0}, BASE_TS),
    ])
    dims = spark.createDataFrame([
        ("dim_test_paper", "9", {"course_id": "5"}),
        ("dim_test_paper_question", "1", {"paper_id": "9", "question_id": "4", "score": "2.0"}),
        ("dim_test_paper_question", "2", {"paper_id": "8", "question_id": "4", "score": "5.0"}),
    ], "sink_table string, pk string, row map<string,string>")
    changes = C.changelog_rows(db)
    scores = X.exam_score_facts(changes, dims).collect()
    assert [(r.exam_id, r.course_id, r.total_score, int(r.event_time.timestamp())) for r in scores] == \
        [(1, 5, Decimal("75.00"), BASE_TS)]
    answers = X.exam_answer_facts(changes, dims).collect()
    assert [(r.paper_id, r.score_value) for r in answers] == [(9, Decimal("2.00"))]


def test_first_answer_flags(spark):
    rows = [(0, i, 7, 4, "0" if i == 0 else "1", dt.datetime(2025, 6, 2, 0, 0, i, tzinfo=dt.timezone.utc))
            for i in range(3)]
    answers = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, user_id bigint, "
                                          "question_id bigint, is_correct string, event_time timestamp")
    got = sorted((r.kafka_offset, r.is_first_attempt, r.is_first_correct)
                 for r in Q.first_answer_flags(answers).collect())
    assert got == [(0, True, False), (1, False, True), (2, False, False)]


def test_returning_visits_after_a_gap(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 4), dt.date(2024, 1, 8)]
    visits = spark.createDataFrame([("u", d, None) for d in days], "uid string, dt date, event_time timestamp")
    assert [r.dt for r in Q.returning_user_visits(visits, 3).collect()] == [dt.date(2024, 1, 8)]


def test_first_payments_per_day_and_ever(spark):
    def t(h):
        return dt.datetime(2025, 6, 2, h, tzinfo=dt.timezone.utc)

    rows = [(7, 1, t(5)), (7, 2, t(3)), (7, 3, t(30 - 24) + dt.timedelta(days=1)), (None, 4, t(1))]
    pays = spark.createDataFrame(rows, "user_id bigint, order_detail_id bigint, event_time timestamp")
    got = sorted((r.order_detail_id, r.is_first_ever) for r in Q.first_payments(pays).collect())
    assert got == [(2, True), (3, False)]


def test_keyed_export_records(spark):
    import json

    facts = spark.createDataFrame(
        [(11, Decimal("10.50"), dt.datetime(2025, 6, 4, 1, 20, tzinfo=dt.timezone.utc))],
        "order_detail_id bigint, split_final_amount decimal(16,2), event_time timestamp")
    row = X.keyed_export(facts, "order_detail_id").first()
    assert row.key == '{"order_detail_id":11}'
    value = json.loads(row.value, parse_float=Decimal)
    assert value["order_detail_id"] == 11 and value["split_final_amount"] == Decimal("10.50")
    assert dt.datetime.fromisoformat(value["event_time"]) == dt.datetime(2025, 6, 4, 1, 20, tzinfo=dt.timezone.utc)


def test_session_outcomes_never_multiply(spark):
    from decimal import Decimal

    from campusflow.operators.sessions import session_outcomes

    frame = spark.createDataFrame
    sessions = frame([("a", "1"), ("A", None), ("b", "77")], "sid string, sc string")
    pages = frame([("a", 2000, 0, 1, "late", 5), ("a", 1000, 0, 3, "second", None), ("a", 1000, 0, 2, "first", 7), ("a", None, 0, 0, "undated", 1)],
                  "sid string, ts long, kafka_partition int, kafka_offset long, page_id string, during_time long")
    carts = frame([("a",), ("a",), ("b",), ("gone",)], "session_id string")
    line = "session_id string, order_id long, split_final_amount decimal(16,2)"
    orders = frame([("a", 1, Decimal("1.10")), ("a", 1, Decimal("2.20")), ("a", 2, Decimal("3.30")), ("b", 3, Decimal("1.00"))], line)
    paid = frame([("a", 1, Decimal("1.10")), ("a", 1, Decimal("2.20"))], line)
    sources = frame([(1, "site")], "id long, source_site string")
    rows = {r.sid: r for r in session_outcomes(sessions, pages, carts, orders, paid, sources).collect()}
    a = rows["a"]
    assert (a.source_site, a.landing_page, a.page_ct, a.dur_sum, a.cart_ct, a.order_ct) == ("site", "first", 4, 13, 2, 2)
    assert (a.order_amount, a.paid_amount) == (Decimal("6.60"), Decimal("3.30"))
    assert (a.end_time - a.start_time).total_seconds() == 1
    assert tuple(rows["A"])[1:] == (None, None, None, None, None, 0, 0, 0, 0, Decimal("0.00"), Decimal("0.00"))
    assert (rows["b"].source_site, rows["b"].order_ct, rows["b"].cart_ct) == (None, 1, 1) and len(rows) == 3
