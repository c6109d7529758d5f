"""The Spark jobs against plain-Python versions of the same rules, on the smallest sample folder."""

from collections import Counter

import pytest

import brute as B
from campusflow.plans import queries as q


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def ms(t):
    return None if t is None else int(t.timestamp() * 1000)


def same(got, exp):
    assert Counter(got) == Counter(exp)


def test_log_split(spark, folder):
    got = [(r.kafka_partition, r.kafka_offset, r.kind, r.item_pos, r.mid, r.is_new, ms(r.event_time))
           for r in q.log_split(spark, folder).collect()]
    same(got, B.log_split(folder))


def test_quarantine_sessions_visitors_bounces(spark, folder):
    same([tuple(r) for r in q.log_quarantine(spark, folder).collect()], B.quarantine(folder))
    same([tuple(r) for r in q.session_sources(spark, folder).collect()], list(B.session_sources(folder).items()))
    got = [(r.uid, r.dt, r.kafka_partition, r.kafka_offset) for r in q.unique_visitor_facts(spark, folder).collect()]
    same(got, [(k[0], k[1], r["p"], r["o"]) for k, r in B.unique_visitors(folder).items()])
    got = [(r.kafka_partition, r.kafka_offset) for r in q.bounce_facts(spark, folder).collect()]
    same(got, [(r["p"], r["o"]) for r in B.bounces(folder)])
    got = [(r.kafka_partition, r.kafka_offset) for r in q.late_log_rows(spark, folder).collect()]
    same(got, B.late_rows(folder))


def test_keyword_tokens(spark, folder):
    exp = []
    for (p, o), r in {(r["p"], r["o"]): r for r in B.pages(folder)}.items():
        page = r["obj"].get("page") or {}
        if page.get("page_id") == "course_list" and page.get("item_type") == "keyword" and page.get("item") is not None:
            exp += [(p, o, t) for t in B.tokens(B.s(page["item"]))]
    same([tuple(r) for r in q.keyword_tokens(spark, folder).collect()], exp)


def norm(v):
    d = B.num(v)
    return str(d.normalize()) if d is not None and d.is_finite() else v


def test_dimensions_and_trade_facts(spark, folder):
    got = [(r.sink_table, r.pk, tuple(sorted((k, norm(v)) for k, v in r.row.items())))
           for r in q.dimension_sync(spark, folder).collect()]
    exp = [(k[0], k[1], tuple(sorted((c, norm(v if v is None else B.s(v))) for c, v in row.items())))
           for k, row in B.dimension_sync(folder).items()]
    same(got, exp)
    got = [(r.order_detail_id, r.order_id, r.user_id, r.course_id, r.province_id, r.source_code,
            r.split_final_amount, ms(r.event_time) // 1000) for r in q.order_detail_facts(spark, folder).collect()]
    exp = [(k, v["order_id"], v["user_id"], v["course_id"], v["province_id"], v["source_code"], v["amount"], v["ts"])
           for k, v in B.order_facts(folder).items()]
    same(got, exp)
    got = [(r.order_detail_id, ms(r.event_time) // 1000) for r in q.payment_facts(spark, folder).collect()]
    same(got, list(B.payment_facts(folder).items()))


def test_exam_answers_and_flags(spark, folder):
    got = [(r.kafka_partition, r.kafka_offset, r.course_id, r.score_value)
           for r in q.exam_answer_facts(spark, folder).collect()]
    same(got, [(r["p"], r["o"], r["course"], r["value"]) for r in B.exam_answers(folder)])
    got = [(r.kafka_partition, r.kafka_offset, r.is_first_attempt, r.is_first_correct)
           for r in q.first_answer_flags(spark, folder).collect()]
    same(got, B.answer_flags(folder))


def test_traffic_window_totals_match_its_inputs(spark, folder):
    t = q.traffic_window(spark, folder).groupBy().sum("uv_ct", "pv_ct", "uj_ct").first()
    assert t[0] == len(B.unique_visitors(folder))
    assert t[1] == len([r for r in B.pages(folder) if r["ts"] is not None])
    assert t[2] == len(B.bounces(folder))


def test_revenue_reconciles(spark, folder):
    rows = q.revenue_reconciliation(spark, folder).collect()
    assert rows and all(r.matches for r in rows)
