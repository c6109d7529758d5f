"""All reports of all days in one run equal the single reports of each day, over made-up summaries."""

import datetime as dt
import random
from decimal import Decimal

from campusflow.operators import reports as R
from campusflow.plans.jobs import REPORTS, store_daily_reports
from campusflow.sources.catalog import SUMMARIES, Catalog

#: Key columns come first in each report; the others are its measures.
KEYS = {"report_total_amount": 0, "report_order_users": 0, "report_order_count": 0, "report_play_totals": 0,
        "report_course_orders": 2, "report_subject_orders": 2, "report_category_orders": 2} | dict.fromkeys(
    ["report_source_visitors", "report_source_sessions", "report_pages_per_session", "report_duration_per_session",
     "report_bounce_rate"], 3)


def made_up(schema, days, rng):
    """Few rows with few different values, nulls in text columns among them."""
    def value(name, kind, day):
        if kind == "timestamp":
            return dt.datetime(2025, 6, day, rng.randrange(24), tzinfo=dt.timezone.utc)
        if kind == "string":
            return rng.choice(["0", "1", None])
        n = rng.randrange(3)
        return Decimal(n) if kind.startswith("decimal") else float(n) if kind == "double" else n
    return [tuple(value(f.name, f.dataType.simpleString(), day) for f in schema) for day in days for _ in range(8)]


def test_daily_reports_equal_the_reports_of_each_day(spark, tmp_path):
    rng = random.Random(5)
    tables = Catalog(spark, str(tmp_path))
    summaries = {}
    for name, columns in SUMMARIES.items():
        schema = spark.createDataFrame([], columns).schema
        # the second day has comments alone, so that every report with fixed rows has to fill them with 0
        summaries[name] = spark.createDataFrame(made_up(schema, [2, 3] if name == "comment_window" else [2], rng), schema)
    tables.write(summaries)
    store_daily_reports(tables)
    stored = store_daily_reports(tables).collect()  # replaces what the first run wrote
    found = {(r.dt.day, r.report, tuple(r["keys"]), r.measure): r.value for r in stored}
    assert len(found) == len(stored)
    expected = {}
    for day in (2, 3):
        for report, inputs in REPORTS.items():
            rows = getattr(R, report)(*[summaries[n] for n in inputs], 20250600 + day)
            shown = {report: rows}
            if report == "report_visitor_type":
                shown["report_visitor_comparison"] = R.report_visitor_comparison(rows)
            for name, frame in shown.items():
                n = KEYS.get(name, 1)
                for r in frame.collect():
                    keys = tuple(None if k is None else str(k) for k in r[:n])
                    for measure, value in zip(frame.columns[n:], r[n:]):
                        expected[day, name, keys, measure] = None if value is None else float(value)
    assert found.keys() == expected.keys()
    assert {k: (found[k], v) for k, v in expected.items() if found[k] != v and abs(found[k] - v) > 1e-9} == {}
