"""Loading a warehouse: every fact table, dimension and summary written from one folder of inputs.

Run as ``python -m campusflow.plans.jobs INPUT_FOLDER OUTPUT_FOLDER`` (or call ``build``), and again with
``--refresh`` once records have arrived.  The raw feeds are parsed once, into facts; summaries are built from the
written facts, and reports are cheap queries over the written summaries (see ``report_from_tables``).
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.time import yyyymmdd_to_date
from campusflow.operators import changelog as C
from campusflow.operators import dimensions as D
from campusflow.operators import facts as X
from campusflow.operators import logs as L
from campusflow.operators import reports as R
from campusflow.plans.queries import Warehouse
from campusflow.sources import sinks
from campusflow.sources.catalog import FACTS, SUMMARIES, WHOLE, Catalog


#: Summaries that each per-day report reads, in the order of its function's arguments.
REPORTS = {
    "report_source_visitors": ("traffic_window",), "report_source_sessions": ("traffic_window",),
    "report_pages_per_session": ("traffic_window",), "report_duration_per_session": ("traffic_window",),
    "report_bounce_rate": ("traffic_window",), "report_hourly_traffic": ("traffic_window",),
    "report_visitor_type": ("traffic_window",), "report_keywords": ("keyword_window",),
    "report_page_visitors": ("page_visitor_window",),
    "report_source_conversion": ("source_province_order_window", "source_visitor_window"),
    "report_province_orders": ("source_province_order_window",),
    "report_total_amount": ("source_province_order_window",),
    "report_order_users": ("source_province_order_window",),
    "report_order_count": ("source_province_order_window",),
    "report_course_orders": ("course_order_window",), "report_subject_orders": ("course_order_window",),
    "report_category_orders": ("course_order_window",), "report_course_reviews": ("review_window",),
    "report_user_changes": ("active_user_window", "register_window"),
    "report_hourly_play": ("video_play_window",), "report_play_totals": ("video_play_window",),
    "report_course_exams": ("course_exam_window",), "report_paper_exams": ("paper_exam_window",),
    "report_paper_grades": ("paper_grade_window",), "report_question_answers": ("question_answer_window",),
}


def build_facts(spark: SparkSession, inputs: str, output: str, until: Column | None = None, **params) -> Warehouse:
    """Write facts, dimensions and unreadable records below ``output``; return the warehouse that reads them.

    Every table is replaced whole. ``until`` leaves out feed records that arrived then or later.
    """
    tables = Catalog(spark, output)
    raw = Warehouse(spark, inputs, shared=("changes", "sessions"), until=until, **params)
    done = Warehouse(spark, inputs, shared=(), written=tables, **params)
    tables.write_log(L.log_facts(L.repaired_records(raw.t.app_log, detail=True)))
    tables.write({
        "log_rejects": L.log_quarantine(raw.t.app_log),
        "db_changes_rejects": C.changelog_rejects(raw.t.db_changes),
        "catalog_changes_rejects": C.changelog_rejects(raw.t.catalog_changes),
        "dimension_rows": raw.dims(),
        "source_names": raw.source_names(),
    })
    tables.write({
        "unique_visitor_facts": L.first_visits(done.pages()),
        "bounce_facts": L.bounces(done.pages(), done.p["bounce_within"]),
        "user_register_facts": raw.registers(),
        "comment_facts": raw.comments(),
        "review_facts": raw.reviews(),
        "cart_add_facts": raw.cart_facts(),
        "order_detail_facts": raw.order_facts(),
        "exam_score_facts": X.exam_score_facts(raw.changes(), done.dims()),
        "exam_answer_facts": X.exam_answer_facts(raw.changes(), done.dims()),
    })
    tables.write({"payment_facts": X.payment_facts(raw.changes(), done.order_facts(), raw.p["payment_within"])})
    sinks.write_dimensions(done.dims(), D.routing_rules(raw.t.config_changes), f"{tables.folder}/dims")
    return done


def summaries(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: getattr(warehouse, name)() for name in SUMMARIES}


def build(spark: SparkSession, inputs: str, output: str, **params) -> dict[str, str]:
    """Write all tables under ``output``; return table name to path. A second run over the same inputs changes nothing."""
    done = build_facts(spark, inputs, output, **params)
    done.written.write(summaries(done))
    export = f"{done.written.folder}/export/order_details"
    sinks.write_keyed(X.keyed_export(done.order_facts(), "order_detail_id"), export)
    return {name: done.written.path(name) for name in (*FACTS, *SUMMARIES, *WHOLE)}


def refresh(spark: SparkSession, inputs: str, output: str, **params) -> DataFrame:
    """Bring a built warehouse up to date with its inputs, rewriting only those dates of summaries that change.

    A late record can change other dates than its own, by the first visit of a day or a course's new name, so facts
    are written anew and all dates compared. Returns table_name, dt, rows_before and rows_after of changed dates.
    """
    done = build_facts(spark, inputs, output, **params)
    return done.written.replace_changed(summaries(done))


def warehouse_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load all raw feeds into written tables; return each table's rows per date (dimensions: without a date)."""
    out = out or sinks.scratch_folder(spark)
    build(spark, folder, out)
    tables = Catalog(spark, out)
    dims = tables.table("dimension_rows").groupBy(F.col("sink_table").alias("table_name")).agg(F.count("*").alias("row_count"))
    return tables.counts([*FACTS, *SUMMARIES]).unionByName(dims.withColumn("dt", F.lit(None).cast("date")))


def warehouse_refresh(spark: SparkSession, folder: str, since: str = "2025-06-10T00:00:00Z", out: str | None = None) -> DataFrame:
    """Load what had arrived before ``since``, then the rest; return the dates of summaries that the rest changed."""
    out = out or sinks.scratch_folder(spark)
    before = build_facts(spark, folder, out, until=F.lit(since).cast("timestamp"))
    before.written.write(summaries(before))
    return refresh(spark, folder, out)


def store_daily_reports(tables: Catalog) -> DataFrame:
    """Write all per-day reports of all days from the written summaries, by date; return what was written.

    Dates that are computed again are replaced, others stay.
    """
    dates = [tables.table(name, dated=True).select("dt") for name in SUMMARIES]
    rows = R.daily_reports(lambda name: tables.table(name, dated=True), reduce(DataFrame.unionAll, dates).distinct())
    path = f"{tables.folder}/reports"
    rows.hint("rebalance", "dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path)
    return sinks.read_written(rows, path)


def daily_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load all raw feeds, then compute every report for every day from the written summaries."""
    done = build_facts(spark, folder, out or sinks.scratch_folder(spark))
    done.written.write(summaries(done))
    return store_daily_reports(done.written)


def report_from_tables(spark: SparkSession, output: str, report: str, day) -> DataFrame:
    """Run one per-day report over summaries written by ``build``."""
    s = f"{output.rstrip('/')}/summaries"

    def read(name):
        return sinks.read_summary(spark, f"{s}/{name}")

    # on the partition column itself, so that other days' files are never opened
    inputs = [read(n).filter(F.col("dt") == yyyymmdd_to_date(day)).drop("dt") for n in REPORTS[report]]
    return getattr(R, report)(*inputs, day)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("inputs", help="folder with app_log, db_changes, ... as Parquet datasets")
    parser.add_argument("output", help="folder to write facts/, dims/, summaries/ and export/ into")
    parser.add_argument("--refresh", action="store_true", help="rewrite only those dates of summaries that change")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("campusflow-build").getOrCreate()
    if args.refresh:
        for row in refresh(spark, args.inputs, args.output).orderBy("table_name", "dt").collect():
            print(*row, sep="\t")
        return
    for name, path in build(spark, args.inputs, args.output).items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
