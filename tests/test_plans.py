"""Physical plans of the batch jobs: pruned scans, no cartesian products, no row-at-a-time Python."""

import pytest

from campusflow.plans import queries as q

NAMES = ["traffic_window", "order_detail_facts", "dimension_sync", "question_answer_window", "late_log_rows",
         "bounce_facts", "course_order_window", "report_source_conversion", "first_payments"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, data_dir, name):
    text = plan(getattr(q, name)(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text


def test_log_scan_reads_only_the_topic_columns(spark, data_dir):
    from campusflow.operators import logs as L
    from campusflow.sources.tables import load

    text = plan(L.bounce_facts(load(spark, f"{data_dir}/sf0.001", "app_log")))
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,kafka_time:timestamp,value:string>" in text


def test_records_are_parsed_once_and_filters_stay_above_the_parse(spark, data_dir):
    from campusflow.operators import logs as L
    from campusflow.sources.tables import load

    text = plan(L.unique_visitor_facts(load(spark, f"{data_dir}/sf0.001", "app_log")))
    assert "DataFilters: []" in text


def test_fields_of_a_record_are_read_in_one_pass(spark):
    from conftest import topic

    from campusflow.operators import logs as L

    fields = L.parsed_fields(topic(spark, [{"ts": 1}]))
    # The text as a whole, what follows it, and the two parts that may be present without being objects.
    assert fields._jdf.queryExecution().optimizedPlan().toString().count("try_variant_get") <= 5


def test_searches_are_read_without_the_fields_of_other_jobs(spark, data_dir):
    text = plan(q.Warehouse(spark, f"{data_dir}/sf0.001").keyword_tokens())
    assert "app_log.parquet" in text and "during_time" not in text and "play_sec" not in text


def test_keyword_udf_is_arrow_batched(spark, data_dir):
    text = plan(q.keyword_tokens(spark, f"{data_dir}/sf0.001"))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_report_filter_reaches_the_written_summary(spark, tmp_path):
    import datetime as dt

    from campusflow.operators import reports as R
    from campusflow.sources import sinks

    rows = [(dt.datetime(2025, 6, d, 1, tzinfo=dt.timezone.utc), 1) for d in (9, 10, 11)]
    sinks.write_summary(spark.createDataFrame(rows, "stt timestamp, register_ct bigint"), str(tmp_path / "s"))
    read = sinks.read_summary(spark, str(tmp_path / "s")).drop("dt")
    assert R.report_user_changes(read.select("stt", read.register_ct.alias("active_ct"),
                                             read.register_ct.alias("back_ct")), read, 20250610).count() == 3


def test_report_over_written_summaries_reads_one_day(spark, tmp_path):
    import datetime as dt

    from campusflow.plans.jobs import report_from_tables
    from campusflow.sources import sinks

    stt = [dt.datetime(2025, 6, d, 1, tzinfo=dt.timezone.utc) for d in (9, 10, 11)]
    rows = spark.createDataFrame([(t, "word", 2) for t in stt], "stt timestamp, keyword string, keyword_count bigint")
    sinks.write_summary(rows, str(tmp_path / "summaries" / "keyword_window"))
    report = report_from_tables(spark, str(tmp_path), "report_keywords", 20250610)
    assert "PartitionFilters: [isnotnull(dt" in plan(report)
    assert report.count() == 1


def test_hot_keys_are_bucketed_or_combined(spark, data_dir):
    import re

    from campusflow.operators import logs as L
    from campusflow.sources.tables import load

    app_log = load(spark, f"{data_dir}/sf0.001", "app_log")
    text = plan(L.bounce_facts(app_log))
    # The per-device ordering runs per (device, time bucket); only the small link table is per device.
    assert re.search(r"hashpartitioning\(mid#\d+, _bucket#\d+L?", text)
    visits = plan(L.unique_visitor_facts(app_log))
    # Daily first visits are an aggregate with a partial (map-side) step, not a window.
    assert "partial_min_by" in visits and "Window [" not in visits


def test_jobs_on_pages_parse_only_the_fields_of_pages_and_videos(spark, data_dir):
    columns = q.Warehouse(spark, f"{data_dir}/sf0.001", shared=()).log_records().columns
    assert "during_time" in columns and "play_sec" in columns
    assert not {"item", "n_displays", "action_ts", "has_err"} & set(columns)


def test_sessions_come_from_the_parsed_log_of_the_job(spark, data_dir):
    w = q.Warehouse(spark, f"{data_dir}/sf0.001")
    w.pages()
    assert "app_log.parquet" not in plan(w.sessions())
    alone = q.Warehouse(spark, f"{data_dir}/sf0.001").sessions()
    assert sorted(w.sessions().collect(), key=str) == sorted(alone.collect(), key=str)


def test_whole_records_pass_the_join_with_their_devices_unsorted(spark, data_dir):
    """A merge join would hold and sort the texts of all records of a task."""
    from campusflow.operators import logs as L
    from campusflow.sources.tables import load

    text = plan(L.repaired_records(load(spark, f"{data_dir}/sf0.001", "app_log"), detail=True))
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text
    keys = next(line for line in text.splitlines() if "HashAggregate(keys=[_text_key" in line).split("functions=")[0]
    assert "record#" in keys and "page_id#" not in keys
