"""The written tables of a warehouse folder, opened and replaced by name.

Facts and summaries are stored by date (``dt``, the UTC date of ``event_time`` or ``stt``), dimensions whole. The
columns of every table are stated here, so an empty table can be read like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.time import utc_date
from campusflow.sources.sinks import scratch_folder

_AT = "kafka_partition int, kafka_offset bigint"
_MONEY = "split_origin_amount decimal(16,2), split_coupon_reduce decimal(16,2), split_final_amount decimal(16,2)"
_LINE = "order_detail_id bigint, order_id bigint, user_id bigint, course_id bigint, course_name string"
_SOURCE = "session_id string, source_code string, source_name string"
_LOG = (f"{_AT}, item_pos int, mid string, uid string, sid string, sc string, vc string, ch string, ar string, "
        "is_new string, page_id string, last_page_id string, item string, item_type string, during_time bigint, "
        "video_id string, play_sec double, event_time timestamp, record string")
_WINDOW = "stt timestamp, edt timestamp"
_EXAMS = "duration_sec bigint, score decimal(20,2), exam_num bigint, avg_score double, avg_during_sec double"

LOG_KINDS = ("start", "error", "page", "display", "action", "video")

FACTS = {f"log_{kind}": _LOG for kind in LOG_KINDS} | {
    "unique_visitor_facts": f"uid string, mid string, sid string, sc string, vc string, ch string, ar string, "
                            f"page_id string, is_new string, event_time timestamp, {_AT}",
    "bounce_facts": f"{_AT}, mid string, sid string, sc string, vc string, ch string, ar string, is_new string, "
                    "event_time timestamp",
    "user_register_facts": f"{_AT}, user_id bigint, date_id date, create_time timestamp, event_time timestamp",
    "comment_facts": f"{_AT}, id bigint, user_id bigint, chapter_id bigint, course_id bigint, comment_txt string, "
                     "date_id date, create_time timestamp, event_time timestamp",
    "review_facts": f"{_AT}, id bigint, user_id bigint, course_id bigint, review_txt string, review_stars int, "
                    "date_id date, create_time timestamp, event_time timestamp",
    "cart_add_facts": f"{_AT}, id bigint, user_id bigint, course_id bigint, course_name string, "
                      f"cart_price decimal(16,2), {_SOURCE}, event_time timestamp",
    "order_detail_facts": f"{_LINE}, province_id bigint, province_name string, {_SOURCE}, {_MONEY}, "
                          "order_status string, event_time timestamp",
    "payment_facts": f"{_LINE}, {_MONEY}, {_SOURCE}, payment_type string, callback_time timestamp, "
                     "event_time timestamp",
    "exam_score_facts": f"{_AT}, exam_id bigint, paper_id bigint, user_id bigint, course_id bigint, "
                        "duration_sec bigint, total_score decimal(16,2), question_id bigint, answer string, "
                        "is_correct string, score decimal(16,2), event_time timestamp",
    "exam_answer_facts": f"{_AT}, exam_id bigint, paper_id bigint, course_id bigint, question_id bigint, "
                         "user_id bigint, answer string, is_correct string, score decimal(16,2), "
                         "score_value decimal(16,2), event_time timestamp",
}

SUMMARIES = {
    "traffic_window": f"{_WINDOW}, sc string, source_site string, source_url string, vc string, ch string, ar string, "
                      "is_new string, uv_ct bigint, sv_ct bigint, pv_ct bigint, dur_sum bigint, uj_ct bigint",
    "keyword_window": f"{_WINDOW}, keyword string, keyword_count bigint",
    "page_visitor_window": f"{_WINDOW}, home_uv_ct bigint, course_detail_uv_ct bigint",
    "source_visitor_window": f"{_WINDOW}, sc string, source string, count bigint",
    "register_window": f"{_WINDOW}, register_ct bigint",
    "active_user_window": f"{_WINDOW}, active_ct bigint, back_ct bigint",
    "cart_user_window": f"{_WINDOW}, cart_add_uu_ct bigint",
    "payment_user_window": f"{_WINDOW}, payment_suc_unique_user_count bigint, payment_suc_new_user_count bigint",
    "course_order_window": f"{_WINDOW}, course_id bigint, course_name string, subject_id bigint, subject_name string, "
                           "category_id bigint, category_name string, order_count bigint, user_count bigint, "
                           "order_amount decimal(20,2)",
    "source_province_order_window": f"{_WINDOW}, source string, province string, count bigint, times bigint, "
                                    "amount decimal(20,2)",
    "video_play_window": f"{_WINDOW}, chapter_id bigint, chapter_name string, play_count bigint, play_sec_sum double, "
                         "viewer_count bigint, avg_sec_per_viewer double",
    "review_window": f"{_WINDOW}, course_id bigint, course_name string, review_ct bigint, star_sum bigint, "
                     "five_star_ct bigint",
    "comment_window": f"{_WINDOW}, course_id bigint, course_name string, comment_ct bigint",
    "course_exam_window": f"{_WINDOW}, course_id bigint, {_EXAMS}",
    "paper_exam_window": f"{_WINDOW}, paper_id bigint, {_EXAMS}",
    "paper_grade_window": f"{_WINDOW}, paper_id bigint, great_group bigint, good_group bigint, mid_group bigint, "
                          "poor_group bigint, ct bigint",
    "question_answer_window": f"{_WINDOW}, question_id bigint, correct_ct bigint, answer_ct bigint, "
                              "correct_percent double, correct_uv_ct bigint, answer_uv_ct bigint, "
                              "correct_uv_percent double",
}

#: Dimension rows in one shape (sink_table, pk, row), latest source names, and records that could not be read.
WHOLE = {
    "dimension_rows": "pk string, row map<string,string>, sink_table string",
    "source_names": "id bigint, source_site string, source_url string",
    "log_rejects": f"{_AT}, value string, reason string",
    "db_changes_rejects": f"{_AT}, value string, reason string",
    "catalog_changes_rejects": f"{_AT}, value string, reason string",
}

#: Tables that are written at a time; each is a Spark job of its own.
WRITERS = 6


class Catalog:
    """The tables below one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def path(self, name: str) -> str:
        if name in SUMMARIES:
            return f"{self.folder}/summaries/{name}"
        if name.removeprefix("log_") in LOG_KINDS:
            return f"{self.folder}/facts/log"
        return f"{self.folder}/facts/{name}" if name in FACTS else f"{self.folder}/whole/{name}"

    def table(self, name: str, dated: bool = False) -> DataFrame:
        """A written table; ``dated`` adds its partition column ``dt``, on which filters prune files."""
        if name in WHOLE:
            return self.spark.read.schema(WHOLE[name]).parquet(self.path(name))
        if name.removeprefix("log_") in LOG_KINDS:
            rows = self.log().where(F.col("kind") == name.removeprefix("log_")).drop("kind")
        else:
            rows = self.spark.read.schema(f"{(FACTS | SUMMARIES)[name]}, dt date").parquet(self.path(name))
        return rows if dated else rows.drop("dt")

    def log(self) -> DataFrame:
        """The click log's six fact tables in one, by ``kind`` and ``dt``."""
        return self.spark.read.schema(f"{_LOG}, kind string, dt date").parquet(f"{self.folder}/facts/log")

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the named tables whole, several at a time."""

        def one(name: str) -> None:
            if name in WHOLE:
                parts = ["sink_table"] if name == "dimension_rows" else []
                tables[name].write.mode("overwrite").partitionBy(*parts).parquet(self.path(name))
            else:
                self._write_dated(self.dated(name, tables[name]), self.path(name))

        self._each(one, tables)

    def write_log(self, facts: DataFrame) -> None:
        """Replace the six fact tables of the click log, whose rows ``facts`` holds by ``kind``, in one pass."""
        self._write_dated(facts.withColumn("dt", utc_date(F.col("event_time"))), f"{self.folder}/facts/log", "kind")

    def dated(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` with the columns of table ``name`` and ``dt``."""
        columns = self.spark.createDataFrame([], (FACTS | SUMMARIES)[name]).columns
        return rows.select(*columns, utc_date(F.col("stt" if name in SUMMARIES else "event_time")).alias("dt"))

    def counts(self, names: Iterable[str]) -> DataFrame:
        """Rows of each named table per date: table_name, dt and row_count."""
        parts = [self.table(n, dated=True).groupBy("dt").agg(F.count("*").alias("row_count"))
                 .select(F.lit(n).alias("table_name"), "dt", "row_count") for n in names]
        return reduce(DataFrame.unionAll, parts)

    def replace_changed(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Bring summaries to the state of ``tables``, rewriting only dates whose rows differ.

        Returns one row per rewritten date: table_name, dt, rows_before and rows_after. The order of rows and the
        rounding of doubles make no difference. New rows are written aside once, compared by a fingerprint of each
        date, and only changed dates are copied into place.
        """
        aside = Catalog(self.spark, scratch_folder(self.spark))
        aside.write(tables)
        marks = [where._fingerprints(name, F.lit(new)) for name in tables for where, new in ((self, False), (aside, True))]
        changed = reduce(DataFrame.unionAll, marks).groupBy("table_name", "dt").agg(
            *[F.coalesce(F.max(F.when(F.col("new") == new, F.col("n"))), F.lit(0)).alias(f"rows_{state}")
              for new, state in ((False, "before"), (True, "after"))],
            (F.count_distinct("n", "mark_a", "mark_b") + F.when(F.count("*") == 1, 1).otherwise(0)).alias("states"),
        ).where("states > 1").drop("states")
        rows = changed.collect()  # one for each table and date

        def one(name: str) -> None:
            mine = [r for r in rows if r.table_name == name]
            kept = [r.dt for r in mine if r.rows_after]
            if kept:
                fresh = aside.table(name, dated=True).where(F.col("dt").isin(kept))
                self._write_dated(fresh, self.path(name), mode="dynamic")
            for gone in (r.dt for r in mine if not r.rows_after):
                self.table(name).limit(0).coalesce(1).write.mode("overwrite").parquet(f"{self.path(name)}/dt={gone}")

        self._each(one, sorted({r.table_name for r in rows}))
        return self.spark.createDataFrame(rows, "table_name string, dt date, rows_before bigint, rows_after bigint")

    def _fingerprints(self, name: str, new) -> DataFrame:
        table = self.table(name, dated=True)
        values = [F.round(c, 6) if t == "double" else F.col(c) for c, t in table.dtypes if c != "dt"]
        # A hash skips nulls, so each value says whether it is one.
        whole = [x for v in values for x in (v, v.isNull())]
        marks = [F.sum(F.xxhash64(F.lit(seed), *whole).cast("decimal(38,0)")).alias(f"mark_{seed}") for seed in "ab"]
        return table.groupBy("dt").agg(F.count("*").alias("n"), *marks).select(
            F.lit(name).alias("table_name"), "dt", new.alias("new"), "n", "mark_a", "mark_b")

    def _write_dated(self, rows: DataFrame, path: str, *parts: str, mode: str = "static") -> None:
        # Rows of a date come together, which spares a file per task and date; Spark splits dates with many rows.
        rows.hint("rebalance", *parts, "dt").write.mode("overwrite").option("partitionOverwriteMode", mode) \
            .partitionBy(*parts, "dt").parquet(path)

    def _each(self, write, names: Iterable[str]) -> None:
        with ThreadPoolExecutor(WRITERS) as pool:
            list(pool.map(write, names))
