"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(one Parquet dataset per table: app_log, db_changes, catalog_changes,
config_changes, province_snapshot, source_snapshot) and returns a
DataFrame.  Parameters default to the production settings; reports take a
``day`` (yyyymmdd).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.text import keyword_array
from campusflow.functions.time import seconds_of, yyyymmdd_to_date
from campusflow.operators import changelog as C
from campusflow.operators import dimensions as D
from campusflow.operators import facts as X
from campusflow.operators import feeds as H
from campusflow.operators import logs as L
from campusflow.operators import references as E
from campusflow.operators import reports as R
from campusflow.operators import sequences as Q
from campusflow.operators import sessions as V
from campusflow.operators import summaries as S
from campusflow.sources import sinks
from campusflow.sources.catalog import Catalog
from campusflow.sources.sinks import materialize
from campusflow.sources.tables import FEEDS, Tables
from campusflow.sources.topics import read_from_offsets

REPORT_DAY = 20250610

#: Fields of the click log that pages, videos and what is made of them need. Others would only be parsed and shuffled.
LOG_FIELDS = [f for f in L.LOG_FIELDS if f not in ("has_err", "item", "item_type", "n_displays", "action_ts")]


class Warehouse:
    """The warehouse's derived tables over one folder of inputs, built lazily and shared.

    Intermediate DataFrames are created once per instance, so a job that uses
    the same facts in several places reads and parses the inputs once per
    plan branch; Spark reuses identical shuffle stages between branches.  With
    ``written``, facts and dimensions are opened there by name instead, and no
    raw feed is read.  With ``day``, click-log summaries are only complete for windows that start on that UTC day.
    """

    def __init__(self, spark: SparkSession, folder: str, shared: tuple[str, ...] = ("log_records",),
                 until: Column | None = None, written: Catalog | None = None, day=None, **params):
        self.spark = spark
        self.day = day
        self.t = Tables(spark, folder, until)
        self.written = written
        # The parsed, deduplicated click log feeds the new-visitor repair twice
        # (per-device first records and the records themselves), so it is
        # computed once per job by default.
        self.shared = set(shared)
        self.p = {
            "bounce_within": "3 seconds",
            "order_within": "10 seconds",
            "payment_within": "1800 seconds",
            "gap_days": 3,
            "dictionary": None,
            "sizes": {},
        }
        self.p.update(params)
        self._cache: dict[str, DataFrame] = {}

    def _once(self, name, build, table: str | None = None):
        if name not in self._cache:
            if table and self.written:
                self._cache[name] = self.written.table(table)
                return self._cache[name]
            df = build()
            if name in self.shared:
                # A base read by several branches of one job is computed once and
                # read back, instead of each branch re-parsing the raw feeds.
                df = materialize(df)
            self._cache[name] = df
        return self._cache[name]

    def size(self, summary: str, default: str) -> str:
        return self.p["sizes"].get(summary, default)

    # Click log
    def log_records(self) -> DataFrame:
        return self._once("log_records", lambda: L.log_records(self.t.app_log, fields=LOG_FIELDS))

    def pages(self) -> DataFrame:
        if self.written:
            return self._once("pages", lambda: self.written.table("log_page").withColumn("ts", F.unix_millis("event_time")))
        return self._once("pages", self._pages)

    def _pages(self) -> DataFrame:
        records = self.log_records()
        pages = records.filter(L.record_kind() == "page")
        if self.day is not None:
            # The day's last window may end after it, and a bounce is known some time after its page.
            after = max(seconds_of(self.size(name, "10 seconds")) for name in ("traffic_window", "source_visitor_window"))
            pages = L.pages_around(pages, yyyymmdd_to_date(self.day), after + seconds_of(self.p["bounce_within"]))
        return L.repair_records(pages, L.first_claims(records)).drop(
            "kafka_time", "is_new_claim", "has_start", "has_video", "has_page", "video_id", "play_sec", "kind")

    def videos(self) -> DataFrame:
        return self._once("videos", lambda: L.video_fields(self.t.app_log, ["uid", "video_id", "play_sec"]), "log_video")

    def sessions(self) -> DataFrame:
        """Sources of sessions, from the parsed click log if the job has it, else from the three fields they need."""
        parsed = "log_records" in self._cache
        return self._once("sessions", lambda: L.sessions_of(self.log_records()) if parsed else L.session_sources(self.t.app_log))

    def visits(self) -> DataFrame:
        if self.written:
            return self._once("visits", lambda: self.written.table("unique_visitor_facts", dated=True))
        return self._once("visits", lambda: L.first_visits(self.pages()))

    def bounces(self) -> DataFrame:
        return self._once("bounces", lambda: L.bounces(self.pages(), self.p["bounce_within"]), "bounce_facts")

    def keyword_tokens(self) -> DataFrame:
        def build():
            # Searches need neither the repaired flag nor most fields, and are read once.
            pages = self.pages() if self.written else L.page_fields(self.t.app_log, ["page_id", "item_type", "item"])
            search = pages.filter(
                (F.col("page_id") == "course_list") & (F.col("item_type") == "keyword") & F.col("item").isNotNull()
            )
            words = keyword_array(F.col("item"), self.p["dictionary"])
            return search.select("kafka_partition", "kafka_offset", "event_time",
                                 F.explode(words).alias("keyword"))
        return self._once("keyword_tokens", build)

    def returns(self) -> DataFrame:
        return self._once("returns", lambda: Q.returning_user_visits(self.visits(), self.p["gap_days"]))

    # Change feeds and dimensions
    def changes(self) -> DataFrame:
        return self._once("changes", lambda: C.changelog_rows(self.t.db_changes))

    def dims(self) -> DataFrame:
        return self._once("dims", lambda: D.dimension_sync(self.t.catalog_changes, self.t.config_changes),
                          "dimension_rows")

    def source_names(self) -> DataFrame:
        return self._once("source_names", lambda: D.source_names(self.t.config_changes), "source_names")

    def hierarchy(self) -> DataFrame:
        return self._once("hierarchy", lambda: D.course_hierarchy(self.dims()))

    def order_facts(self) -> DataFrame:
        return self._once("order_facts", lambda: X.order_detail_facts(
            self.changes(), self.sessions(), self.t.source_snapshot, self.t.province_snapshot,
            self.p["order_within"]), "order_detail_facts")

    def registers(self) -> DataFrame:
        return self._once("registers", lambda: X.user_register_facts(self.changes()), "user_register_facts")

    def comments(self) -> DataFrame:
        return self._once("comments", lambda: X.comment_facts(self.changes()), "comment_facts")

    def reviews(self) -> DataFrame:
        return self._once("reviews", lambda: X.review_facts(self.changes()), "review_facts")

    def payment_facts(self) -> DataFrame:
        return self._once("payment_facts", lambda: X.payment_facts(
            self.changes(), self.order_facts(), self.p["payment_within"]), "payment_facts")

    def cart_facts(self) -> DataFrame:
        return self._once("cart_facts", lambda: X.cart_add_facts(self.changes(), self.sessions(),
                                                                  self.t.source_snapshot), "cart_add_facts")

    def score_facts(self) -> DataFrame:
        return self._once("score_facts", lambda: X.exam_score_facts(self.changes(), self.dims()), "exam_score_facts")

    def answer_facts(self) -> DataFrame:
        return self._once("answer_facts", lambda: X.exam_answer_facts(self.changes(), self.dims()),
                          "exam_answer_facts")

    def exam_rows(self) -> DataFrame:
        return self._once("exam_rows", lambda: S.exam_rows(self.score_facts()))

    # Summaries
    def traffic_window(self) -> DataFrame:
        return self._once("traffic_window", lambda: S.traffic_window(
            S.traffic_measures(self.pages(), self.visits(), self.bounces()), self.t.source_snapshot,
            self.size("traffic_window", "5 seconds")))

    def keyword_window(self) -> DataFrame:
        return S.keyword_window(self.keyword_tokens(), self.size("keyword_window", "5 seconds"))

    def page_visitor_window(self) -> DataFrame:
        return S.page_visitor_window(self.pages(), self.size("page_visitor_window", "5 seconds"))

    def source_visitor_window(self) -> DataFrame:
        return S.source_visitor_window(self.visits(), self.source_names(),
                                       self.size("source_visitor_window", "10 seconds"))

    def register_window(self) -> DataFrame:
        return S.register_window(self.registers(), self.size("register_window", "5 seconds"))

    def active_user_window(self) -> DataFrame:
        return S.active_user_window(self.visits(), self.returns(), self.size("active_user_window", "10 seconds"))

    def cart_user_window(self) -> DataFrame:
        return S.cart_user_window(self.cart_facts(), self.size("cart_user_window", "5 seconds"))

    def payment_user_window(self) -> DataFrame:
        return S.payment_user_window(Q.first_payments(self.payment_facts()),
                                     self.size("payment_user_window", "5 seconds"))

    def course_order_window(self) -> DataFrame:
        return self._once("course_order_window", lambda: S.course_order_window(
            self.order_facts(), self.hierarchy(), self.size("course_order_window", "5 seconds")))

    def source_province_order_window(self) -> DataFrame:
        return self._once("source_province_order_window", lambda: S.source_province_order_window(
            self.order_facts(), self.size("source_province_order_window", "10 seconds")))

    def video_play_window(self) -> DataFrame:
        dims = self.dims()
        return S.video_play_window(
            self.videos(),
            D.dimension(dims, "dim_video_info", {"chapter_id": "bigint"}),
            D.dimension(dims, "dim_chapter_info", {"chapter_name": "string"}),
            self.size("video_play_window", "5 seconds"),
        )

    def comment_window(self) -> DataFrame:
        return S.comment_window(self.comments(), self.hierarchy(),
                                self.size("comment_window", "5 seconds"))

    def review_window(self) -> DataFrame:
        return S.review_window(self.reviews(), self.hierarchy(), self.size("review_window", "5 seconds"))

    def course_exam_window(self) -> DataFrame:
        return S.exam_window(self.exam_rows(), "course_id", self.size("course_exam_window", "2 hours"))

    def paper_exam_window(self) -> DataFrame:
        return S.exam_window(self.exam_rows(), "paper_id", self.size("paper_exam_window", "2 hours"))

    def paper_grade_window(self) -> DataFrame:
        return S.paper_grade_window(self.exam_rows(), self.size("paper_grade_window", "2 hours"))

    def question_answer_window(self) -> DataFrame:
        return S.question_answer_window(Q.with_answer_flags(self.answer_facts()),
                                        self.size("question_answer_window", "2 hours"))


# Bases worth computing once per job: the parsed click log when a job reads it in
# several branches, the parsed change feed when facts read several of its tables
# (order lines, orders, payments, exams), and order facts when several summaries
# read them.  Each is written once as Parquet to the shared folder and read back.
LOG = ("log_records", "pages")
CHANGES = ("log_records", "changes")
ORDERS = ("log_records", "changes", "order_facts")


def _w(spark: SparkSession, folder: str, shared: tuple[str, ...] = ("log_records",), **params) -> Warehouse:
    return Warehouse(spark, folder, shared=shared, **params)


# Each job writes its result table below ``out`` and returns what it wrote; without
# ``out`` the table goes to a new folder below the session's shared one.

def _path(rows: DataFrame, name: str, out: str | None) -> str:
    return f"{(out or sinks.scratch_folder(rows.sparkSession)).rstrip('/')}/{name}"


def _summary(rows: DataFrame, name: str, out: str | None) -> DataFrame:
    """Write a summary by date. An existing table keeps the dates that ``rows`` lacks, and they are returned too."""
    path = _path(rows, name, out)
    sinks.write_summary(rows, path)
    return sinks.read_written(rows, path)


def _facts(rows: DataFrame, name: str, out: str | None) -> DataFrame:
    path = _path(rows, name, out)
    sinks.write_facts(rows, path)
    return sinks.read_written(rows, path)


# Parsing, rejects and raw reads

def changelog_rows(spark: SparkSession, folder: str, feed: str = "db_changes", out: str | None = None) -> DataFrame:
    """Valid change rows; records that are no JSON objects go to the table ``<feed>_rejects``."""
    records = getattr(Tables(spark, folder), feed)
    _facts(C.changelog_rejects(records), f"{feed}_rejects", out)
    return C.changelog_rows(records)


def log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return L.log_quarantine(Tables(spark, folder).app_log)


def topic_read_from_offsets(spark: SparkSession, folder: str, topic: str = "app_log",
                            offsets: Mapping[int, int] | None = None) -> DataFrame:
    rows = read_from_offsets(getattr(Tables(spark, folder), topic), offsets)
    return rows.select(F.lit(topic).alias("topic"), "kafka_partition", "kafka_offset", "kafka_time", "value")


def log_split(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the six fact tables of the click log and its rejects; return one row per fact."""
    app_log = Tables(spark, folder).app_log
    tables = Catalog(spark, out or sinks.scratch_folder(spark))
    tables.write_log(L.log_facts(L.repaired_records(app_log, detail=True)))
    tables.write({"log_rejects": L.log_quarantine(app_log)})
    return tables.log().select("kafka_partition", "kafka_offset", "kind", "item_pos", "mid", "is_new", "event_time")


def log_topics_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The facts of the click log as JSON records, in one folder of JSON lines per topic, as read back from there."""
    records = L.topic_records(L.log_facts(L.repaired_records(Tables(spark, folder).app_log, detail=True)))
    path = _path(records, "log_topics", out)
    sinks.write_topics(records, path)
    return L.read_topic_records(sinks.read_topics(spark, path, records.schema))


def feed_health(spark: SparkSession, folder: str, offsets: Mapping[str, Mapping[int, int]] | None = None) -> DataFrame:
    """Gaps, unreadable records, repeats and delay per partition of all raw feeds.

    ``offsets`` names the first offset to read per feed and partition; the rest is read from its start.
    """
    tables = Tables(spark, folder)
    return H.feed_health({name: getattr(tables, name) for name in FEEDS}, offsets)


def session_sources(spark: SparkSession, folder: str) -> DataFrame:
    # A single pass that parses only the three fields it needs.
    return L.session_sources(Tables(spark, folder).app_log)


def session_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each click session with its source, activity and the carts, orders and payments it led to."""
    w = _w(spark, folder, (*ORDERS, "sessions"))
    pages = w.pages()
    return V.session_outcomes(w.sessions(), pages, w.cart_facts(), w.order_facts(), w.payment_facts(), w.t.source_snapshot)


def unique_visitor_facts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    rows = _w(spark, folder).visits().select(
        "uid", "dt", "mid", "sid", "sc", "page_id", "is_new", "event_time", "kafka_partition", "kafka_offset")
    return _facts(rows, "unique_visitor_facts", out)


def bounce_facts(spark: SparkSession, folder: str, within="3 seconds", out: str | None = None) -> DataFrame:
    rows = _w(spark, folder, bounce_within=within).bounces().select(
        "kafka_partition", "kafka_offset", "mid", "sid", "sc", "is_new", "event_time")
    return _facts(rows, "bounce_facts", out)


def late_log_rows(spark: SparkSession, folder: str, window="5 seconds", delay="15 seconds") -> DataFrame:
    return L.late_log_rows(Tables(spark, folder).app_log, window, delay)


def keyword_tokens(spark: SparkSession, folder: str, dictionary: Iterable[str] | None = None) -> DataFrame:
    return _w(spark, folder, dictionary=dictionary).keyword_tokens().select(
        "kafka_partition", "kafka_offset", "keyword")


def returning_user_visits(spark: SparkSession, folder: str, gap_days: int = 3) -> DataFrame:
    return _w(spark, folder, gap_days=gap_days).returns()


# Dimensions

def dimension_sync(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Current rows of all dimensions; each is also written as a table of its own, with text columns."""
    w = _w(spark, folder, ("dims",))
    sinks.write_dimensions(w.dims(), D.routing_rules(w.t.config_changes), _path(w.dims(), "dims", out))
    return w.dims()


def dimension_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every version of each dimension row with its validity interval, written to one folder per dimension."""
    t = Tables(spark, folder)
    rows = D.dimension_history(t.catalog_changes, t.config_changes)
    path = _path(rows, "dimension_history", out)
    sinks.write_facts(rows, path, "sink_table")
    return sinks.read_written(rows, path)


def stale_dimension_refs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Facts per table and day whose course, source or province was unknown at their time; the facts are written."""
    w = _w(spark, folder, ("log_records", "sessions"))
    feeds = [C.changelog_rows(getattr(w.t, name)).withColumn("feed", F.lit(name)) for name in ("db_changes", "presale_changes")]
    pages = w.pages()
    found = E.change_references(feeds[0].unionByName(feeds[1]), w.sessions()).unionByName(E.page_references(pages))
    history = D.dimension_history(w.t.catalog_changes, w.t.config_changes)
    return E.stale_counts(_facts(E.stale_references(found, history, w.t.province_snapshot), "stale_references", out))


def dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return D.dimension_upsert(Tables(spark, folder).catalog_changes)


def course_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder, CHANGES).hierarchy()


# Facts

def user_register_facts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _facts(X.user_register_facts(_w(spark, folder).changes()), "user_register_facts", out)


def comment_facts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _facts(X.comment_facts(_w(spark, folder).changes()), "comment_facts", out)


def review_facts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _facts(X.review_facts(_w(spark, folder).changes()), "review_facts", out)


def cart_add_facts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _facts(_w(spark, folder).cart_facts(), "cart_add_facts", out)


def order_detail_facts(spark: SparkSession, folder: str, within="10 seconds", out: str | None = None) -> DataFrame:
    return _facts(_w(spark, folder, CHANGES, order_within=within).order_facts(), "order_detail_facts", out)


def payment_facts(spark: SparkSession, folder: str, within="1800 seconds", out: str | None = None) -> DataFrame:
    return _facts(_w(spark, folder, CHANGES, payment_within=within).payment_facts(), "payment_facts", out)


def exam_score_facts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _facts(_w(spark, folder, CHANGES).score_facts(), "exam_score_facts", out)


def exam_answer_facts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _facts(_w(spark, folder, CHANGES).answer_facts(), "exam_answer_facts", out)


def order_facts_keyed_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Order lines as key and JSON value, written as JSON lines for an upsert topic."""
    records = X.keyed_export(_w(spark, folder, CHANGES).order_facts(), "order_detail_id")
    path = _path(records, "order_facts_keyed_export", out)
    sinks.write_keyed(records, path)
    return spark.read.schema(records.schema).json(path)


def first_payments(spark: SparkSession, folder: str) -> DataFrame:
    return Q.first_payments(_w(spark, folder, CHANGES).payment_facts())


def first_answer_flags(spark: SparkSession, folder: str) -> DataFrame:
    return Q.first_answer_flags(_w(spark, folder, CHANGES).answer_facts())


# Summaries

def traffic_window(spark: SparkSession, folder: str, size="5 seconds", within="3 seconds",
                   out: str | None = None) -> DataFrame:
    rows = _w(spark, folder, LOG, bounce_within=within, sizes={"traffic_window": size}).traffic_window()
    return _summary(rows, "traffic_window", out)


def keyword_window(spark: SparkSession, folder: str, size="5 seconds", out: str | None = None) -> DataFrame:
    return _summary(_w(spark, folder, sizes={"keyword_window": size}).keyword_window(), "keyword_window", out)


def page_visitor_window(spark: SparkSession, folder: str, size="5 seconds", out: str | None = None) -> DataFrame:
    rows = _w(spark, folder, sizes={"page_visitor_window": size}).page_visitor_window()
    return _summary(rows, "page_visitor_window", out)


def source_visitor_window(spark: SparkSession, folder: str, size="10 seconds", out: str | None = None) -> DataFrame:
    rows = _w(spark, folder, sizes={"source_visitor_window": size}).source_visitor_window()
    return _summary(rows, "source_visitor_window", out)


def register_window(spark: SparkSession, folder: str, size="5 seconds", out: str | None = None) -> DataFrame:
    return _summary(_w(spark, folder, sizes={"register_window": size}).register_window(), "register_window", out)


def active_user_window(spark: SparkSession, folder: str, size="10 seconds", gap_days: int = 3,
                       out: str | None = None) -> DataFrame:
    rows = _w(spark, folder, gap_days=gap_days, sizes={"active_user_window": size}).active_user_window()
    return _summary(rows, "active_user_window", out)


def cart_user_window(spark: SparkSession, folder: str, size="5 seconds", out: str | None = None) -> DataFrame:
    return _summary(_w(spark, folder, sizes={"cart_user_window": size}).cart_user_window(), "cart_user_window", out)


def payment_user_window(spark: SparkSession, folder: str, size="5 seconds", out: str | None = None) -> DataFrame:
    rows = _w(spark, folder, CHANGES, sizes={"payment_user_window": size}).payment_user_window()
    return _summary(rows, "payment_user_window", out)


def course_order_window(spark: SparkSession, folder: str, size="5 seconds", out: str | None = None) -> DataFrame:
    rows = _w(spark, folder, CHANGES, sizes={"course_order_window": size}).course_order_window()
    return _summary(rows, "course_order_window", out)


def source_province_order_window(spark: SparkSession, folder: str, size="10 seconds",
                                 out: str | None = None) -> DataFrame:
    rows = _w(spark, folder, CHANGES, sizes={"source_province_order_window": size}).source_province_order_window()
    return _summary(rows, "source_province_order_window", out)


def video_play_window(spark: SparkSession, folder: str, size="5 seconds", out: str | None = None) -> DataFrame:
    rows = _w(spark, folder, CHANGES, sizes={"video_play_window": size}).video_play_window()
    return _summary(rows, "video_play_window", out)


def review_window(spark: SparkSession, folder: str, size="5 seconds", out: str | None = None) -> DataFrame:
    return _summary(_w(spark, folder, CHANGES, sizes={"review_window": size}).review_window(), "review_window", out)


def comment_window(spark: SparkSession, folder: str, size="5 seconds", out: str | None = None) -> DataFrame:
    """Chapter comments per course in tumbling windows."""
    return _summary(_w(spark, folder, CHANGES, sizes={"comment_window": size}).comment_window(), "comment_window", out)


def course_exam_window(spark: SparkSession, folder: str, size="2 hours", out: str | None = None) -> DataFrame:
    rows = _w(spark, folder, CHANGES, sizes={"course_exam_window": size}).course_exam_window()
    return _summary(rows, "course_exam_window", out)


def paper_exam_window(spark: SparkSession, folder: str, size="2 hours", out: str | None = None) -> DataFrame:
    rows = _w(spark, folder, CHANGES, sizes={"paper_exam_window": size}).paper_exam_window()
    return _summary(rows, "paper_exam_window", out)


def paper_grade_window(spark: SparkSession, folder: str, size="2 hours", out: str | None = None) -> DataFrame:
    rows = _w(spark, folder, CHANGES, sizes={"paper_grade_window": size}).paper_grade_window()
    return _summary(rows, "paper_grade_window", out)


def question_answer_window(spark: SparkSession, folder: str, size="2 hours", out: str | None = None) -> DataFrame:
    rows = _w(spark, folder, CHANGES, sizes={"question_answer_window": size}).question_answer_window()
    return _summary(rows, "question_answer_window", out)


# Reports

def report_source_visitors(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_source_visitors(_w(spark, folder, LOG, day=day).traffic_window(), day)


def report_source_sessions(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_source_sessions(_w(spark, folder, LOG, day=day).traffic_window(), day)


def report_pages_per_session(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_pages_per_session(_w(spark, folder, LOG, day=day).traffic_window(), day)


def report_duration_per_session(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_duration_per_session(_w(spark, folder, LOG, day=day).traffic_window(), day)


def report_bounce_rate(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_bounce_rate(_w(spark, folder, LOG, day=day).traffic_window(), day)


def report_hourly_traffic(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_hourly_traffic(_w(spark, folder, LOG, day=day).traffic_window(), day)


def report_visitor_type(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_visitor_type(_w(spark, folder, LOG, day=day).traffic_window(), day)


def report_visitor_comparison(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_visitor_comparison(R.report_visitor_type(_w(spark, folder, LOG, day=day).traffic_window(), day))


def report_keywords(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_keywords(_w(spark, folder).keyword_window(), day)


def report_page_visitors(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_page_visitors(_w(spark, folder).page_visitor_window(), day)


def report_source_conversion(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    w = _w(spark, folder, (*LOG, "changes"), day=day)
    visitors = w.source_visitor_window()
    return R.report_source_conversion(w.source_province_order_window(), visitors, day)


def report_province_orders(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_province_orders(_w(spark, folder, CHANGES).source_province_order_window(), day)


def report_total_amount(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_total_amount(_w(spark, folder, CHANGES).source_province_order_window(), day)


def report_order_users(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_order_users(_w(spark, folder, CHANGES).source_province_order_window(), day)


def report_order_count(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_order_count(_w(spark, folder, CHANGES).source_province_order_window(), day)


def report_course_orders(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_course_orders(_w(spark, folder, CHANGES).course_order_window(), day)


def report_subject_orders(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_subject_orders(_w(spark, folder, CHANGES).course_order_window(), day)


def report_category_orders(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_category_orders(_w(spark, folder, CHANGES).course_order_window(), day)


def report_course_reviews(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_course_reviews(_w(spark, folder, CHANGES).review_window(), day)


def report_user_changes(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    w = _w(spark, folder, LOG)
    return R.report_user_changes(w.active_user_window(), w.register_window(), day)


def report_hourly_play(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_hourly_play(_w(spark, folder, CHANGES).video_play_window(), day)


def report_play_totals(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_play_totals(_w(spark, folder, CHANGES).video_play_window(), day)


def report_course_exams(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_course_exams(_w(spark, folder, CHANGES).course_exam_window(), day)


def report_paper_exams(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_paper_exams(_w(spark, folder, CHANGES).paper_exam_window(), day)


def report_paper_grades(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_paper_grades(_w(spark, folder, CHANGES).paper_grade_window(), day)


def report_question_answers(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    return R.report_question_answers(_w(spark, folder, CHANGES).question_answer_window(), day)


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many visitors reach the home page, a course page, the cart and payment."""
    w = _w(spark, folder, CHANGES)
    return R.purchase_funnel(w.page_visitor_window(), w.cart_user_window(), w.payment_user_window())


def registration_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each day's newly registered users are active on each later day."""
    w = _w(spark, folder)
    return R.registration_retention(X.user_register_facts(w.changes()), w.visits())


def bounce_rate_by_source(spark: SparkSession, folder: str, within="3 seconds", out: str | None = None) -> DataFrame:
    """Bounce rate per traffic source and day; the traffic summary and the facts that it rests on are written."""
    w = _w(spark, folder, ("log_records", "pages", "visits", "bounces"), bounce_within=within)
    return R.bounce_rate_by_source(_summary(w.traffic_window(), "traffic_window", out))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder, ORDERS)
    return R.revenue_reconciliation(w.order_facts(), w.course_order_window(), w.source_province_order_window())
