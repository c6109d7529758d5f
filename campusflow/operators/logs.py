"""Click-log jobs: parsing, rejects, new-visitor repair, the fact split and log-derived facts.

A click-log record is a JSON object with ``common`` (device, user, session,
source...), ``ts`` in epoch milliseconds and one or more of ``start``,
``page``, ``displays``, ``actions``, ``appVideo`` and ``err``.  Records that are
not JSON objects go to a rejects table.  A record delivered twice counts once,
at its first position ``(kafka_partition, kafka_offset)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions import json as J
from campusflow.functions.time import from_millis, seconds_of, utc_date
from campusflow.operators.ordered import evened, first_per_key, next_in_key
from campusflow.sources.topics import first_copies, stop_pushdown, text_key

SEQ = ["kafka_partition", "kafka_offset"]
BY_TIME = ["ts", "kafka_partition", "kafka_offset"]


# Columns of a record's parts: name, and the field's name and type.
_PARTS = {
    "common": {c: (c, "string") for c in ("mid", "uid", "sid", "sc", "vc", "ch", "ar")} | {"is_new_claim": ("is_new", "string")},
    "page": {c: (c, "string") for c in ("page_id", "last_page_id", "item", "item_type")} | {"during_time": ("during_time", "bigint")},
    "appVideo": {"video_id": ("video_id", "string"), "play_sec": ("play_sec", "double")},
}
_PRESENT = {"has_start": "start", "has_video": "appVideo", "has_page": "page", "has_err": "err"}
LOG_FIELDS = [*_PARTS["common"], "ts", *_PRESENT, *_PARTS["page"], *_PARTS["appVideo"], "n_displays", "action_ts"]
#: What has to be known of a record before its facts are made; all else is read from its text then.
_DETAIL_FIELDS = ["mid", "is_new_claim", "ts", *_PRESENT]


def _struct(fields: dict[str, str]) -> str:
    return f"struct<{','.join(f'{name}:{kind}' for name, kind in fields.items())}>"


def parsed_fields(app_log: DataFrame, fields: Sequence[str] = LOG_FIELDS) -> DataFrame:
    """``app_log`` with the typed ``fields`` of each record and ``_valid``, whether it is a JSON object."""
    inner = {part: {c: of for c, of in columns.items() if c in fields} for part, columns in _PARTS.items()}
    types = {part: _struct(dict(columns.values())) for part, columns in inner.items() if columns}
    # Of a part that may be present without being an object, its presence counts as well.
    outer = {part: "variant" for part in ("start", "page", "appVideo", "err")
             if part in types or any(_PRESENT.get(c) == part for c in fields)}
    if "common" in types:
        outer["common"] = types["common"]
    # Of displays only the number counts.
    outer |= {name: kind for c, name, kind in (("ts", "ts", "bigint"), ("n_displays", "displays", "array<boolean>"),
                                               ("action_ts", "actions", "array<struct<ts:bigint>>")) if c in fields}
    parsed = app_log.withColumn("_v", J.parse_object(F.col("value"), _struct(outer)))
    opened = parsed.select("*", *[(F.col("_v")[part] if part == "common" else J.get(F.col("_v")[part], "$", types[part]))
                                  .alias(f"_{part}") for part in types])
    columns = {c: F.col(f"_{part}")[name] for part, of in inner.items() for c, (name, _) in of.items()}
    columns |= {c: J.some(F.col("_v")[part]) for c, part in _PRESENT.items() if c in fields}
    if "ts" in fields:
        columns["ts"] = F.col("_v")["ts"]
    if "n_displays" in fields:
        columns["n_displays"] = F.coalesce(F.size(F.col("_v")["displays"]), F.lit(-1))
    if "action_ts" in fields:
        columns["action_ts"] = F.col("_v")["actions"]["ts"]
    return opened.select(*app_log.columns, F.col("_v").isNotNull().alias("_valid"), *[columns[c].alias(c) for c in fields])


def log_records(app_log: DataFrame, detail: bool = False, fields: list[str] | None = None, kind: str | None = None) -> DataFrame:
    """Valid click-log records, one per distinct text, with typed fields.

    Columns: kafka_partition, kafka_offset, kafka_time and the fields of
    ``LOG_FIELDS``, or only ``fields`` when given (plus the whole ``record`` as
    text when ``detail``).  The JSON is parsed once, on the map side, and only
    the typed fields cross the shuffle that removes repeated deliveries, so a
    job that needs few fields should name them, and one that needs one ``kind``
    of records (see ``record_kind``) that kind: others are not shuffled then.
    """
    fields = LOG_FIELDS if fields is None else fields
    marks = [] if kind is None else [c for c in ("has_start", "has_video", "has_page") if c not in fields]
    records = parsed_fields(app_log.select("kafka_partition", "kafka_offset", "kafka_time", "value"), [*fields, *marks])
    if kind is not None:
        records = stop_pushdown(records).filter(record_kind() == kind)
    projected = records.withColumn("_text_key", text_key(F.col("value")))
    if detail:
        fields = [*fields, "record"]
        projected = projected.withColumnRenamed("value", "record")
    # Validity travels as an aggregate, so its filter stays after the shuffle and the
    # JSON is parsed once; the few invalid texts are dropped after deduplication.
    deduped = first_copies(projected, fields, flags=["_valid"])
    return deduped.filter("_valid").drop("_valid")


# The rejected rows as standard SQL over a table ``app_log`` (DuckDB JSON functions),
# an independent statement of what ``log_quarantine`` returns.
REJECTED_LOG_ROWS_SQL = """
SELECT kafka_partition, kafka_offset, value,
       CASE WHEN value IS NULL THEN 'null'
            WHEN NOT json_valid(value) THEN 'not_json'
            ELSE 'not_object'
       END AS reason
FROM app_log
WHERE CASE WHEN value IS NULL OR NOT json_valid(value) THEN true
           ELSE json_type(value::JSON) <> 'OBJECT'
      END
"""


def log_quarantine(app_log: DataFrame) -> DataFrame:
    """Rows whose value is not a JSON object, with the reason: null, not_json or not_object."""
    reason = J.reject_reason(F.col("value"))
    return app_log.select("kafka_partition", "kafka_offset", "value", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def first_claims(records: DataFrame) -> DataFrame:
    """Claim and UTC day of each device's first record, by which ``repair_new_flags`` judges the others."""
    rows = records.filter(F.col("mid").isNotNull()).withColumn("_day", utc_date(from_millis(F.col("ts"))))
    return first_per_key(rows, ["mid"], BY_TIME, ["is_new_claim", "_day"]).select(
        "mid", F.col("is_new_claim").alias("_first_claim"), F.col("_day").alias("_first_day"))


def repair_new_flags(records: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Replace the client's new-visitor claim with a checked ``is_new``.

    Per device (mid), ordered by (ts, seq): when its first record claims '1',
    a claim '1' stands only on that record's UTC day and becomes '0' later;
    when the first record does not claim '1', every claim '1' becomes '0'.
    Records without a device keep their claim.  ``firsts`` are the devices'
    ``first_claims`` if ``records`` may lack their first records.
    """
    with_day = records.withColumn("_day", utc_date(from_millis(F.col("ts"))))
    joined = with_day.join(evened(first_claims(records) if firsts is None else firsts), "mid", "left")
    claim = F.col("is_new_claim")
    stands = (F.col("_first_claim") == "1") & (F.col("_day") == F.col("_first_day"))
    is_new = (
        F.when(F.col("mid").isNull(), claim)
        .when(claim == "1", F.when(stands, F.lit("1")).otherwise(F.lit("0")))
        .otherwise(claim)
    )
    return joined.withColumn("is_new", is_new).drop("_first_claim", "_first_day", "_day")


def record_kind() -> Column:
    """A record's main kind: start outranks video, which outranks page."""
    return (
        F.when(F.col("has_start"), F.lit("start"))
        .when(F.col("has_video"), F.lit("video"))
        .when(F.col("has_page"), F.lit("page"))
    )


def repaired_records(app_log: DataFrame, detail: bool = False) -> DataFrame:
    """Valid, deduplicated records with the repaired ``is_new``, ``kind`` and ``event_time``.

    With ``detail`` they hold their whole text, and only those fields besides that ``log_facts`` can't take from it.
    """
    if not detail:
        return repair_records(log_records(app_log))
    records = log_records(app_log, detail, _DETAIL_FIELDS)
    # A hash join keeps one short row per device in memory; a merge join would sort the texts of all records.
    return repair_records(records, first_claims(records).hint("shuffle_hash"))


def repair_records(records: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """``log_records`` output with the repaired ``is_new`` (see ``repair_new_flags``), ``kind`` and ``event_time``."""
    recs = repair_new_flags(records, firsts)
    return recs.withColumn("kind", record_kind()).withColumn("event_time", from_millis(F.col("ts")))


def page_records(app_log: DataFrame) -> DataFrame:
    return repaired_records(app_log).filter(F.col("kind") == "page")


def page_fields(app_log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Positions, ``event_time`` and some of the ``LOG_FIELDS`` of page records, for jobs that don't need ``is_new``."""
    records = log_records(app_log, fields=["ts", "has_start", "has_video", "has_page", *fields])
    pages = records.filter(record_kind() == "page").withColumn("event_time", from_millis(F.col("ts")))
    return pages.select("kafka_partition", "kafka_offset", "event_time", *fields)


def video_fields(app_log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Positions, ``event_time`` and some of the ``LOG_FIELDS`` of video records, for jobs that don't need ``is_new``."""
    videos = log_records(app_log, fields=["ts", *fields], kind="video").withColumn("event_time", from_millis(F.col("ts")))
    return videos.select("kafka_partition", "kafka_offset", "event_time", *fields)


def pages_around(pages: DataFrame, day: Column, seconds_after: int) -> DataFrame:
    """Of page records, those that decide about visits and bounces from a UTC day's start to ``seconds_after`` its end.

    A page without a time comes after all others of its device, so all later pages of such a device stay as well.
    """
    at, start = F.col("ts"), F.unix_date(day).cast("long") * 86_400_000
    end = start + (86_400 + seconds_after) * 1000
    timeless = pages.where(at.isNull()).select("mid").distinct()
    later = pages.where(at > end).join(timeless, "mid", "left_semi").select(pages.columns)
    return pages.where(at.isNull() | at.between(start, end)).unionByName(later)


def log_split(app_log: DataFrame) -> DataFrame:
    """One row per fact: start, video or page per record, error per record with err,
    and display and action rows of page records (item_pos 0-based).

    Columns: kafka_partition, kafka_offset, kind, item_pos, mid, is_new, event_time.
    """
    return split_entries(repaired_records(app_log))


def split_entries(recs: DataFrame) -> DataFrame:
    """The fact rows of repaired records, built with one explode per record."""
    def entry(kind: Column, pos: Column, ts: Column) -> Column:
        return F.struct(kind.alias("kind"), pos.cast("int").alias("item_pos"), ts.cast("long").alias("ts"))

    none = F.lit(None).cast("int")
    is_page = F.col("kind") == "page"
    displays = F.transform(
        F.array_repeat(F.lit(0), F.greatest(F.col("n_displays"), F.lit(0))),
        lambda _x, i: entry(F.lit("display"), i, F.col("ts")),
    )
    actions = F.transform(
        F.coalesce(F.col("action_ts"), F.array().cast("array<bigint>")),
        lambda t, i: entry(F.lit("action"), i, F.coalesce(t, F.col("ts"))),
    )
    empty = F.array().cast("array<struct<kind:string,item_pos:int,ts:bigint>>")
    entries = F.concat(
        F.array(F.when(F.col("kind").isNotNull(), entry(F.col("kind"), none, F.col("ts")))),
        F.array(F.when(F.col("has_err"), entry(F.lit("error"), none, F.col("ts")))),
        F.when(is_page, displays).otherwise(empty),
        F.when(is_page, actions).otherwise(empty),
    )
    exploded = recs.select(
        "kafka_partition", "kafka_offset", "mid", "is_new", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")
    )
    return exploded.select(
        "kafka_partition",
        "kafka_offset",
        F.col("e.kind").alias("kind"),
        F.col("e.item_pos").alias("item_pos"),
        "mid",
        "is_new",
        from_millis(F.col("e.ts")).alias("event_time"),
    )


COMMON = ["mid", "uid", "sid", "sc", "vc", "ch", "ar", "is_new"]
PAGE = ["page_id", "last_page_id", "item", "item_type", "during_time"]


def log_facts(recs: DataFrame) -> DataFrame:
    """The fact rows of detailed records (``repaired_records`` with ``detail``), each with its own JSON ``record``.

    An error keeps the whole log record; start and video facts leave out err, page facts displays and actions too.
    A display or action is its element's fields, overlaid by those of common and of page. All fields stay, known or
    not; nulls count as absent, and is_new is the repaired one. Known fields are columns as well.
    """
    v = F.col("_v")
    columns = {c: J.get(v, f"$.{part}", _struct(dict(of.values())))[name] for part, of in _PARTS.items()
               for c, (name, _) in of.items() if c not in recs.columns}
    parsed = recs.withColumn("_v", F.parse_json("record")).withColumns(columns)

    def text(name: str, value: Column) -> Column:
        return F.create_map(F.lit(name), value.cast("variant"))

    parts = parsed.select(
        "*",
        J.overlay(J.fields(v, "$.common"), text("is_new", F.col("is_new"))).alias("_common"),
        J.fields(v, "$.page").alias("_page"),
        J.fields(v).alias("_all"),
    ).withColumn("_all", J.overlay(F.col("_all"), F.create_map(F.lit("common"), F.to_variant_object("_common"))))

    def entry(kind: Column, record: Column, pos: Column | None = None, ts: Column | None = None, own: Column | None = None) -> Column:
        def of_element(name: str) -> Column:
            return F.col(name) if own is None else F.coalesce(F.col(name), J.get(own, f"$.{name}"))

        return F.struct(
            kind.alias("kind"), (F.lit(None) if pos is None else pos).cast("int").alias("item_pos"),
            (F.col("ts") if ts is None else ts).cast("long").alias("ts"), F.to_json(record).alias("record"),
            of_element("item").alias("item"), of_element("item_type").alias("item_type"))

    def without(*names: str) -> Column:
        return F.map_filter("_all", lambda name, _: ~name.isin(*names))

    def elements(name: str, kind: str, own_time: bool) -> Column:
        def one(x: Column, i: Column) -> Column:
            ts = F.coalesce(J.get(x, "$.ts", "bigint"), F.col("ts")) if own_time else F.col("ts")
            return entry(F.lit(kind), J.overlay(J.fields(x), F.col("_common"), F.col("_page"), text("ts", ts)), i, ts, x)

        return F.when(F.col("kind") == "page", F.transform(J.get(v, f"$.{name}", "array<variant>"), one))

    own = F.when(F.col("kind") == "page", without("err", "displays", "actions")).otherwise(without("err"))
    single = F.array(F.when(F.col("kind").isNotNull(), entry(F.col("kind"), own)),
                     F.when(F.col("has_err"), entry(F.lit("error"), F.col("_all"))))
    several = [F.coalesce(x, F.array()) for x in (elements("displays", "display", False), elements("actions", "action", True))]
    plain = [c for c in (*COMMON, *PAGE) if c not in ("item", "item_type")]
    rows = parts.select("kafka_partition", "kafka_offset", *plain, "video_id", "play_sec",
                        F.explode(F.filter(F.concat(single, *several), lambda e: e.isNotNull())).alias("e"))
    return rows.select(
        "kafka_partition", "kafka_offset", "e.kind", "e.item_pos", *COMMON, "page_id", "last_page_id", "e.item",
        "e.item_type", "during_time", "video_id", "play_sec", from_millis(F.col("e.ts")).alias("event_time"), "e.record")


#: Topics of the exported log, by kind of fact.
TOPICS = {"start": "start", "error": "err", "page": "page", "display": "display", "action": "action", "video": "appvideo"}


def topic_records(facts: DataFrame, prefix: str = "dwd_traffic_") -> DataFrame:
    """``log_facts`` as records for one topic per kind: topic, kafka_partition, kafka_offset, item_pos and value."""
    names = F.create_map(*[F.lit(x) for kind, topic in TOPICS.items() for x in (kind, prefix + topic)])
    return facts.select(names[F.col("kind")].alias("topic"), "kafka_partition", "kafka_offset", "item_pos", F.col("record").alias("value"))


def read_topic_records(records: DataFrame) -> DataFrame:
    """``topic_records`` with the device, new-visitor flag, page, item and time that each value states."""
    parsed = records.withColumn("_v", F.try_parse_json("value"))
    v, element = F.col("_v"), F.col("item_pos").isNotNull()

    def either(flat: str, nested: str) -> Column:
        return F.when(element, J.get(v, f"$.{flat}")).otherwise(J.get(v, nested))

    return parsed.select(
        *records.columns, either("mid", "$.common.mid").alias("mid"), either("is_new", "$.common.is_new").alias("is_new"),
        either("page_id", "$.page.page_id").alias("page_id"), either("item", "$.page.item").alias("item"),
        J.get(v, "$.ts", "bigint").alias("ts"))


def session_sources(app_log: DataFrame) -> DataFrame:
    """Per non-empty session id: the traffic source code of the session's earliest record."""
    return sessions_of(log_records(app_log, fields=["sid", "sc", "ts"]))


def sessions_of(records: DataFrame) -> DataFrame:
    """``session_sources`` over parsed records (``log_records``)."""
    recs = records.filter(F.col("sid").isNotNull() & (F.col("sid") != ""))
    return first_per_key(recs, ["sid"], BY_TIME, ["sc"])


def unique_visitor_facts(app_log: DataFrame) -> DataFrame:
    """Daily first visits: each logged-in user's earliest page record of each UTC day."""
    return first_visits(page_records(app_log))


def first_visits(pages: DataFrame) -> DataFrame:
    """``unique_visitor_facts`` over repaired page records."""
    pages = pages.filter(F.col("uid").isNotNull() & (F.col("uid") != ""))
    pages = pages.withColumn("dt", utc_date(F.col("event_time")))
    cols = ["mid", "sid", "sc", "vc", "ch", "ar", "page_id", "is_new", "event_time", "kafka_partition", "kafka_offset"]
    return first_per_key(pages, ["uid", "dt"], BY_TIME, cols)


def bounce_facts(app_log: DataFrame, within="3 seconds", bucket="1 hour") -> DataFrame:
    """Entry pages after which the device did nothing more within ``within``.

    An entry page has a null or empty last_page_id.  It bounces when the
    device's next page record is also an entry, comes ``within`` or more after
    it, or does not exist.
    """
    return bounces(page_records(app_log), within, bucket)


def bounces(pages: DataFrame, within="3 seconds", bucket="1 hour") -> DataFrame:
    """``bounce_facts`` over repaired page records."""
    pages = pages.filter(F.col("mid").isNotNull() & (F.col("mid") != ""))
    return linked_pages(pages, within, bucket).filter("_bounce").select(
        "kafka_partition", "kafka_offset", "mid", "sid", "sc", "vc", "ch", "ar", "is_new", "event_time"
    )


def linked_pages(pages: DataFrame, within="3 seconds", bucket="1 hour") -> DataFrame:
    """Pages of devices with ``has_next``, whether the device has a later page, and ``_bounce``, whether they bounce."""
    within_ms = seconds_of(within) * 1000
    entry = F.col("last_page_id").isNull() | (F.col("last_page_id") == "")
    pages = pages.withColumn("_entry", entry)
    linked = next_in_key(pages, "mid", "ts", BY_TIME, ["ts", "_entry"], seconds_of(bucket) * 1000)
    gap = F.col("next_ts") - F.col("ts")
    return linked.withColumn(
        "_bounce", F.col("_entry") & (~F.col("has_next") | F.col("next__entry") | (gap >= within_ms)))


def late_log_rows(app_log: DataFrame, window="5 seconds", delay="15 seconds", bucket="1 minute") -> DataFrame:
    """Page records that arrive after their event-time window has closed.

    Arrival order is kafka_time.  A record's mark is the largest ts among page
    records that arrived strictly earlier; its watermark is mark - delay; it
    is late when its window end is at or before the watermark.
    """
    pages = page_records(app_log).select("kafka_partition", "kafka_offset", "ts", "event_time", "kafka_time")
    return late_rows(pages, window, delay, bucket)


def late_rows(pages: DataFrame, window="5 seconds", delay="15 seconds", bucket="1 minute",
              prior_mark_ms: int | None = None) -> DataFrame:
    """``late_log_rows`` over page records (kafka_partition, kafka_offset, ts, event_time, kafka_time).

    ``prior_mark_ms`` is the largest ts of records that arrived before all of
    ``pages`` (a stream's earlier micro-batches).  The running maximum is
    computed per arrival bucket (a window over the bucket's rows) and across
    buckets (a prefix maximum over one row per bucket), so no task holds more
    than one bucket of arrivals.
    """
    size_ms = seconds_of(window) * 1000
    delay_ms = seconds_of(delay) * 1000
    bucket_us = seconds_of(bucket) * 1_000_000
    pages = pages.select("kafka_partition", "kafka_offset", "ts", "event_time",
                         F.unix_micros("kafka_time").alias("_arr"))
    pages = pages.withColumn("_b", F.floor(F.col("_arr") / bucket_us))
    inside = Window.partitionBy("_b").orderBy("_arr").rangeBetween(Window.unboundedPreceding, -1)
    pages = pages.withColumn("_mark_in", F.max("ts").over(inside))
    per_bucket = pages.groupBy("_b").agg(F.max("ts").alias("_bmax"))
    # One row per arrival bucket: bounded by the time span, not by the volume.
    prefix = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select("_b", F.max("_bmax").over(prefix).alias("_mark_before"))
    joined = pages.join(before, "_b", "left")
    prior = F.lit(prior_mark_ms).cast("long")
    mark = F.greatest(F.col("_mark_in"), F.col("_mark_before"), prior)
    window_end = (F.floor(F.col("ts") / size_ms) + 1) * size_ms
    out = joined.select(
        "kafka_partition",
        "kafka_offset",
        "event_time",
        from_millis(window_end).alias("window_end"),
        from_millis(mark - delay_ms).alias("watermark"),
        (window_end <= mark - delay_ms).alias("_late"),
    )
    return out.filter("_late").drop("_late")
