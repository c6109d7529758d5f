"""Click-log jobs on small made-up logs."""

import json

from pyspark.sql import functions as F

from conftest import log, ms, topic

from campusflow.operators import logs as L
from campusflow.sources.tables import Tables


def split(spark, values):
    rows = L.log_split(topic(spark, values)).collect()
    return sorted((r.kafka_offset, r.kind, r.item_pos, r.is_new) for r in rows)


def test_invalid_rows_go_to_rejects_and_do_not_fail(spark):
    # "{bad" is deliberately broken JSON made up for this test.
    app_log = topic(spark, [log(page={"page_id": "home"}), "null", "{bad", None])
    assert [r.kind for r in L.log_split(app_log).collect()] == ["page"]
    rejects = sorted((r.kafka_offset, r.reason) for r in L.log_quarantine(app_log).collect())
    assert rejects == [(1, "not_object"), (2, "not_json"), (3, "null")]


def test_page_with_error_displays_and_action(spark):
    rec = log(page={"page_id": "home"}, err={"error_code": 1}, displays=[{"item": "1"}, {"item": "2"}],
              actions=[{"action_id": "a", "ts": 5}])
    assert split(spark, [rec]) == [(0, "action", 0, "0"), (0, "display", 0, "0"), (0, "display", 1, "0"),
                                   (0, "error", None, "0"), (0, "page", None, "0")]


def test_start_outranks_page_and_action_keeps_its_own_time(spark):
    assert [k for _, k, _, _ in split(spark, [log(start={"entry": "icon"}, page={"page_id": "home"})])] == ["start"]
    rows = L.log_split(topic(spark, [log(ts=1000, page={"page_id": "x"}, actions=[{"ts": 1500}, {}])])).collect()
    times = sorted((r.kind, r.item_pos, int(r.event_time.timestamp() * 1000)) for r in rows)
    assert times == [("action", 0, 1500), ("action", 1, 1000), ("page", None, 1000)]


def test_json_null_parts_count_as_absent(spark):
    assert split(spark, [log(start=None, appVideo=None, page={"page_id": "home"}, err=None)]) == [(0, "page", None, "0")]


def test_repeated_delivery_counts_once_at_first_position(spark):
    rec = log(page={"page_id": "home"})
    rows = L.log_split(topic(spark, [rec, log(ts=5, page={"page_id": "x"}), rec])).collect()
    assert sorted(r.kafka_offset for r in rows) == [0, 1]


def test_new_visitor_claim_stands_only_on_first_day(spark):
    day1, day2 = ms(2025, 6, 2, 10), ms(2025, 6, 3, 10)
    recs = [log(ts=day1, is_new="1", page={"page_id": "a"}), log(ts=day1 + 1, is_new="1", page={"page_id": "b"}),
            log(ts=day2, is_new="1", page={"page_id": "c"})]
    assert [n for _, _, _, n in split(spark, recs)] == ["1", "1", "0"]


def test_device_first_claiming_old_is_never_new(spark):
    t = ms(2025, 6, 2, 10)
    recs = [log(ts=t, is_new="0", page={"page_id": "a"}), log(ts=t + 1, is_new="1", page={"page_id": "b"})]
    assert [n for _, _, _, n in split(spark, recs)] == ["0", "0"]
    # The order of arrival does not matter: the earlier event decides.
    assert [n for _, _, _, n in split(spark, list(reversed(recs)))] == ["0", "0"]


def test_records_without_device_keep_their_claim(spark):
    assert [n for _, _, _, n in split(spark, [log(mid=None, is_new="1", page={"page_id": "a"})])] == ["1"]


def test_session_source_is_the_earliest_record(spark):
    recs = [log(ts=20, sc="2", sid="s"), log(ts=10, sc="1", sid="s"), log(ts=5, sc="9", sid=""),
            log(ts=1, sc="4", sid="S")]
    got = sorted(tuple(r) for r in L.session_sources(topic(spark, recs)).collect())
    assert got == [("S", "4"), ("s", "1")]


def test_daily_first_visit_is_earliest_page(spark):
    base = ms(2025, 6, 2, 8)
    recs = [log(ts=base + 2000, page={"page_id": "b"}), log(ts=base + 1000, page={"page_id": "a"}),
            log(ts=base + 7000, page={"page_id": "c"}), log(uid=None, ts=base, page={"page_id": "z"}),
            log(ts=base + 500, start={"entry": "x"})]
    rows = L.unique_visitor_facts(topic(spark, recs)).collect()
    assert [(r.uid, r.page_id) for r in rows] == [("7", "a")]


def bounced(spark, pages, within="3 seconds"):
    recs = [log(ts=t, page={"page_id": "p", "last_page_id": last} if last != "-" else {"page_id": "p"})
            for t, last in pages]
    return sorted(r.kafka_offset for r in L.bounce_facts(topic(spark, recs), within).collect())


def test_bounces(spark):
    assert bounced(spark, [(0, "-"), (2000, "home")]) == []
    assert bounced(spark, [(0, "-"), (3000, "home")]) == [0]
    assert bounced(spark, [(0, "-"), (1000, "-")]) == [0, 1]
    assert bounced(spark, [(0, ""), (10, "home")]) == []


def test_bounces_across_time_buckets(spark):
    hour = 3_600_000
    recs = [log(ts=hour - 1000, page={"page_id": "p"}), log(ts=hour + 1000, page={"page_id": "q", "last_page_id": "p"})]
    assert sorted(r.kafka_offset for r in L.bounce_facts(topic(spark, recs)).collect()) == []
    assert sorted(r.kafka_offset for r in L.bounce_facts(topic(spark, recs), "1 second").collect()) == [0]


def test_late_rows_against_arrival_high_water_mark(spark):
    # Arrivals one second apart: ts 107 s arrives first, then 101 s and 106 s.
    recs = [log(ts=107_000, page={"page_id": "a"}), log(ts=101_000, page={"page_id": "b"}),
            log(ts=106_000, page={"page_id": "c"})]
    rows = L.late_log_rows(topic(spark, recs), "5 seconds", "2 seconds").collect()
    assert [r.kafka_offset for r in rows] == [1]


def test_facts_keep_all_fields_and_later_objects_win(spark):
    rec = log(ts=1000, is_new="1", page={"page_id": "home", "item": "7", "extra": {"a": [1, None]}, "pos_id": None},
              displays=[{"item": "d", "item_type": "course", "pos_id": 4, "mid": "other", "new": "x"}, {}],
              actions=[{"action_id": "buy", "ts": 1500}, {"action_id": "see"}], err={"code": 5}, later={"b": 2})
    first = log(ts=500, is_new="0", start={"entry": "icon"})
    app_log = topic(spark, [rec, first, {"common": None, "ts": 7, "appVideo": {"video_id": "3"}}])
    facts = L.log_facts(L.repaired_records(app_log, detail=True))
    got = {(r.kind, r.kafka_offset, r.item_pos): json.loads(r.record) for r in facts.collect()}
    common = rec["common"] | {"is_new": "0"}
    page = {"page_id": "home", "item": "7", "extra": {"a": [1, None]}}
    assert got[("error", 0, None)] == rec | {"common": common}
    assert got[("page", 0, None)] == {"common": common, "ts": 1000, "page": rec["page"], "later": {"b": 2}}
    assert got[("display", 0, 0)] == {"item_type": "course", "pos_id": 4, "new": "x"} | common | page | {"ts": 1000}
    assert got[("display", 0, 1)] == common | page | {"ts": 1000}
    assert [got[("action", 0, i)]["ts"] for i in (0, 1)] == [1500, 1000]
    assert got[("start", 1, None)] == first
    assert got[("video", 2, None)]["appVideo"] == {"video_id": "3"}
    assert len(got) == 8

    records = L.topic_records(facts)
    read = {(r.topic, r.item_pos): r for r in L.read_topic_records(records).collect()}
    shown = read[("dwd_traffic_display", 0)]
    assert (shown.mid, shown.is_new, shown.page_id, shown.item, shown.ts) == ("m1", "0", "home", "7", 1000)
    assert (read[("dwd_traffic_appvideo", None)].mid, read[("dwd_traffic_err", None)].page_id) == (None, "home")


def test_a_dominant_device_is_shared_by_tasks(spark):
    """Two thirds of the rows on one device: no task of the join that repairs its flags gets most of them."""
    rows = spark.range(60_000).select(
        F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"), (F.col("id") * 10).alias("ts"),
        F.when(F.col("id") % 3 > 0, "kiosk").otherwise(F.concat(F.lit("m"), "id")).alias("mid"),
        F.lit("1").alias("is_new_claim"), F.sha2(F.col("id").cast("string"), 512).alias("filler"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        repaired = L.repair_new_flags(rows.repartition(16))
        sizes = [r["count"] for r in repaired.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(sizes) == 60_000 and max(sizes) < 20_000


def test_names_given_twice_are_valid_json(spark, tmp_path):
    page = '"page":{"page_id":"home"}'
    rows = topic(spark, ['{"ts":1,"ts":2000,"common":{"mid":"m"},' + page + "}", '{"ts":1,"ts":}'])
    rows.write.parquet(str(tmp_path / "app_log.parquet"))
    app_log = Tables(spark, str(tmp_path)).app_log
    assert [tuple(r) for r in L.log_quarantine(app_log).select("kafka_offset", "reason").collect()] == [(1, "not_json")]
    assert [r.ts for r in L.page_records(app_log).collect()] == [2000]


def test_parts_of_unexpected_types_are_present_but_hold_no_fields(spark):
    made_up = [{"common": 5, "page": "x", "start": {}, "err": None, "displays": {"a": 1}, "actions": [1, {"ts": "7"}, None, {"ts": "x"}]},
               {"common": {"mid": 5, "sid": None}, "ts": "12", "page": {"during_time": "x", "item": [1]}, "displays": [1, None, {}], "appVideo": False}]
    first, second = L.log_records(topic(spark, made_up)).orderBy("kafka_offset").collect()
    assert (first.mid, first.has_page, first.page_id, first.has_start, first.has_err) == (None, True, None, True, False)
    assert (first.n_displays, first.action_ts) == (-1, [None, 7, None, None])
    assert (second.mid, second.sid, second.ts, second.during_time, second.item) == ("5", None, 12, None, "[1]")
    assert (second.n_displays, second.action_ts, second.has_video, second.video_id) == (3, None, True, None)


def test_topics_are_written_compressed(spark, tmp_path):
    from campusflow.sources import sinks

    rows = spark.createDataFrame([("page", 0, 1, None, '{"ts": 1}')],
                                 "topic string, kafka_partition int, kafka_offset bigint, item_pos int, value string")
    sinks.write_topics(rows, str(tmp_path / "topics"))
    assert len(list((tmp_path / "topics" / "topic=page").glob("*.json.gz"))) == 1
    assert sinks.read_topics(spark, str(tmp_path / "topics"), rows.schema).collect() == rows.collect()


def test_more_topics_than_a_task_keeps_open_are_written_whole(spark, tmp_path):
    from campusflow.sources import sinks

    rows = spark.range(200, numPartitions=2).select(
        F.concat(F.lit("t"), F.col("id") % (sinks.OPEN_TOPICS + 5)).alias("topic"), F.lit(0).alias("kafka_partition"),
        F.col("id").alias("kafka_offset"), F.lit(None).cast("int").alias("item_pos"), F.lit("{}").alias("value"))
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    sinks.write_topics(rows, str(tmp_path / "topics"))
    assert sorted(sinks.read_topics(spark, str(tmp_path / "topics"), rows.schema).collect()) == sorted(rows.collect())
    assert spark.conf.get(setting) == before


def test_videos_are_read_without_other_records(spark):
    def video(**more):
        return {"common": {"uid": "u1"}, "ts": 1000, "appVideo": {"video_id": "3", "play_sec": 2}} | more

    # Made up for the test: the first record arrives twice, others are no videos, have no time or no fields.
    app_log = topic(spark, [video(), video(), video(start={}), {"ts": 5, "page": {"page_id": "home"}}, None, "{", video(ts=None),
                            {"appVideo": 5, "page": {}}])
    fields = ["uid", "video_id", "play_sec"]
    rows = L.video_fields(app_log, fields)
    text = rows._jdf.queryExecution().executedPlan().toString()
    whole = L.repaired_records(app_log).filter("kind = 'video'").select("kafka_partition", "kafka_offset", "event_time", *fields)
    assert sorted(map(str, rows.collect())) == sorted(map(str, whole.collect()))
    assert sorted(r.kafka_offset for r in rows.collect()) == [0, 6, 7]
    # Records of other kinds go before the shuffle, and none is parsed twice.
    assert "Filter" in text.split("Exchange")[-1] and text.count("parseJson") == 1
