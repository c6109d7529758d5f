"""Jobs compared with their SQL statements, run by DuckDB over the same Parquet tables."""

import duckdb

from campusflow.operators.logs import REJECTED_LOG_ROWS_SQL
from campusflow.plans import queries as q
from campusflow.sources.topics import APP_LOG_FROM_START_SQL


def run_sql(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW app_log AS SELECT * FROM '{folder}/app_log.parquet'")
    return con.execute(sql).fetchall()


def test_rejected_rows_match_sql(spark, data_dir):
    for folder in (f"{data_dir}/sf0.001", f"{data_dir}/sf0.01"):
        got = sorted(tuple(r) for r in q.log_quarantine(spark, folder).collect())
        assert got == sorted(run_sql(folder, REJECTED_LOG_ROWS_SQL))


def test_topic_read_from_start_matches_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = sorted((r.topic, r.kafka_partition, r.kafka_offset, r.value)
                 for r in q.topic_read_from_offsets(spark, folder).collect())
    exp = sorted((t, p, o, v) for t, p, o, _, v in run_sql(folder, APP_LOG_FROM_START_SQL))
    assert got == exp


def test_offsets_skip_earlier_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = q.topic_read_from_offsets(spark, folder, "app_log", {0: 100, 1: 5}).collect()
    assert all(r.kafka_offset >= {0: 100, 1: 5}.get(r.kafka_partition, 0) for r in rows)
    total = q.topic_read_from_offsets(spark, folder).count()
    assert len(rows) == total - 100 - 5
