"""Compare log jobs with their SQL statements run in DuckDB."""

import collections
import datetime as dt
import os
import pathlib

import duckdb
import pytest

from changeweave.plans import logs as L

SQL_DIR = pathlib.Path(L.__file__).parent / "sql"
TABLES = ["order_log", "contact_log", "address_log", "item_log", "producer_lines",
          "offset_commits"]
CASES = [
    ("partition_health", L.partition_stats),
    ("hourly_volume", L.hourly_topic_volume),
    ("order_log_replay", L.log_replay),
    ("group_lag", L.consumer_lag),
    ("loader_lines", L.keyed_lines_ingest),
    ("contact_log_compacted", L.log_compaction),
    ("order_log_last_7_days", L.retention_by_time),
    ("order_log_newest_256k", L.retention_by_size),
    ("late_records", L.late_records),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else \
            v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return repr([tuple(x.values()) if isinstance(x, dict) else tuple(x) for x in v])
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_matches_sql(spark, data_root, folder, name, job):
    odd = os.path.join(data_root, folder)
    cols, expected = _duck(odd, (SQL_DIR / f"{name}.sql").read_text())
    df = job(spark, odd)
    assert df.columns == cols
    got = [tuple(_norm(v.asDict() if hasattr(v, "asDict") else v) for v in r)
           for r in df.collect()]
    got = [tuple(_norm([x.asDict() for x in v]) if isinstance(v, list) else v for v in r)
           for r in got]
    assert collections.Counter(got) == collections.Counter(expected)
