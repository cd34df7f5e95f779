"""Version arrays, splits of hot groups, examples of rejects and stored sketches against plain results."""

import collections
from datetime import datetime, timedelta

from pyspark.sql import functions as F

import model
from changeweave.operators.joins import join_history
from changeweave.operators.scan import ORDER_NUM, count_below, hot_groups
from changeweave.plans import activity as A
from changeweave.plans import logs as L
from changeweave.plans import orders as O

START = datetime(2026, 3, 1)


def test_binary_search_counts_smaller_entries(spark):
    df = spark.createDataFrame([([], 1), ([1, 1, 4], 1), ([1, 1, 4], 2), ([1, 1, 4], 9)], "a array<int>, x int")
    assert [r[0] for r in df.select(count_below(F.col("a"), F.col("x"), 3)).collect()] == [0, 0, 2, 3]


def test_quantiles_are_taken_of_hot_groups_only_and_follow_their_size(spark):
    df = spark.range(60_000).select(F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("g"),
                                    F.col("id").alias(ORDER_NUM))
    hot = hot_groups(df, ["g"], ORDER_NUM, 100)
    (row,) = hot.collect()
    assert row.g == "hot" and 380 <= len(row["_cuts"]) <= 399
    assert hot_groups(df, ["g"], ORDER_NUM, 40_000) is None


def test_history_join_takes_the_version_at_or_before_the_event(spark):
    at = [START + timedelta(hours=h) for h in range(6)]
    versions = spark.createDataFrame(
        [("a", at[1], 0, 1, ("a1",)), ("a", at[3], 0, 2, ("a2",)), ("a", at[3], 0, 3, ("a3",)), ("b", at[5], 0, 4, ("b1",))],
        "key string, effective_time timestamp, partition int, offset long, state struct<name: string>")
    events = spark.createDataFrame(
        [(0, 1, "a", at[0]), (0, 2, "a", at[1]), (0, 3, "a", at[2]), (0, 4, "a", at[3]), (0, 4, "a", at[3]), (0, 5, "b", at[2]),
         (0, 6, None, at[5]), (0, 7, "none", at[5])], "partition int, offset long, item string, time timestamp")
    for versions_per_key in (2, 10):  # by the keyed scan, and by arrays
        got = join_history(events, F.col("item"), F.col("time"), "v", versions, versions_per_key)
        assert sorted((r.offset, r.v.name) for r in got.collect()) == [(2, "a1"), (3, "a1"), (4, "a3")]


def test_orders_meet_item_versions_without_a_shuffle_by_item(spark, odd):
    got = O.orders_with_item_as_of(spark, odd)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "hashpartitioning(item_id" not in plan and "Window" not in plan
    scanned = O.orders_with_item_as_of(spark, odd, versions_per_key=1)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, scanned.collect()))


def test_reject_examples_are_few_stable_and_cover_every_reason(spark, odd):
    counts = {(r.topic, r.reason): r.rejected for r in L.reject_counts_by_reason(spark, odd).collect()}
    got = L.reject_examples(spark, odd, k=2).collect()
    assert collections.Counter((r.topic, r.reason) for r in got) == {k: min(2, n) for k, n in counts.items()}
    assert sorted(map(str, got)) == sorted(map(str, L.reject_examples(spark, odd, k=2).collect()))


def test_weekly_activity_from_hourly_sketches(spark, small):
    logs = ["order_log", "contact_log", "address_log", "item_log"]
    records = {(r["topic"], r["partition"], r["offset"]): r for log in logs for r in model.read_rows(small, log)}
    weeks = collections.defaultdict(list)
    for r in records.values():
        day = r["timestamp"].date()
        weeks[r["topic"], day - timedelta(days=day.weekday())].append(r)
    got = {(r.topic, r.period.date()): r for r in A.weekly_log_activity(spark, small).collect()}
    assert got.keys() == weeks.keys()
    for place, rows in weeks.items():
        row, keys = got[place], collections.Counter(r["key"] for r in rows if r["key"] is not None)
        sizes = sorted(len((r["key"] or "").encode()) + len((r["value"] or "").encode()) for r in rows)
        assert (row.records, row.bytes) == (len(rows), sum(sizes))
        assert abs(row.keys_est - len(keys)) <= 1 + 0.05 * len(keys)
        assert sizes[int(0.4 * len(sizes))] <= row.size_p50 <= sizes[min(len(sizes) - 1, int(0.6 * len(sizes)))]
        assert [t.records_est for t in row.top_keys] == [n for _, n in keys.most_common(3)]
        assert all(keys[t.key] == t.records_est for t in row.top_keys)


def test_activity_of_no_records(spark, small):
    none = L.all_logs(spark, small).limit(0)
    assert A.over_periods(A.hourly_sketches(none)).collect() == []
