"""Logs that the library writes, and what streams keep between micro-batches. All records are made up for the tests."""
import collections
import os
import re

import pytest
from pyspark.sql import functions as F

from changeweave.plans import orders as O
from changeweave.plans.mail import order_mail_audit
from changeweave.sources.appends import append_log
from changeweave.sources.logs import ENVELOPE, MAIL_LOG, exists, read_log, read_log_stream
from changeweave.streaming import stored as S
from changeweave.streaming.runner import run_available


def offsets(rows):
    out = collections.defaultdict(list)
    for r in rows:
        out[r.topic, r.partition].append(r.offset)
    return {k: sorted(v) for k, v in out.items()}


def test_appended_records_continue_the_log_without_gaps(spark, scratch):
    path = os.path.join(scratch, "mail_log.parquet")
    old = spark.createDataFrame([("A", 2, 9, None, "k1", "x", None), ("A", 0, 4, None, "k2", "x", None), ("A", 1, 5, None, "k2", "x", None)],
                                ENVELOPE)
    new = spark.createDataFrame([("A" if i % 4 else "B", f"k{i % 7}" if i % 5 else None, str(i), i) for i in range(500)],
                                "topic string, key string, value string, extra int").repartition(6)
    append_log(new, path, earlier=old, order=("extra",))
    append_log(new.limit(100), path, earlier=old, order=("extra",))
    rows = read_log(spark, scratch, "mail_log").collect()
    start = {("A", 0): 5, ("A", 1): 6, ("A", 2): 10}
    for place, found in offsets(rows).items():
        assert found == list(range(start.get(place, 0), start.get(place, 0) + len(found)))
    assert len(rows) == 600 and all(r.timestamp is not None and r.partition in (0, 1, 2) for r in rows)
    homes = collections.defaultdict(set)
    for r in rows:
        homes[r.topic, r.key].add(r.partition)
    assert all(len(p) == 1 for (_, k), p in homes.items() if k) and homes["A", "k1"] == {2}
    assert len(homes["A", None]) > 1
    again = append_log(new.limit(50), path, batch=1, earlier=old)  # a repeated batch replaces the first try
    assert again.count() == 50 and read_log(spark, scratch, "mail_log").count() == 550
    assert append_log(new.limit(0), path).collect() == []


def test_audit_counts_every_message_of_two_runs(spark, odd, scratch):
    runs = [O.run_order_notifications(spark, odd, scratch, run_id=name) for name in ("one", "two")]
    found = {r.run_id: (r.received, r.with_item, r.messages, r.status) for r in order_mail_audit(spark, scratch).collect()}
    assert found == {r["run_id"]: (r["received"], r["with_item"], r["with_item"], "complete") for r in runs}
    assert all(v == list(range(len(v))) for v in offsets(read_log(spark, scratch, MAIL_LOG).collect()).values())


def test_published_mail_follows_the_stored_log(spark, odd):
    rows = O.publish_order_mail(spark, odd, run_id="new-run").collect()
    assert collections.Counter((r.key, r.value) for r in rows) == collections.Counter(map(tuple, O.order_notifications(spark, odd).collect()))
    assert len({(r.order_partition, r.order_offset) for r in rows}) == len(rows) > 0
    assert {tuple((h.key, bytes(h.value)) for h in r.headers) for r in rows} == {(("run-id", b"new-run"),)}
    old = read_log(spark, odd, MAIL_LOG).collect()
    ends, homes = collections.defaultdict(lambda: -1), collections.defaultdict(set)
    for r in old:
        ends[r.topic, r.partition] = max(ends[r.topic, r.partition], r.offset)
        homes[r.key].add(r.partition)
    for place, found in offsets(rows).items():
        assert found == list(range(ends[place] + 1, ends[place] + 1 + len(found)))
    assert all(homes[r.key] == {r.partition} for r in rows if len(homes[r.key]) == 1)


def test_lost_notifications_are_those_that_no_message_names(spark, odd):
    mail = read_log(spark, odd, MAIL_LOG).collect()
    mailed = {m[1] for r in mail if (m := re.match(r"Order: OrderEnriched\(id=(-?\d+),", r.value or ""))}
    since = min(r.timestamp for r in mail)
    times = {r.id: r.timestamp for r in O.dedup_orders(spark, odd).collect()}
    expected = {(r.order_id, times[r.order_id], r.key, r.value) for r in O.order_notifications_dedup(spark, odd).collect()
                if times[r.order_id] >= since and str(r.order_id) not in mailed}
    found = O.resend_lost_notifications(spark, odd).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0


def test_a_stream_that_is_cut_off_raises_an_error(spark, odd, scratch):
    def slow(batch, batch_id):
        import time
        time.sleep(20)

    source = read_log_stream(spark, odd, "order_log")
    with pytest.raises(TimeoutError):
        run_available(source.writeStream.foreachBatch(slow), f"{scratch}/checkpoint", timeout_s=2)


def test_seen_records_cost_one_bit_each(spark, scratch):
    def batch(*ranges):
        rows = spark.range(*ranges[0])
        for r in ranges[1:]:
            rows = rows.union(spark.range(*r))
        return rows.select(F.lit("T").alias("topic"), (F.col("id") % 2).cast("int").alias("partition"), F.col("id").alias("offset"))

    steps = [batch((0, 60_000), (10, 20)), batch((59_990, 100_000)), batch((0, 100_005))]
    for turn in range(2):  # the second turn repeats the last micro-batch
        for i, b in list(enumerate(steps))[turn * 2:]:
            fresh = S.unseen(b, scratch, i)
            assert fresh.count() == [60_000, 40_000, 5][i]
            S.mark_seen(fresh, scratch, i)
    state = S.read_stored(spark, scratch, S.SEEN, S._seen)
    assert state.count() <= 10 and state.agg(F.sum(F.bitmap_count("bits"))).first()[0] == 100_005


def test_seen_records_between_gaps_cost_a_few_bytes(spark, scratch):
    rows = spark.range(0, 2_000).select(F.lit("T").alias("topic"), F.lit(0).alias("partition"), (F.col("id") * 1_000_003).alias("offset"))
    S.mark_seen(S.unseen(rows, scratch, 0), scratch, 0)
    assert S.unseen(rows.union(rows.withColumn("offset", F.col("offset") + 1)), scratch, 1).count() == 2_000
    assert S.read_stored(spark, scratch, S.SEEN, S._seen).agg(F.sum(F.length("bits"))).first()[0] <= 10 * 2_000


def test_stored_changes_are_folded_and_read_as_before(spark, scratch, monkeypatch):
    monkeypatch.setattr(S, "FOLD_AFTER", 3)
    merge = lambda df: df.groupBy("k").agg(F.sum("n").alias("n"))
    for i in range(8):
        assert {r.k: r.n for r in S.read_stored(spark, scratch, "k int, n long", merge, i).collect()} == ({0: i, 1: 2 * i} if i else {})
        S.write_changes(spark.createDataFrame([(0, 1), (1, 2)], "k int, n long"), scratch, i)
    assert {r.k: r.n for r in S.read_stored(spark, scratch, "k int, n long", merge).collect()} == {0: 8, 1: 16}
    assert exists(spark, f"{scratch}/base")


def test_a_busy_key_is_not_gathered_when_a_large_log_goes_on(spark, scratch):
    earlier = spark.range(120_000).selectExpr("'T' AS topic", "CAST(id % 3 AS int) AS partition", "id AS offset", "CAST(id AS string) AS key")
    records = spark.range(0, 40_000, 1, 4).selectExpr("'T' AS topic", "IF(id % 2 = 0, '7', CAST(id AS string)) AS key",
                                                      "CAST(id AS string) AS value", "id * 7919 % 40000 AS at")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        sent = append_log(records, f"{scratch}/log", earlier=earlier, order=("at",))
        busy = sent.where("key = '7'").withColumn("file", F.input_file_name())
        assert busy.select("file").distinct().count() > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    rows = sent.orderBy("partition", "offset").select("partition", "offset", "at", "key").collect()
    assert len(rows) == 40_000 and all(r.partition == int(r.key) % 3 for r in rows)
    for p in range(3):
        own = [r for r in rows if r.partition == p]
        assert [r.offset for r in own] == list(range(119_997 + p + 1, 119_997 + p + 1 + len(own)))
        assert [r.at for r in own] == sorted(r.at for r in own)
