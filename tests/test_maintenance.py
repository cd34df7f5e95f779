import collections
import json
import os
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import model
from changeweave.operators import maintenance as M
from changeweave.operators import records as R
from changeweave.operators.tables import snapshot
from changeweave.plans import items as IT
from changeweave.plans import logs as L
from changeweave.sources.logs import ENVELOPE, read_log


def _snap(spark, log_df, spec):
    acc = R.accepted(R.decode(log_df, spec), spec, dedupe=False)
    return {tuple(r) for r in snapshot(acc).drop("topic", "partition", "offset", "timestamp").collect()}


def test_compaction_keeps_snapshots_and_is_idempotent(spark, odd):
    # Compaction keeps the newest record even when it does not decode, so the
    # snapshot law is checked on the log's decodable records.
    for log, spec in [("contact_log", R.CONTACT), ("address_log", R.ADDRESS), ("item_log", R.ITEM)]:
        ok = R.decode(read_log(spark, odd, log), spec).where("reason IS NULL").select(
            "topic", "partition", "offset")
        raw = read_log(spark, odd, log).join(ok.distinct(), ["topic", "partition", "offset"], "left_semi")
        once = M.compact(raw)
        twice = M.compact(once)
        assert _snap(spark, once, spec) == _snap(spark, raw, spec)
        key = ["topic", "partition", "offset"]
        assert sorted(map(tuple, once.select(*key).collect())) == \
            sorted(map(tuple, twice.select(*key).collect()))


def test_incremental_compaction_equals_full(spark, odd):
    full = sorted(map(tuple, M.compact(read_log(spark, odd, "address_log"))
                      .select("partition", "offset").collect()))
    for cuts in [("2026-03-01 00:00:00",), ("2026-02-15 00:00:00", "2026-03-15 00:00:00",
                                           "2026-04-15 00:00:00")]:
        inc = L.incremental_compaction(spark, odd, cuts=cuts)
        assert sorted(map(tuple, inc.select("partition", "offset").collect())) == full


def test_folding_a_segment_leaves_files_of_other_keys_alone(spark, scratch):
    def segment(keys, first):
        return spark.createDataFrame(
            [("T", 0, first + i, datetime(2026, 3, 1), k, f"v{first + i}", None) for i, k in enumerate(keys)], ENVELOPE)

    parts = [segment(["a", "b", "a", None], 0), segment(["x", "y"], 10), segment(["y", None, "z"], 20), segment([], 30)]
    versions = [{}]
    for i, part in enumerate(parts):
        versions.append(M.fold_segment(versions[-1], part, f"{scratch}/fold-{i}"))
    _, first, second, third, last = versions
    assert first.items() <= second.items() and first.items() <= third.items() and last == third
    whole = parts[0].union(parts[1]).union(parts[2])
    offsets = lambda df: sorted(r.offset for r in df.collect())
    assert offsets(M.read_files(spark, last)) == offsets(M.compact(whole)) == [1, 2, 3, 10, 20, 21, 22]
    assert offsets(M.read_files(spark, second)) == [1, 2, 3, 10, 11]  # still readable


def test_split_partitions_give_the_same_scans(spark, odd):
    a = sorted(map(tuple, L.late_records(spark, odd).collect()))
    b = sorted(map(tuple, L.late_records(spark, odd, rows_per_bucket=5).collect()))
    assert a == b


def test_only_the_range_where_the_budget_ends_is_ordered(spark, odd):
    log = read_log(spark, odd, "order_log")
    kept = [{(r.partition, r.offset) for r in M.retain_bytes(log, 4000, width).collect()} for width in (1, 50, 5000, 10**9)]
    assert kept[0] and all(k == kept[0] for k in kept)
    plan = M.retain_bytes(log, 4000, 50)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert all("_range" in line for line in windows)
    below = plan[plan.index("_size", plan.index("Window [sum(_size")):]
    assert "> 4000" in below  # records of ranges that fit never reach the window over records


def test_retention_by_size_is_newest_within_budget(spark, odd):
    budget = 3000
    kept = L.retention_by_size(spark, odd, budget=budget).collect()
    rows = {}
    for r in model.read_rows(odd, "order_log"):
        rows[(r["partition"], r["offset"])] = r
    by_part = collections.defaultdict(list)
    for (p, o), r in rows.items():
        by_part[p].append(r)
    exp = set()
    for p, rs in by_part.items():
        total = 0
        for r in sorted(rs, key=lambda r: -r["offset"]):
            total += len((r["key"] or "").encode()) + len((r["value"] or "").encode())
            if total > budget:
                break
            exp.add((p, r["offset"]))
    assert {(r.partition, r.offset) for r in kept} == exp


def test_lines_split_law(spark, odd):
    ok, bad = L.split_lines(L.read_lines(spark, odd))
    lines = L.read_lines(spark, odd).count()
    assert ok.count() + bad.count() == lines
    assert ok.where(F.col("value").isNull()).count() == 0


def test_table_publish_round_trips(spark, odd, scratch):
    from logs_builder import ENVELOPE
    import pyarrow as pa
    pub = IT.table_publish(spark, odd).collect()
    for r in pub:
        obj = json.loads(r.value)
        assert list(obj) == ["id", "description", "price"]
        assert all(v is None or isinstance(v, str) for v in obj.values())
    rows = [{"topic": "ITEM", "partition": 0, "offset": i, "timestamp": None, "key": r.key,
             "value": r.value, "headers": None} for i, r in enumerate(pub)]
    os.makedirs(os.path.join(scratch, "pub"))
    pq.write_table(pa.Table.from_pylist(rows, schema=ENVELOPE),
                   os.path.join(scratch, "pub", "item_log.parquet"))
    back = {tuple(r) for r in IT.item_catalogue(spark, os.path.join(scratch, "pub")).collect()}
    assert back == {tuple(r) for r in IT.item_catalogue(spark, odd).collect()}


def test_change_batches_end_with_the_catalogue(spark, odd):
    steps = IT.apply_change_batches(spark, odd).orderBy("step").collect()
    assert [s.step for s in steps] == list(range(1, len(steps) + 1))
    assert steps[-1].live_items == IT.item_catalogue(spark, odd).count()
    acc = model.accepted(odd, "item_log")
    assert sum(s.upserts + s.deletes for s in steps) == len(acc)


def test_key_skew_top_k_matches_brute_force(spark, odd):
    counts = collections.defaultdict(collections.Counter)
    totals = collections.Counter()
    for log in ["order_log", "contact_log", "address_log", "item_log"]:
        seen = set()
        for r in model.read_rows(odd, log):
            rid = (r["partition"], r["offset"])
            if rid in seen:
                continue
            seen.add(rid)
            totals[r["topic"]] += 1
            if r["key"] is not None:
                counts[r["topic"]][r["key"]] += 1
    for r in model.accepted(odd, "order_log"):
        totals["ORDER/customer"] += 1
        counts["ORDER/customer"][str(r["customer_id"])] += 1
    exp = set()
    for topic, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
        for i, (k, n) in enumerate(ranked, 1):
            exp.add((topic, i, k, n, round(n / totals[topic], 9)))
    got = {(r.topic, r.rank, r.key, r.records, round(r.share, 9))
           for r in L.key_skew_top_k(spark, odd).collect()}
    assert got == exp


def test_estimates_within_bounds(spark, small):
    exact = {r.item_id: r.n for r in
             L.I.orders(spark, small).groupBy("item_id").agg(
                 F.count_distinct("customer_id").alias("n")).collect()}
    est = {r.item_id: r.customers_est for r in
           L.approx_distinct_customers_per_item(spark, small).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] for k in exact)
    q = L.approx_value_size_quantiles(spark, small).collect()
    assert all(r.p50 <= r.p90 <= r.p99 <= r.max_size for r in q)


def test_consumer_lag_positions(spark, odd):
    rows = model.read_rows(odd, "offset_commits")
    latest = {}
    for r in rows:
        k = (r["group_id"], r["topic"], r["partition"])
        if k not in latest or (r["commit_time"], r["committed_offset"]) > latest[k]:
            latest[k] = (r["commit_time"], r["committed_offset"])
    got = {(r.group_id, r.topic, r.partition): r.position for r in L.consumer_lag(spark, odd).collect()}
    assert got == {k: v[1] for k, v in latest.items()}
