import collections
import os

import pyarrow.parquet as pq

from changeweave.plans import items as IT
from changeweave.plans import orders as O
from changeweave.plans.mail import order_mail_audit
from changeweave.sources.logs import read_funnel_reports
from changeweave.streaming import jobs as J
from changeweave.streaming.stored import current_profiles
from logs_builder import EPOCH
from test_orders import EXPECTED, _timeline_logs


def _split(src_dir, dst_dir, log, parts, upto):
    """Copy the first ``upto`` of ``parts`` offset-ordered slices of a log."""
    t = pq.read_table(os.path.join(src_dir, f"{log}.parquet")).sort_by("offset")
    n = t.num_rows
    os.makedirs(dst_dir, exist_ok=True)
    for i in range(upto):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(dst_dir, f"{log}.parquet.part{i:03d}")
        if not os.path.exists(path):
            pq.write_table(t.slice(lo, hi - lo), path)


def test_order_ingest_resumes_without_gaps_or_repeats(spark, odd, scratch):
    src = os.path.join(scratch, "in")
    out = os.path.join(scratch, "out")
    for upto in (1, 2, 3):
        _split(odd, src, "order_log", 3, upto)
        J.run_order_ingest(spark, src, out, max_files_per_trigger=1)
    got = J.read_batches(spark, f"{out}/typed", J.ORDER_SCHEMA)
    exp = O.I.orders(spark, odd)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))
    rej = J.read_batches(spark, f"{out}/quarantine", J.QUARANTINE_SCHEMA)
    assert rej.count() + got.count() == exp.select("topic", "partition", "offset").count() + \
        O.I.decoded(spark, odd, "order_log").where("reason is not null") \
        .select("topic", "partition", "offset").distinct().count()


def test_item_catalogue_stream_matches_batch(spark, odd, scratch):
    src, table = os.path.join(scratch, "in"), os.path.join(scratch, "cat")
    for upto in (1, 3):
        _split(odd, src, "item_log", 3, upto)
        J.run_item_catalogue(spark, src, table, max_files_per_trigger=1)
    got = set(map(tuple, J.read_item_catalogue(spark, table).collect()))
    assert got == set(map(tuple, IT.item_catalogue(spark, odd).collect()))


def test_order_counts_stream_matches_batch(spark, odd, scratch):
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for upto in (2, 4):
        _split(odd, src, "order_log", 4, upto)
        J.run_order_counts(spark, src, out, max_files_per_trigger=1)
    got = {r.customer_id: r.orders for r in J.read_order_counts(spark, out).collect()}
    exp = {r.customer_id: r.orders for r in O.orders_per_customer(spark, odd).collect()}
    assert got == exp


def test_notifications_stream_equals_batch_across_restart(spark, scratch):
    # The made-up timeline of the batch tests, cut in two at t=8s so each
    # pass covers a later stretch of the timeline.
    full = _timeline_logs(os.path.join(scratch, "full"))
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src, exist_ok=True)
    cat = os.path.join(out, "catalogue")
    for log in ("item_log",):
        pq.write_table(pq.read_table(os.path.join(full, f"{log}.parquet")),
                       os.path.join(src, f"{log}.parquet.part000"))
    J.run_item_catalogue(spark, src, cat)
    for step, (lo, hi) in enumerate([(-1e9, 8), (8, 1e9)]):
        for log in ("order_log", "contact_log", "address_log"):
            base = pq.read_table(os.path.join(full, f"{log}.parquet"))
            secs = [(t - EPOCH).total_seconds() for t in base.column("timestamp").to_pylist()]
            part = base.filter([lo <= s < hi for s in secs])
            pq.write_table(part, os.path.join(src, f"{log}.parquet.part{step:03d}"))
        J.run_order_notifications(spark, src, out, cat)
    got = sorted(map(tuple, J.read_messages(spark, out).collect()))
    assert got == sorted(("1", t) for t in EXPECTED)
    funnel = read_funnel_reports(spark, out).collect()
    assert sum(r.received for r in funnel) == 9 and sum(r.with_item for r in funnel) == 5
    assert [(r.run_id, r.messages, r.status) for r in order_mail_audit(spark, out).collect()] == [("out", 5, "complete")]


def test_profile_changes_stream_matches_batch(spark, small, scratch):
    out = os.path.join(scratch, "out")
    J.run_profile_changes(spark, small, out)
    got = collections.Counter(map(tuple, J.read_batches(spark, f"{out}/changes", J.CHANGE_SCHEMA).collect()))
    from changeweave.plans import profiles as P
    exp = collections.Counter(map(tuple, P.customer_profile_changes(spark, small).collect()))
    assert got == exp
    prof = {r.key: tuple(r) for r in current_profiles(spark, f"{out}/versions").collect()}
    assert prof == {r.key: tuple(r) for r in P.customer_profiles(spark, small).collect()}


def test_stream_state_keeps_big_ids_and_ignores_older_offsets(spark, scratch):
    import pyarrow as pa
    from logs_builder import ENVELOPE, TOPICS, write_logs

    # Made-up records: a contact id above 2**53, then in a later pass an
    # address version whose offset is below the one already applied.
    full = write_logs(os.path.join(scratch, "full"), {
        "contact_log": [(0, 1, 0, "9", '{"id":"9007199254740993","name":"N","email":"e"}')],
        "address_log": [(0, 10, 1, "9", '{"id":"9","city":"NEW"}')],
    })
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    for log in ("contact_log", "address_log"):
        pq.write_table(pq.read_table(os.path.join(full, f"{log}.parquet")),
                       os.path.join(src, f"{log}.parquet.part000"))
    J.run_profile_changes(spark, src, out)
    stale = [{"topic": TOPICS["address_log"], "partition": 0, "offset": 5,
              "timestamp": EPOCH, "key": "9", "value": '{"id":"9","city":"OLD"}', "headers": None}]
    pq.write_table(pa.Table.from_pylist(stale, schema=ENVELOPE),
                   os.path.join(src, "address_log.parquet.part001"))
    J.run_profile_changes(spark, src, out)
    rows = J.read_batches(spark, f"{out}/changes", J.CHANGE_SCHEMA).collect()
    assert [(r.op, r.id, r.city) for r in rows] == [("upsert", 9007199254740993, "NEW")]


def test_retry_pairs_meet_across_micro_batches_without_keyed_state(spark, scratch):
    from logs_builder import write_logs

    # Made-up orders: 7 comes again in the next micro-batch, which also repeats a record; the
    # last one is over the bound from it. In the end an order comes behind the watermark.
    order = '{"id":%d,"customerId":1,"itemId":5}'
    steps = [[(0, 1, 0, "7", order % 7), (0, 2, 60, "8", order % 8)],
             [(0, 1, 0, "7", order % 7), (1, 1, 1_800, "7", order % 7), (0, 3, 20_000, "9", order % 9)],
             [(0, 4, 20_060, "9", order % 9), (0, 5, 24_000, "9", order % 9), (1, 2, 61, "8", order % 8)]]
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    for i, step in enumerate(steps):
        full = write_logs(os.path.join(scratch, f"made{i}"), {"order_log": step})
        pq.write_table(pq.read_table(os.path.join(full, "order_log.parquet")), os.path.join(src, f"order_log.parquet.part{i}"))
        J.run_retry_pairs(spark, src, out)
    pairs = spark.read.parquet(f"{out}/pairs").select("id", "first_offset", "second_partition", "second_offset", "gap_seconds")
    assert sorted(map(tuple, pairs.collect())) == [(7, 1, 1, 1, 1800.0), (9, 3, 0, 4, 60.0)]
    assert not os.path.exists(f"{out}/_checkpoint/state")


def test_running_stream_takes_its_own_sources_and_new_prices(spark, scratch):
    from changeweave.sources.logs import ENVELOPE
    from logs_builder import write_logs

    # Made-up records: an item changes its price between two orders.
    def add(step, logs):
        for log in ("order_log", "contact_log", "address_log", "item_log"):
            os.makedirs(os.path.join(scratch, log), exist_ok=True)
            if log in logs:
                full = write_logs(os.path.join(scratch, f"made{step}"), {log: logs[log]})
                pq.write_table(pq.read_table(os.path.join(full, f"{log}.parquet")),
                               os.path.join(scratch, log, f"part-{step}.parquet"))

    add(1, {"contact_log": [(0, 1, 0, "1", '{"id":1,"name":"N","email":"e"}')],
            "address_log": [(0, 1, 0, "1", '{"id":1,"city":"C"}')],
            "item_log": [(0, 1, 0, "5", '{"id":"5","description":"D","price":1.5}')],
            "order_log": [(0, 1, 9, "7", '{"id":7,"customerId":1,"itemId":5}')]})
    source = {log: spark.readStream.schema(ENVELOPE).parquet(os.path.join(scratch, log))
              for log in ("order_log", "contact_log", "address_log", "item_log")}
    out = os.path.join(scratch, "out")
    query = J.run_order_notifications(spark, source, out, f"{out}/catalogue", trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        add(2, {"item_log": [(0, 2, 10, "5", '{"id":"5","description":"D","price":2.5}')]})
        add(3, {"order_log": [(0, 2, 11, "8", '{"id":8,"customerId":1,"itemId":5}')]})
        query.processAllAvailable()
    finally:
        query.stop()
    sent = J.read_messages(spark, out).collect()
    assert sorted((r.value.split(",")[0], r.value.split("price=")[1]) for r in sent) == [
        ("Order: OrderEnriched(id=7", "1.5)"), ("Order: OrderEnriched(id=8", "2.5)")]
