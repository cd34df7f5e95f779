import collections
import os

import pytest

import model
from changeweave.functions.render import java_double
from changeweave.plans import orders as O
from changeweave.plans import profiles as P
from logs_builder import write_logs

ITEMS = [(0, 1, -100, "1", '{"id":"1", "description":"Blue notebook", "price":"18.75"}'),
         (0, 2, -100, "2", '{"id":"2", "description":"Desk lamp", "price":"41.50"}'),
         (0, 3, -100, "3", '{"id":"3", "description":"Canvas bag", "price":"9.05"}')]


def _timeline_logs(folder):
    # Made-up customers and orders walking through creation, updates, a null
    # city, a delete, a re-creation with a disagreeing payload id, a retry,
    # a missing item and a zero-led customer id.
    return write_logs(folder, {
        "item_log": ITEMS,
        "order_log": [
            (0, 10, 1, "100", '{"id":"100","customerId":"1","itemId":"1"}'),
            (0, 11, 3, "101", '{"id":"101","customerId":"1","itemId":"1"}'),
            (0, 12, 5, "102", '{"id":"102","customerId":"1","itemId":"1"}'),
            (0, 13, 7, "103", '{"id":"103","customerId":"1","itemId":"2"}'),
            (0, 14, 8, "103", '{"id":"103","customerId":"1","itemId":"2"}'),
            (0, 15, 9, "104", '{"id":"104","customerId":"1","itemId":"99"}'),
            (0, 16, 11, None, '{"id":"105","customerId":"1","itemId":"3"}'),
            (0, 17, 13, "106", '{"id":"106","customerId":"1","itemId":"1"}'),
            (0, 18, 15, "107", '{"id":107,"customerId":"01","itemId":1}'),
        ],
        "contact_log": [
            (1, 20, 2, "1", '{"id":"1","name":"Ana Lima","email":"ana@example.com"}'),
            (1, 21, 6, "1", '{"id":"1","name":"Ana Lima","email":"ana@example.org"}'),
        ],
        "address_log": [
            (1, 30, 4, "1", '{"id":"1","city":"ELDORADO"}'),
            (1, 31, 10, "1", '{"id":"1","city":null}'),
            (1, 32, 12, "1", None),
            (1, 33, 14, "1", '{"id":"77","city":"São Paulo"}'),
        ],
    })


EXPECTED = [
    "Order: OrderEnriched(id=102, customerName=Ana Lima, customerCity=ELDORADO, customerEmail=ana@example.com, itemId=1). Item: Item(id=1, description=Blue notebook, price=18.75)",
    "Order: OrderEnriched(id=103, customerName=Ana Lima, customerCity=ELDORADO, customerEmail=ana@example.org, itemId=2). Item: Item(id=2, description=Desk lamp, price=41.5)",
    "Order: OrderEnriched(id=103, customerName=Ana Lima, customerCity=ELDORADO, customerEmail=ana@example.org, itemId=2). Item: Item(id=2, description=Desk lamp, price=41.5)",
    "Order: OrderEnriched(id=105, customerName=Ana Lima, customerCity=null, customerEmail=ana@example.org, itemId=3). Item: Item(id=3, description=Canvas bag, price=9.05)",
    "Order: OrderEnriched(id=107, customerName=Ana Lima, customerCity=São Paulo, customerEmail=ana@example.org, itemId=1). Item: Item(id=1, description=Blue notebook, price=18.75)",
]


def test_timeline_fixture(spark, scratch):
    d = _timeline_logs(os.path.join(scratch, "timeline"))
    got = sorted(tuple(r) for r in O.order_notifications(spark, d).collect())
    assert got == sorted(("1", t) for t in EXPECTED)
    f = O.order_funnel_counts(spark, d).collect()[0]
    assert (f.received, f.with_profile, f.with_item) == (9, 6, 5)
    ch = P.customer_profile_changes(spark, d).orderBy("timestamp").collect()
    assert [(r.offset, r.op) for r in ch] == [
        (30, "upsert"), (21, "upsert"), (31, "upsert"), (32, "delete"), (33, "upsert")]
    dropped = {r.id: r.reason for r in O.dropped_orders(spark, d).collect()}
    assert dropped == {100: "no_profile", 101: "no_profile", 104: "no_item", 106: "no_profile"}


def test_late_table_record_keeps_effective_time(spark, scratch):
    # A made-up address version whose timestamp runs behind an earlier one of
    # its key: it takes effect at the earlier, greater time.
    d = write_logs(os.path.join(scratch, "late"), {
        "item_log": ITEMS,
        "contact_log": [(0, 1, 0, "5", '{"id":"5","name":"N","email":"e"}')],
        "address_log": [(0, 1, 0, "5", '{"id":"5","city":"A"}'),
                        (0, 2, 100, "5", '{"id":"5","city":"B"}'),
                        (0, 3, 50, "5", '{"id":"5","city":"C"}')],
        "order_log": [(0, 1, 60, "9", '{"id":"9","customerId":"5","itemId":"1"}'),
                      (0, 2, 101, "10", '{"id":"10","customerId":"5","itemId":"1"}')],
    })
    cities = {r.id: r.customer_city for r in O.enriched_orders(spark, d).collect()}
    assert cities == {9: "A", 10: "C"}


@pytest.mark.parametrize("which", ["odd", "small"])
def test_notifications_match_model(spark, which, request):
    d = request.getfixturevalue(which)
    expected = collections.Counter(model.notifications(d, java_double))
    got = collections.Counter(tuple(r) for r in O.order_notifications(spark, d).collect())
    assert got == expected


@pytest.mark.parametrize("fraction", [1.0, 0.3])
def test_hot_keys_split_without_changing_results(spark, small, fraction):
    base = O.orders_at_profile(spark, small)
    split = O.orders_at_profile(spark, small, rows_per_bucket=3, sample_fraction=fraction)
    cols = ["partition", "offset", "customer_key", "contact", "address", "has_profile"]
    a = collections.Counter(tuple(r) for r in base.select(*cols).collect())
    b = collections.Counter(tuple(r) for r in split.select(*cols).collect())
    assert a == b


def test_funnel_laws(spark, odd):
    f = O.order_funnel_counts(spark, odd).collect()[0]
    assert f.received >= f.with_profile >= f.with_item
    assert f.with_item == O.order_notifications(spark, odd).count()
    assert O.dropped_orders(spark, odd).count() == f.received - f.with_item


def test_dedup_notifications_are_a_sub_multiset(spark, odd):
    full = collections.Counter((r.key, r.value) for r in O.order_notifications(spark, odd).collect())
    dedup = O.order_notifications_dedup(spark, odd).collect()
    assert len({r.order_id for r in dedup}) == len(dedup)
    part = collections.Counter((r.key, r.value) for r in dedup)
    assert not (part - full)


def test_dedup_orders_keeps_first_record(spark, odd):
    rows = model.accepted(odd, "order_log")
    first = {}
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        first.setdefault(r["id"], (r["partition"], r["offset"]))
    got = {r.id: (r.partition, r.offset) for r in O.dedup_orders(spark, odd).collect()}
    assert got == first


def test_retry_pairs_match_brute_force(spark, odd):
    by_id = collections.defaultdict(list)
    for r in model.accepted(odd, "order_log"):
        by_id[r["id"]].append(r)
    exp = set()
    for rows in by_id.values():
        for a in rows:
            for b in rows:
                ka = (a["timestamp"], a["partition"], a["offset"])
                kb = (b["timestamp"], b["partition"], b["offset"])
                if ka < kb and (b["timestamp"] - a["timestamp"]).total_seconds() <= 3600:
                    exp.add((a["id"], a["partition"], a["offset"], b["partition"], b["offset"]))
    got = {(r.id, r.first_partition, r.first_offset, r.second_partition, r.second_offset)
           for r in O.order_retries_within_window(spark, odd).collect()}
    assert got == exp


def test_as_of_item_prices(spark, odd):
    items = model.with_effective_time(model.accepted(odd, "item_log"))
    exp = {}
    for o in model.accepted(odd, "order_log"):
        cands = [v for v in items if v["key"] == str(o["item_id"]) and v["eff"] <= o["timestamp"]]
        if cands:
            v = max(cands, key=lambda v: (v["eff"], v["partition"], v["offset"]))
            if not v["deleted"]:
                exp[(o["partition"], o["offset"])] = (v["price"], v["offset"])
    got = {(r.partition, r.offset): (r.price, r.item_offset)
           for r in O.orders_with_item_as_of(spark, odd).collect()}
    assert got == exp


def test_batch_job_writes_the_same_notifications(spark, odd, scratch):
    result = O.run_order_notifications(spark, odd, os.path.join(scratch, "job"), run_id="first")
    written = collections.Counter(map(tuple, result["messages"].select("key", "value").collect()))
    assert written == collections.Counter(map(tuple, O.order_notifications(spark, odd).collect()))
    f = O.order_funnel_counts(spark, odd).collect()[0]
    assert (result["received"], result["with_profile"], result["with_item"]) == tuple(f)
    from changeweave.plans.logs import read_quarantine
    q = read_quarantine(spark, os.path.join(scratch, "job", "first", "order_log"))
    assert q.count() == O.I.decoded(spark, odd, "order_log").where("reason IS NOT NULL") \
        .select("topic", "partition", "offset").distinct().count()
