"""Reports over the logs, each compared with plain Python over the same records."""

import collections
import json
import os
import statistics
from datetime import datetime, timedelta, timezone

import pytest

import model
from changeweave.functions.text import canonical_name
from changeweave.plans import logs as L
from changeweave.plans import orders as O
from changeweave.plans import profiles as P
from changeweave.streaming import jobs as J
from logs_builder import write_logs

LOGS = ["order_log", "contact_log", "address_log", "item_log"]


def aware(row):
    """The row's values, with times (collected in local time) in UTC."""
    return tuple(x.astimezone(timezone.utc) if isinstance(x, datetime) else x for x in row)


def rows(df):
    return collections.Counter(map(aware, df.collect()))


def grouped(records, key):
    out = collections.defaultdict(list)
    for r in records:
        out[key(r)].append(r)
    return out


def distinct_records(data_dir):
    """Every record of the four logs once, by (topic, partition, offset)."""
    return {(r["topic"], r["partition"], r["offset"]): r for log in LOGS for r in model.read_rows(data_dir, log)}


@pytest.fixture(scope="module")
def matched(odd):
    return list(model.matched(odd))


def test_duplicate_orders(spark, odd):
    by_id = grouped(model.accepted(odd, "order_log"), lambda r: r["id"])
    times = {i: [r["timestamp"] for r in rs] for i, rs in by_id.items()}
    assert rows(O.duplicate_orders(spark, odd)) == collections.Counter(
        (i, len(rs), len({(r["customer_id"], r["item_id"]) for r in rs}), min(times[i]), max(times[i]))
        for i, rs in by_id.items() if len(rs) > 1)


def test_rekeyed_orders_and_orders_with_items(spark, odd):
    orders = model.accepted(odd, "order_log")
    assert rows(O.rekey_orders_by_customer(spark, odd)) == collections.Counter(
        (str(r["customer_id"]), r["id"], r["customer_id"], r["item_id"], r["partition"], r["offset"], r["timestamp"])
        for r in orders)
    items = model.snapshot(model.accepted(odd, "item_log"))
    found = [(r, items[str(r["item_id"])]) for r in orders if str(r["item_id"]) in items]
    assert found and rows(O.orders_with_items(spark, odd)) == collections.Counter(
        (r["partition"], r["offset"], r["key"], r["id"], r["customer_id"], r["item_id"], i["description"], i["price"])
        for r, i in found)


def test_item_reports(spark, odd, matched):
    def facts(ms):
        return len(ms), pytest.approx(sum(m[4]["price"] for m in ms))

    by_item = grouped(matched, lambda m: m[4]["key"])
    got = {r.item_key: aware(r)[1:] for r in O.item_order_stats(spark, odd).collect()}
    assert got.keys() == by_item.keys() and got
    for key, ms in by_item.items():
        n, revenue = facts(ms)
        times = [m[1]["timestamp"] for m in ms]
        assert got[key] == (n, len({m[0] for m in ms}), revenue, min(times), max(times))
    by_day = grouped(matched, lambda m: (m[4]["key"], m[1]["timestamp"].date()))
    assert {(r.item_key, r.day): (r.orders, r.revenue) for r in O.item_revenue_daily(spark, odd).collect()} == {
        k: facts(ms) for k, ms in by_day.items()}
    best = sorted(by_item.items(), key=lambda x: (-len(x[1]), x[0].encode()))[:10]
    assert list(map(tuple, O.top_items_by_orders(spark, odd).orderBy("rank").collect())) == [
        (i, key, ms[0][4]["description"], len(ms)) for i, (key, ms) in enumerate(best, 1)]


def test_customer_and_city_reports(spark, odd, matched):
    assert rows(O.notifications_per_customer_daily(spark, odd)) == collections.Counter(
        (*k, len(ms)) for k, ms in grouped(matched, lambda m: (m[0], m[1]["timestamp"].date())).items())
    assert rows(O.city_order_counts(spark, odd)) == collections.Counter(
        (city, len(ms), len({m[0] for m in ms}))
        for city, ms in grouped(matched, lambda m: canonical_name(m[3]["city"])).items())
    spend = [(key, sum(m[4]["price"] for m in ms), len(ms)) for key, ms in grouped(matched, lambda m: m[0]).items()]
    best = sorted(spend, key=lambda x: (-round(x[1], 6), x[0].encode()))[:10]
    assert list(map(tuple, O.top_customers_by_spend(spark, odd).orderBy("rank").collect())) == [
        (i, key, pytest.approx(total), n) for i, (key, total, n) in enumerate(best, 1)]


def test_contact_snapshot_and_completeness(spark, odd):
    contacts = model.snapshot(model.accepted(odd, "contact_log"))
    assert rows(P.contact_snapshot(spark, odd)) == collections.Counter(
        tuple(r[c] for c in ("key", "id", "name", "email", "offset", "timestamp")) for r in contacts.values())
    addresses = model.snapshot(model.accepted(odd, "address_log"))
    lacks = [[not (x or "").strip() for x in (c["name"], c["email"], addresses[k]["city"])]
             for k, c in contacts.items() if k in addresses]
    assert tuple(P.profile_completeness(spark, odd).first()) == (
        len(lacks), *(sum(x[i] for x in lacks) for i in range(3)), sum(not any(x) for x in lacks))


def test_city_names_and_moves(spark, odd):
    live = [r for r in model.accepted(odd, "address_log") if not r["deleted"]]
    named = P.normalize_city_names(spark, odd)
    assert rows(named) == collections.Counter(
        (r["partition"], r["offset"], r["key"], r["city"], canonical_name(r["city"])) for r in live)
    moves = collections.defaultdict(list)
    for key, versions in grouped(live, lambda r: r["key"]).items():
        cities = [canonical_name(r["city"]) for r in sorted(versions, key=lambda r: (r["offset"], r["partition"]))]
        for a, b in zip(cities, cities[1:]):
            if a and b and a != b:
                moves[a, b].append(key)
    assert rows(P.city_moves(spark, odd)) == collections.Counter((*k, len(v), len(set(v))) for k, v in moves.items())


def test_snapshot_diff(spark, odd):
    def profiles(*day):
        moment = datetime(*day, tzinfo=timezone.utc)
        sides = []
        for log in ("contact_log", "address_log"):
            versions = model.with_effective_time(model.accepted(odd, log))
            sides.append(model.snapshot([r for r in versions if r["eff"] <= moment]))
        contacts, addresses = sides
        return {k: (c["id"], c["name"], c["email"], addresses[k]["city"]) for k, c in contacts.items() if k in addresses}

    before, after = profiles(2026, 3, 15), profiles(2026, 4, 15)
    expected = collections.Counter()
    for key in before.keys() | after.keys():
        a, b = before.get(key), after.get(key)
        if a != b:
            change = "added" if a is None else "removed" if b is None else "changed"
            a, b = a or (None,) * 4, b or (None,) * 4
            expected[key, change, a[1], b[1], a[2], b[2], a[3], b[3]] += 1
    assert rows(P.snapshot_diff(spark, odd)) == expected


def test_keys_that_disagree_with_payloads(spark, odd):
    assert rows(P.key_mismatch_report(spark, odd)) == collections.Counter(
        (r["topic"], r["partition"], r["offset"], r["key"], None if r["id"] is None else str(r["id"]))
        for log in LOGS[1:] for r in model.accepted(odd, log)
        if not r["deleted"] and (r["id"] is None or str(r["id"]) != r["key"]))


def test_rejects_and_their_counts(spark, odd):
    rejected = [r for log in LOGS for r in model.decoded(odd, log) if r["reason"] is not None]
    fields = ("topic", "partition", "offset", "timestamp", "key", "value", "reason")
    assert rejected and rows(L.quarantine_rejects(spark, odd)) == collections.Counter(
        tuple(r[f] for f in fields) for r in rejected)
    totals = collections.Counter(topic for topic, _, _ in distinct_records(odd))
    assert rows(L.reject_counts_by_reason(spark, odd)) == collections.Counter(
        (*k, len(rs), totals[k[0]]) for k, rs in grouped(rejected, lambda r: (r["topic"], r["reason"])).items())


def test_estimates_stay_within_their_error(spark, small):
    records = distinct_records(small)
    keys = [(topic, r["key"]) for (topic, _, _), r in records.items()]
    keys += [("ORDER/customer", str(r["customer_id"])) for r in model.accepted(small, "order_log")]
    totals, counts = collections.Counter(t for t, _ in keys), collections.Counter(keys)
    got = {(r.topic, r.key): r.records_est for r in L.approx_hot_keys(spark, small).collect()}
    assert {k for k, n in counts.items() if k[1] is not None and n >= 0.01 * totals[k[0]]} <= got.keys()
    for k, estimate in got.items():
        assert counts[k] >= 0.009 * totals[k[0]] and abs(estimate - counts[k]) <= 0.001 * totals[k[0]]

    by_partition = grouped(records.items(), lambda x: x[0][:2])
    errors = []
    for r in L.approx_distinct_keys_per_partition(spark, small).collect():
        rs = by_partition.pop((r.topic, r.partition))
        exact = len({x["key"] for _, x in rs} - {None})
        assert r.records == len(rs) and abs(r.keys_est - exact) <= 0.1 * exact
        errors.append((r.keys_est - exact) / exact if exact else 0.0)
    assert not by_partition and statistics.fmean(e * e for e in errors) ** 0.5 <= 0.02


def test_order_streams_with_watermarks(spark, odd):
    # All orders arrive in one micro-batch here, before the watermark first moves.
    orders = model.accepted(odd, "order_log")
    hours = collections.Counter(r["timestamp"].replace(minute=0, second=0, microsecond=0) for r in orders)
    newest = max(r["timestamp"] for r in model.decoded(odd, "order_log"))
    assert rows(J.windowed_order_counts(spark, odd)) == collections.Counter(
        (h, h + timedelta(hours=1), n) for h, n in hours.items() if h + timedelta(hours=1) <= newest - timedelta(hours=2))
    assert rows(J.order_retries_stream(spark, odd)) == rows(O.order_retries_within_window(spark, odd))


def _json_type(v):
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    return kinds.get(type(v), "number")


def test_payload_fields(spark, odd, scratch):
    def expected(data_dir):
        seen = collections.defaultdict(list)
        for (topic, _, _), r in distinct_records(data_dir).items():
            try:
                value, _ = json.JSONDecoder(parse_constant=model._refuse).raw_decode((r["value"] or "").lstrip(model.WS))
            except ValueError:
                continue
            if isinstance(value, dict):
                for name, v in value.items():
                    seen[topic, name, _json_type(v)].append(r["timestamp"])
        known = {"ORDER": {"id", "customerId", "itemId"}, "CUSTOMER": {"id", "name", "email"},
                 "CUSTOMER-ADDRESS": {"id", "city"}, "ITEM": {"id", "description", "price"}}
        return collections.Counter((*k, len(ts), min(ts), max(ts), k[1] in known[k[0]]) for k, ts in seen.items())

    found = rows(L.payload_field_report(spark, odd))
    assert found == expected(odd) and len(found) > 15
    # Made-up records: repeated names, also inside a field, text after the object, odd numbers and names.
    made = write_logs(os.path.join(scratch, "made"), {
        "order_log": [(0, 1, 0, "1", '{"id":1,"id":"2","x":{"a":1,"a":2}}'), (0, 2, 1, None, '{"id":[1],"ID":null} rest'),
                      (0, 3, 2, "3", '{"a.b":1e400,"":true,"id":' + "9" * 400 + "}"), (0, 4, 3, "4", "[1]"), (0, 5, 4, "5", "{'id':1}")],
        "contact_log": [(0, 1, 0, "1", "null"), (0, 2, 0, "1", None)],
        "address_log": [(0, 1, 0, "1", '{"city":"a\\u0062","c\\u0069ty":2}')], "item_log": [(0, 1, 0, "1", "{}")]})
    assert rows(L.payload_field_report(spark, made)) == expected(made)
