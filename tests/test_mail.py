"""Mail checks and log rewrites, compared with plain Python over the same records."""

import collections
import re
from datetime import timezone

import pytest

import model
from changeweave.functions.render import java_double
from changeweave.plans import mail as M
from changeweave.plans import migrations as G
from changeweave.plans import orders as O


def records(data_dir, *logs):
    return {(r["topic"], r["partition"], r["offset"]): r for log in logs for r in model.read_rows(data_dir, log)}


def run_of(record):
    names = [h["value"] for h in record["headers"] or [] if h["key"] == "run-id"]
    try:
        return names[-1].decode() if names and names[-1] is not None else None
    except UnicodeDecodeError:
        return None


def test_mail_audit(spark, odd):
    messages = collections.Counter(map(run_of, records(odd, "mail_log").values()))
    batches = {}
    for r in sorted(model.read_rows(odd, "funnel_reports"), key=lambda r: r["reported_at"]):
        batches[r["run_id"], r["batch_id"]] = (r["received"], r["with_profile"], r["with_item"])
    reports = collections.defaultdict(list)
    for (run, _), counts in batches.items():
        reports[run].append(counts)
    expected = {}
    for run in messages.keys() | reports.keys():
        n, sums = messages[run], tuple(map(sum, zip(*reports[run]))) if run in reports else (None,) * 3
        gap = None if sums[2] is None else n - sums[2]
        status = "unreported" if gap is None else "missing" if gap < 0 else "surplus" if gap else "complete"
        expected[run] = (*sums, n, gap, status)
    assert {r.run_id: tuple(r)[1:] for r in M.order_mail_audit(spark, odd).collect()} == expected


@pytest.mark.parametrize("rows_per_bucket", [7, 2_000_000])
def test_mail_delays(spark, odd, rows_per_bucket):
    first = {}
    for r in model.read_rows(odd, "mail_log"):
        found = re.match(r"Order: OrderEnriched\(id=(-?[0-9]+),", r["value"] or "")
        if found:
            first[found[1]] = min(first.get(found[1], r["timestamp"]), r["timestamp"])
    seen, days = set(), collections.defaultdict(list)
    for r in sorted(model.accepted(odd, "order_log"), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        if r["id"] not in seen:
            seen.add(r["id"])
            at = first.get(str(r["id"]))
            days[r["timestamp"].date()].append(None if at is None else (at - r["timestamp"]).total_seconds())
    expected = {}
    for day, all_delays in days.items():
        d = sorted(x for x in all_delays if x is not None)
        at = [d[-(-len(d) * p // 100) - 1] if d else None for p in (50, 95, 100)]
        expected[day] = (len(all_delays), len(d), *(x if x is None else pytest.approx(x) for x in at))
    got = {r.day: tuple(r)[1:] for r in M.mail_delay_daily(spark, odd, rows_per_bucket).collect()}
    assert got == expected


def test_catch_up_notifications(spark, odd):
    contacts, addresses, items = (model.snapshot(model.accepted(odd, f"{x}_log")) for x in ("contact", "address", "item"))
    expected = {}
    for key, kind, _pos, o, before, _after in model.timeline(odd):
        item = items.get(str(o["item_id"])) if kind == "order" else None
        if item is None or model.live(before) or key not in contacts or key not in addresses:
            continue
        c, i = contacts[key], [("null" if x is None else x) for x in (item["id"], item["description"])]
        name, city, email = ("null" if x is None else x for x in (c["name"], addresses[key]["city"], c["email"]))
        expected[o["partition"], o["offset"]] = (o["timestamp"], key, (
            f"Order: OrderEnriched(id={o['id']}, customerName={name}, customerCity={city}, customerEmail={email}, "
            f"itemId={o['item_id']}). Item: Item(id={i[0]}, description={i[1]}, price={java_double(item['price'])})"))
    got = O.catch_up_notifications(spark, odd).collect()
    assert len(got) == len(expected) > 0
    assert {(r.partition, r.offset): (r.timestamp.astimezone(timezone.utc), r.key, r.value) for r in got} == expected


def test_deleted_customers_are_erased(spark, odd):
    latest = {}
    for r in sorted(model.accepted(odd, "contact_log"), key=lambda r: (r["offset"], r["partition"])):
        latest[r["key"]] = r["deleted"]
    erased = {k for k, deleted in latest.items() if deleted}

    def stays(record):
        table = record["topic"] != "ORDER-MAIL"
        if table and (record["value"] is None or record["value"].strip(model.WS) == "null"):
            return True
        if record["key"] is None and table:
            return model.payload_id(record["value"]) not in erased
        return record["key"] not in erased

    every = records(odd, "contact_log", "address_log", "mail_log")
    got = G.erase_deleted_customers(spark, odd).collect()
    assert len(got) == len({(r.topic, r.partition, r.offset) for r in got}) < len(every)
    assert {(r.topic, r.partition, r.offset): (r.key, r.value) for r in got} == {
        k: (r["key"], r["value"]) for k, r in every.items() if stays(r)}


@pytest.mark.parametrize("rows_per_bucket", [500, 2_000_000])
def test_repartitioned_logs(spark, odd, rows_per_bucket):
    every = records(odd, "order_log", "contact_log", "address_log")
    got = G.repartition_logs(spark, odd, 12, rows_per_bucket).collect()
    assert len(got) == len(every)
    assert {(r.topic, r.old_partition, r.old_offset): (r.key, r.value) for r in got} == {
        k: (r["key"], r["value"]) for k, r in every.items()}
    places, homes, loose = collections.defaultdict(list), collections.defaultdict(set), collections.Counter()
    for r in got:
        places[r.topic, r.partition].append((r.offset, r.old_partition, r.old_offset))
        if r.key is None:
            loose[r.topic, r.partition] += 1
        else:
            homes[r.key].add(r.partition)
    assert all(len(x) == 1 for x in homes.values()) and {p for _, p in places} == set(range(12))
    for topic in {t for t, _ in places}:
        counts = [loose[topic, p] for p in range(12)]
        assert max(counts) - min(counts) <= 1
    for moved in places.values():
        moved.sort()
        assert [x[0] for x in moved] == list(range(len(moved)))
        for old in range(3):
            kept = [x[2] for x in moved if x[1] == old]
            assert kept == sorted(kept)
