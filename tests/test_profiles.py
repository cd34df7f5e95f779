import collections


import model
from changeweave.plans import profiles as P


def _naive(rows):
    out = []
    for r in rows:
        r = list(r)
        if hasattr(r[3], "tzinfo") and r[3].tzinfo is not None:
            r[3] = r[3].replace(tzinfo=None)
        out.append(tuple(r))
    return collections.Counter(out)


def test_change_feed_matches_model(spark, odd):
    exp = _naive(model.profile_changes(odd))
    got = _naive(tuple(r) for r in P.customer_profile_changes(spark, odd).collect())
    assert got == exp


def test_change_feed_split_keys(spark, small):
    a = collections.Counter(tuple(r) for r in P.profile_changes(spark, small).collect())
    b = collections.Counter(tuple(r) for r in P.profile_changes(spark, small, rows_per_bucket=2).collect())
    assert a == b


def _profiles(spark, d):
    return {r.key: tuple(r) for r in P.customer_profiles(spark, d).collect()}


def test_last_upsert_equals_profiles(spark, odd):
    last = {}
    for row in sorted(model.profile_changes(odd), key=lambda r: (r[4], r[3], r[0] != "contact", r[1], r[2])):
        last[row[4]] = row
    exp = {k: (k, r[6], r[7], r[8], r[9]) for k, r in last.items() if r[5] == "upsert"}
    assert _profiles(spark, odd) == exp


def test_history_current_rows_equal_profiles(spark, odd):
    cur = {r.key: (r.key, r.id, r.name, r.email, r.city)
           for r in P.profile_history(spark, odd).where("is_current").collect()}
    assert cur == _profiles(spark, odd)


def test_merge_and_time_travel_laws(spark, odd):
    prof = _profiles(spark, odd)
    for cut in ["2026-01-01 00:00:00", "2026-03-20 00:00:00", "2027-01-01 00:00:00"]:
        merged = {r.key: tuple(r) for r in P.merge_profiles_into_table(spark, odd, cut).collect()}
        assert merged == prof
    late = {r.key: tuple(r) for r in P.profile_as_of(spark, odd, "2100-01-01 00:00:00").collect()}
    assert late == prof


def test_apply_address_changes_law(spark, odd):
    snap = {r.key: (r.key, r.id, r.city, r.offset) for r in P.address_snapshot(spark, odd).collect()}
    for cut in ["2026-01-01 00:00:00", "2026-03-20 00:00:00", "2027-01-01 00:00:00"]:
        got = {r.key: tuple(r) for r in P.apply_address_changes(spark, odd, cut).collect()}
        assert got == snap


def test_deleted_and_live_keys_partition_upserted_keys(spark, odd):
    deleted = {r.key for r in P.deleted_profiles(spark, odd).collect()}
    live = set(_profiles(spark, odd))
    upserted = {r[4] for r in model.profile_changes(odd) if r[5] == "upsert"}
    assert not (deleted & live) and deleted | live == upserted


def test_city_normalization_laws(spark):
    from changeweave.functions.text import canonical_name
    assert canonical_name("  são   paulo ") == canonical_name("SÃO PAULO")
    assert canonical_name("   ") is None
    once = canonical_name(" Ilha\tSerrana ")
    assert canonical_name(once) == once == "ILHA SERRANA"


def test_email_changes_match_brute_force(spark, odd):
    rows = [r for r in model.accepted(odd, "contact_log") if not r["deleted"]]
    norm = lambda e: None if e is None else e.strip().translate(
        str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    prev, exp = {}, set()
    for r in sorted(rows, key=lambda r: (r["offset"], r["partition"])):
        if r["key"] in prev and norm(prev[r["key"]]) != norm(r["email"]):
            exp.add((r["key"], r["offset"], prev[r["key"]], r["email"]))
        prev[r["key"]] = r["email"]
    got = {(r.key, r.offset, r.old_email, r.new_email) for r in P.email_changes(spark, odd).collect()}
    assert got == exp


def test_json_encoding_round_trips(spark, odd):
    import json
    prof = _profiles(spark, odd)
    for r in P.json_encode_profiles(spark, odd).collect():
        obj = json.loads(r.value)
        assert list(obj) == ["id", "email", "name", "city"]
        assert (r.key, obj["id"], obj["name"], obj["email"], obj["city"]) == prof[r.key]


def test_customers_in_city_drops_those_who_moved(spark, scratch):
    import os
    from logs_builder import write_logs

    # Made-up address versions: key 1 moves away, key 2 moves in, key 3 is
    # deleted, key 4 matches only up to case, accents' encoding and spacing.
    d = write_logs(os.path.join(scratch, "city"), {"address_log": [
        (0, 1, 0, "1", '{"id":"1","city":"São Paulo"}'),
        (0, 2, 1, "1", '{"id":"1","city":"Santos"}'),
        (0, 3, 2, "2", '{"id":"2","city":"Santos"}'),
        (0, 4, 3, "2", '{"id":"2","city":"SAO PAULO"}'),
        (0, 5, 4, "3", '{"id":"3","city":"São Paulo"}'),
        (0, 6, 5, "3", None),
        (0, 7, 6, "4", '{"id":"4","city":"  sa\\u0303o   paulo "}'),
    ]})
    got = {r.key for r in P.customers_in_city(spark, d, "São Paulo").collect()}
    assert got == {"4"}


def test_deleted_profiles_match_model(spark, odd):
    last, last_up = {}, {}
    order = lambda r: (r[3], r[0] != "contact", r[1], r[2])
    for r in sorted(model.profile_changes(odd), key=order):
        last[r[4]] = r
        if r[5] == "upsert":
            last_up[r[4]] = r
    exp = {k: (r[0], last_up[k][7], last_up[k][8], last_up[k][9])
           for k, r in last.items() if r[5] == "delete"}
    got = {r.key: (r.cause, r.last_name, r.last_email, r.last_city)
           for r in P.deleted_profiles(spark, odd).collect()}
    assert got == exp


def test_item_price_history_matches_model(spark, odd):
    from changeweave.plans import items as IT
    rows = model.with_effective_time(model.accepted(odd, "item_log"))
    by_key = {}
    for r in sorted(rows, key=lambda r: (r["offset"], r["partition"])):
        by_key.setdefault(r["key"], []).append(r)
    exp = set()
    for key, vs in by_key.items():
        for i, v in enumerate(vs):
            if v["deleted"]:
                continue
            nxt = vs[i + 1]["eff"].replace(tzinfo=None) if i + 1 < len(vs) else None
            exp.add((key, v["offset"], v["price"], v["eff"].replace(tzinfo=None), nxt, nxt is None))
    got = {(r.key, r.offset, r.price, r.valid_from, r.valid_to, r.is_current)
           for r in IT.item_price_history(spark, odd).collect()}
    assert got == exp


def test_profile_churn_matches_model(spark, odd):
    counts = collections.defaultdict(lambda: [0, 0, 0])
    prev = {}
    order = lambda r: (r[4], r[3], r[0] != "contact", r[1], r[2])
    for r in sorted(model.profile_changes(odd), key=order):
        day = r[3].date()
        if r[5] == "delete":
            counts[day][2] += 1
        elif prev.get(r[4]) == "upsert":
            counts[day][1] += 1
        else:
            counts[day][0] += 1
        prev[r[4]] = r[5]
    got = {r.day: [r.created, r.changed, r.deleted] for r in P.profile_churn_daily(spark, odd).collect()}
    assert got == dict(counts)
