"""A plain-Python model of the decoding and timeline rules, for small inputs.

It walks records one by one in the documented order, so it shares no
algorithm with the Spark jobs (no windows, buckets or aggregations).
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

WS = " \t\r\n"
JAVA_SPACE = "[ \t\n\x0b\f\r]"
LONG_TEXT = re.compile(rf"^{JAVA_SPACE}*([+-]?[0-9]+){JAVA_SPACE}*$")
DOUBLE_TEXT = re.compile(rf"^{JAVA_SPACE}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){JAVA_SPACE}*$")
SPECS = {
    "order_log": ([("id", "long", "id"), ("customerId", "long", "customer_id"),
                   ("itemId", "long", "item_id")], False),
    "contact_log": ([("id", "long", "id"), ("name", "text", "name"),
                     ("email", "text", "email")], True),
    "address_log": ([("id", "long", "id"), ("city", "text", "city")], True),
    "item_log": ([("id", "text", "id"), ("description", "text", "description"),
                  ("price", "double", "price")], True),
}
_MISSING = object()


class Fraction(float):
    """A JSON number with a fraction or exponent that remembers its text."""

    def __new__(cls, text: str):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _refuse(constant: str):
    raise ValueError(constant)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _long(v):
    if v is _MISSING or v is None:
        return None, False
    if isinstance(v, bool):
        return None, True
    if isinstance(v, int):
        return (v, False) if -2**63 <= v < 2**63 else (None, True)
    if isinstance(v, str):
        if v == "":
            return None, False
        m = LONG_TEXT.match(v)
        if not m:
            return None, True
        n = int(m.group(1))
        return (n, False) if -2**63 <= n < 2**63 else (None, True)
    return None, True


def _text(v):
    if v is _MISSING or v is None:
        return None, False
    if isinstance(v, (dict, list)):
        return None, True
    if isinstance(v, bool):
        return ("true" if v else "false"), False
    if isinstance(v, float):
        return v.text, False
    return str(v), False


def _double(v):
    if v is _MISSING or v is None:
        return 0.0, False
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return None, True
    if isinstance(v, (int, float)):
        return float(v), False
    if v == "":
        return 0.0, False
    m = DOUBLE_TEXT.match(v)
    if not m:
        return None, True
    return float(m.group(1)), False


CONVERT = {"long": _long, "text": _text, "double": _double}


def decode_row(row: dict, log: str) -> dict:
    """Typed fields plus ``reason`` (None when accepted) and ``deleted``."""
    fields, changelog = SPECS[log]
    out = {k: row[k] for k in ("topic", "partition", "offset", "timestamp", "key")}
    value = row["value"]
    null_value = value is None or value.strip(WS) == "null"
    reason = None
    vals = {f[2]: None for f in fields}
    if changelog and row["key"] is None:
        reason = "null_key"
    elif not null_value:
        s = value.lstrip(WS)
        pairs = None
        if s.startswith("{"):
            try:
                pairs, _ = json.JSONDecoder(object_pairs_hook=list, parse_float=Fraction,
                                            parse_constant=_refuse).raw_decode(s)
            except ValueError:
                pairs = None
        if not isinstance(pairs, list):
            reason = "malformed"
        else:
            names = {f[0] for f in fields}
            if any(k not in names for k, _ in pairs):
                reason = "unknown_field"
            else:
                obj = dict(pairs)
                bad = False
                for name, kind, col in fields:
                    val, b = CONVERT[kind](obj.get(name, _MISSING))
                    vals[col] = val
                    bad = bad or b
                if bad:
                    reason = "bad_value"
    if not changelog and reason is None:
        if null_value or any(vals[f[2]] is None for f in fields):
            reason = "missing_required"
    if changelog:
        out["deleted"] = null_value
        if null_value:
            vals = {f[2]: None for f in fields}
    out.update(vals)
    out["reason"] = reason
    out["value"] = value
    return out


def payload_id(value: str) -> str | None:
    """The id in a JSON object as decimal text, whatever else the object holds."""
    s = value.lstrip(WS)
    try:
        pairs, _ = json.JSONDecoder(object_pairs_hook=dict, parse_float=Fraction,
                                    parse_constant=_refuse).raw_decode(s)
    except ValueError:
        return None
    number = _long(pairs.get("id", _MISSING))[0] if isinstance(pairs, dict) else None
    return None if number is None else str(number)


def decoded(data_dir: str, log: str) -> list[dict]:
    """One decoded row per distinct record."""
    seen, out = set(), []
    for row in read_rows(data_dir, log):
        rid = (row["topic"], row["partition"], row["offset"])
        if rid in seen:
            continue
        seen.add(rid)
        out.append(decode_row(row, log))
    return out


def accepted(data_dir: str, log: str) -> list[dict]:
    return [r for r in decoded(data_dir, log) if r["reason"] is None]


def snapshot(rows: list[dict]) -> dict:
    latest = {}
    for r in sorted(rows, key=lambda r: (r["offset"], r["partition"])):
        latest[r["key"]] = r
    return {k: r for k, r in latest.items() if not r["deleted"]}


def with_effective_time(rows: list[dict]) -> list[dict]:
    best = {}
    out = []
    for r in sorted(rows, key=lambda r: (r["offset"], r["partition"])):
        t = max(best.get(r["key"], r["timestamp"]), r["timestamp"])
        best[r["key"]] = t
        out.append({**r, "eff": t})
    return out


def timeline(data_dir: str):
    """Yields (key, kind, row, contact, address) walking each key's timeline."""
    contacts = with_effective_time(accepted(data_dir, "contact_log"))
    addresses = with_effective_time(accepted(data_dir, "address_log"))
    orders = accepted(data_dir, "order_log")
    entries = []
    for r in contacts:
        entries.append((r["key"], (r["eff"], 0, r["partition"], r["offset"]), "contact", r))
    for r in addresses:
        entries.append((r["key"], (r["eff"], 1, r["partition"], r["offset"]), "address", r))
    for r in orders:
        entries.append((str(r["customer_id"]), (r["timestamp"], 2, r["partition"], r["offset"]),
                        "order", r))
    entries.sort(key=lambda e: (e[0], e[1]))
    state = defaultdict(lambda: {"contact": None, "address": None})
    for key, pos, kind, row in entries:
        st = state[key]
        before = dict(st)
        if kind != "order":
            st[kind] = row
        yield key, kind, pos, row, before, dict(st)


def live(st: dict) -> bool:
    c, a = st["contact"], st["address"]
    return c is not None and a is not None and not c["deleted"] and not a["deleted"]


def matched(data_dir: str):
    """Yields (key, order, contact, address, item) of every order that is notified."""
    items = snapshot(accepted(data_dir, "item_log"))
    for key, kind, _pos, row, before, _after in timeline(data_dir):
        item = items.get(str(row["item_id"])) if kind == "order" else None
        if item is not None and live(before):
            yield key, row, before["contact"], before["address"], item


def notifications(data_dir: str, java_double) -> list[tuple[str, str]]:
    out = []
    for key, row, c, a, item in matched(data_dir):
        def s(x):
            return "null" if x is None else str(x)

        text = (f"Order: OrderEnriched(id={row['id']}, customerName={s(c['name'])}, "
                f"customerCity={s(a['city'])}, customerEmail={s(c['email'])}, "
                f"itemId={row['item_id']}). Item: Item(id={s(item['id'])}, "
                f"description={s(item['description'])}, price={java_double(item['price'])})")
        out.append((key, text))
    return out


def profile_changes(data_dir: str) -> list[tuple]:
    out = []
    for key, kind, pos, row, before, after in timeline(data_dir):
        if kind == "order":
            continue
        if live(after):
            c, a = after["contact"], after["address"]
            out.append((kind, row["partition"], row["offset"], pos[0], key, "upsert",
                        c["id"], c["name"], c["email"], a["city"]))
        elif live(before):
            out.append((kind, row["partition"], row["offset"], pos[0], key, "delete",
                        None, None, None, None))
    return out
