"""Record schemas of the order-notification workload and the log decoder.

A ``RecordSpec`` names a topic's JSON fields, their types, which are required,
and whether the topic is a changelog (tombstones allowed, record key
required). ``decode`` turns a raw log into typed rows plus a ``reason`` column
that is null for accepted records; ``accepted`` and ``rejects`` split it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeweave.functions import json_fields as J
from changeweave.sources.logs import RECORD_ID


@dataclass(frozen=True)
class Field:
    json_name: str
    kind: str  # "long", "text" or "double"
    column: str
    required: bool = False


@dataclass(frozen=True)
class RecordSpec:
    topic: str
    fields: tuple[Field, ...]
    changelog: bool

    @property
    def json_names(self) -> list[str]:
        return [f.json_name for f in self.fields]

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]


ORDER = RecordSpec("ORDER", (
    Field("id", "long", "id", True),
    Field("customerId", "long", "customer_id", True),
    Field("itemId", "long", "item_id", True),
), changelog=False)

CONTACT = RecordSpec("CUSTOMER", (
    Field("id", "long", "id"),
    Field("name", "text", "name"),
    Field("email", "text", "email"),
), changelog=True)

ADDRESS = RecordSpec("CUSTOMER-ADDRESS", (
    Field("id", "long", "id"),
    Field("city", "text", "city"),
), changelog=True)

ITEM = RecordSpec("ITEM", (
    Field("id", "text", "id"),
    Field("description", "text", "description"),
    Field("price", "double", "price"),
), changelog=True)

# Reject reasons, in the order they are checked.
NULL_KEY = "null_key"
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
BAD_VALUE = "bad_value"
MISSING_REQUIRED = "missing_required"

_ENVELOPE_OUT = ["topic", "partition", "offset", "timestamp", "key"]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def decode(log: DataFrame, spec: RecordSpec) -> DataFrame:
    """Classify and type every row of a raw log.

    Output: the envelope, ``value``, ``deleted`` (changelogs), one column per
    field and ``reason`` (null when the record is accepted). Rows are not
    de-duplicated here; see ``accepted`` and ``rejects``.

    The value is parsed once by ``from_json`` into VARIANT fields; each field
    is then typed in three projections (JSON type and string content, number
    text, value and bad flag) so that no sub-expression runs twice per row.
    VARIANT refuses objects with repeated names, so rows that fail are parsed
    again as plain text: those that pass hold such an object as a field's value.
    """
    env = _ENVELOPE_OUT
    names = spec.json_names
    fields = ", ".join(f"{_q(n)} VARIANT" for n in names)
    known = ", ".join(f"'{n}'" for n in names)
    ws = "concat(' ', char(9), char(13), char(10))"
    plain = J.parse_sql(", ".join(f"{_q(n)} STRING" for n in names))
    corrupt = f"(_obj IS NULL OR _obj.{J.CORRUPT_FIELD} IS NOT NULL)"
    stage0 = log.selectExpr(
        *env, "value",
        f"(value IS NULL OR btrim(value, {ws}) = 'null') AS _nv",
        f"{J.parse_sql(fields)} AS _obj",
        f"size(array_except(coalesce(json_object_keys(value), CAST(array() AS ARRAY<STRING>)), "
        f"array({known}))) > 0 AS _unk")
    stage1 = stage0.selectExpr(
        *env, "value", "_nv",
        f"CASE WHEN _nv THEN false WHEN NOT regexp_like(value, '{J.OBJECT_START_SQL}') THEN true "
        f"WHEN {corrupt} THEN {plain}.{J.CORRUPT_FIELD} IS NOT NULL ELSE false END AS _malformed",
        f"NOT _nv AND {corrupt} AS _repeats",
        "NOT _nv AND _unk AS _unknown",
        *[f"_obj.{_q(f.json_name)} AS _v{i}" for i, f in enumerate(spec.fields)])
    parts1 = []
    for i, f in enumerate(spec.fields):
        parts1.append(f"schema_of_variant(_v{i}) AS _t{i}")
        if f.kind != "text":
            parts1.append(f"variant_get(_v{i}, '$', 'string') AS _s{i}")
    stage2 = stage1.selectExpr("*", *parts1)
    parts2 = [f"{J.number_text_sql(f.kind, i)} AS _x{i}"
              for i, f in enumerate(spec.fields) if f.kind != "text"]
    stage3 = stage2.selectExpr("*", *parts2)
    values, bads = [], []
    for i, f in enumerate(spec.fields):
        value, bad = J.field_sql(f.kind, i, f.json_name)
        values.append(f"{value} AS {_q(f.column)}")
        bads.append(f"({bad})")
    typed = stage3.selectExpr(*env, "value", "_nv", "_malformed", "_unknown",
                              f"NOT _nv AND (_repeats OR {' OR '.join(bads)}) AS _bad", *values)
    if spec.changelog:
        payload = [f"CASE WHEN NOT _nv THEN {_q(c)} END AS {_q(c)}" for c in spec.columns]
        reason = (f"CASE WHEN key IS NULL THEN '{NULL_KEY}' WHEN _malformed THEN '{MALFORMED}' "
                  f"WHEN _unknown THEN '{UNKNOWN_FIELD}' WHEN _bad THEN '{BAD_VALUE}' END")
        return _settle(typed.selectExpr(*env, "value", "_nv AS deleted", *payload,
                                        f"{reason} AS reason"))
    missing = " OR ".join(["_nv"] + [f"{_q(f.column)} IS NULL" for f in spec.fields if f.required])
    reason = (f"CASE WHEN _malformed THEN '{MALFORMED}' WHEN _unknown THEN '{UNKNOWN_FIELD}' "
              f"WHEN _bad THEN '{BAD_VALUE}' WHEN {missing} THEN '{MISSING_REQUIRED}' END")
    return _settle(typed.selectExpr(*env, "value", *[_q(c) for c in spec.columns],
                                    f"{reason} AS reason"))


def _settle(df: DataFrame) -> DataFrame:
    """Emit each decoded row through a one-element generator.

    A later filter on ``reason`` or a typed field would otherwise be pushed
    below the decoding projections with every expression inlined, so the
    JSON parse would run again inside the filter. Predicates on generator
    output stay above it and read the computed columns.
    """
    cols = ", ".join(_q(c) for c in df.columns)
    return df.selectExpr(f"inline(array(struct({cols})))")


def typed_columns(spec: RecordSpec) -> list[str]:
    """Columns of the typed table of a topic."""
    return _ENVELOPE_OUT + (["deleted"] if spec.changelog else []) + spec.columns


def accepted(decoded: DataFrame, spec: RecordSpec, *, dedupe: bool = True) -> DataFrame:
    """Typed accepted records, one row per record (copies collapse)."""
    cols = typed_columns(spec)
    out = decoded.where(F.col("reason").isNull()).select(*cols)
    return out.dropDuplicates(RECORD_ID) if dedupe else out


def rejects(decoded: DataFrame) -> DataFrame:
    """Rejected records with their raw value and reason, one row per record."""
    return (decoded.where(F.col("reason").isNotNull())
            .select(*_ENVELOPE_OUT, "value", "reason")
            .dropDuplicates(RECORD_ID))
