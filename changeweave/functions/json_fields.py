"""Strict decoding of JSON record values, as JVM-side SQL expressions.

Every value is parsed once by ``from_json`` into a struct whose fields are
VARIANTs, so each field keeps its JSON type (string, integer, decimal,
double, boolean, object, array, null). The typing rules are applied to those
variants with built-in functions, which keeps decoding inside whole-stage
code generation instead of a Python codec. The expressions are written as
SQL text so that a decoder is built with a handful of calls into the JVM.

Rules:

* the value must be one JSON object, white space around it allowed and any
  text after it ignored; otherwise it is malformed
* field names must be exactly the declared ones (case-sensitive)
* a repeated field keeps its last value
* long fields take a JSON integer or a string of optional sign and decimal
  digits with optional surrounding white space, within 64 bits
* text fields keep a JSON string verbatim, and numbers and booleans as written
* double fields take a JSON number or a string holding a decimal or exponent
  number; null, missing or empty gives a default
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_WHITESPACE = " \t\r\n"
CORRUPT_FIELD = "__unparsed_text"

_LONG_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
_DOUBLE_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
OBJECT_START = r"^[ \t\r\n]*\{"

# The same patterns written as SQL string literals (backslashes doubled).
LONG_TEXT_SQL = _LONG_TEXT.replace("\\", "\\\\")
DOUBLE_TEXT_SQL = _DOUBLE_TEXT.replace("\\", "\\\\")
OBJECT_START_SQL = OBJECT_START.replace("\\", "\\\\")


def is_null_value(value: Column) -> Column:
    """SQL null, or the JSON literal null with white space around it."""
    return value.isNull() | (F.btrim(value, F.lit(JSON_WHITESPACE)) == F.lit("null"))


def parse_sql(fields: str) -> str:
    """SQL that parses the column ``value`` strictly into ``fields``, noting text that is no JSON."""
    return (f"from_json(value, '{fields}, {CORRUPT_FIELD} STRING', map('mode', 'PERMISSIVE', "
            f"'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
            f"'columnNameOfCorruptRecord', '{CORRUPT_FIELD}'))")


def last_number_sql(name: str) -> str:
    """Pattern, as SQL text, of the last number given to field ``name``.

    Quotes inside JSON strings are escaped, so a quoted name before a colon is a field.
    """
    return rf'(?s).*"{name}"\\s*:\\s*(-?[0-9]+(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'


def field_sql(kind: str, i: int, name: str) -> tuple[str, str]:
    """SQL (value, is_bad) of field ``i`` of a decoder, called ``name`` in the JSON text.

    Reads the stage columns ``_v{i}`` (the field's variant), ``_t{i}`` (its
    JSON type name), ``_s{i}`` (string content) and ``_x{i}`` (the number text
    found in the string, or empty).
    """
    v, t, s, x = f"_v{i}", f"_t{i}", f"_s{i}", f"_x{i}"
    absent = f"({v} IS NULL OR {t} = 'VOID')"
    if kind == "long":
        parsed = f"(CASE WHEN {x} <> '' THEN try_cast({x} AS BIGINT) END)"
        value = (f"CASE WHEN {t} = 'BIGINT' THEN variant_get({v}, '$', 'bigint') "
                 f"WHEN {t} = 'STRING' AND {s} <> '' THEN {parsed} END")
        bad = (f"CASE WHEN {absent} OR {t} = 'BIGINT' THEN false "
               f"WHEN {t} = 'STRING' THEN {s} <> '' AND {parsed} IS NULL ELSE true END")
        return value, bad
    if kind == "text":
        bad = f"coalesce({t} LIKE 'OBJECT%' OR {t} LIKE 'ARRAY%', false)"
        # A variant forgets how a fraction or a signed zero was written, so its text is looked up.
        number = f"({t} IN ('DOUBLE', 'FLOAT') OR {t} LIKE 'DECIMAL%' OR ({t} = 'BIGINT' AND CAST({v} AS STRING) = '0'))"
        written = f"regexp_extract(value, '{last_number_sql(name)}', 1)"
        return (f"CASE WHEN {bad} THEN NULL "
                f"WHEN {number} AND try_cast({written} AS DOUBLE) = CAST({v} AS DOUBLE) THEN {written} "
                f"ELSE CAST({v} AS STRING) END"), bad
    num = f"({t} IN ('BIGINT', 'DOUBLE', 'FLOAT') OR {t} LIKE 'DECIMAL%')"
    value = (f"CASE WHEN {absent} THEN CAST(0.0 AS DOUBLE) "
             f"WHEN {num} THEN CAST({v} AS DOUBLE) "
             f"WHEN {t} = 'STRING' AND {s} = '' THEN CAST(0.0 AS DOUBLE) "
             f"WHEN {t} = 'STRING' AND {x} <> '' THEN try_cast({x} AS DOUBLE) END")
    bad = (f"CASE WHEN {absent} OR {num} THEN false "
           f"WHEN {t} = 'STRING' THEN {s} <> '' AND {x} = '' ELSE true END")
    return value, bad


def number_text_sql(kind: str, i: int) -> str:
    """SQL of the number text inside string field ``i`` ('' when none)."""
    pattern = LONG_TEXT_SQL if kind == "long" else DOUBLE_TEXT_SQL
    return f"regexp_extract(_s{i}, '{pattern}', 1)"


def _type_names(text: str) -> dict[str, str]:
    names = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    fields, _ = json.JSONDecoder(parse_int=float, strict=False).raw_decode(text.lstrip(JSON_WHITESPACE))
    return {name: names.get(type(value), "number") for name, value in fields.items()}


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def field_types(values: pd.Series) -> pd.Series:
    """Field names of JSON objects with the types of their values; the last of a repeated field counts."""
    return values.map(_type_names)
