"""Text rendering of records: Java-style numbers and notification messages."""

from __future__ import annotations

import sys

import decimal
import math

import pandas as pd
from pyspark.sql import Column
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these helpers to Python workers by value, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def java_double(x: float | None) -> str | None:
    """A double as the shortest round-trip decimal, in Java's notation.

    Plain with at least one fractional digit when 0.001 <= |x| < 10^7
    (``12.25``, ``900.0``), else scientific ``d.dddE±n`` (``1.0E7``,
    ``1.0E-4``); zero is ``0.0``.
    """
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    t = decimal.Decimal(repr(abs(x))).as_tuple()
    digits = "".join(str(d) for d in t.digits)
    exp = t.exponent
    stripped = digits.rstrip("0")
    exp += len(digits) - len(stripped)
    digits = stripped or "0"
    sci = len(digits) - 1 + exp
    if 1e-3 <= abs(x) < 1e7:
        if exp >= 0:
            return f"{sign}{digits}{'0' * exp}.0"
        point = len(digits) + exp
        if point > 0:
            return f"{sign}{digits[:point]}.{digits[point:]}"
        return f"{sign}0.{'0' * (-point)}{digits}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{sci}"


@F.pandas_udf(T.StringType())
def java_double_text(s: pd.Series) -> pd.Series:
    """Column form of ``java_double`` (Arrow-batched)."""
    return s.map(java_double, na_action="ignore")


NOTIFICATION_TEMPLATE = (
    "Order: OrderEnriched(id=%s, customerName=%s, customerCity=%s, customerEmail=%s, "
    "itemId=%s). Item: Item(id=%s, description=%s, price=%s)")


def notification_text(order_id: Column, name: Column, city: Column, email: Column,
                      item_id: Column, item_payload_id: Column, description: Column,
                      price_text: Column) -> Column:
    """The message text of one matched order; a null prints as ``null``."""
    return F.format_string(NOTIFICATION_TEMPLATE, order_id, name, city, email, item_id,
                           item_payload_id, description, price_text)
