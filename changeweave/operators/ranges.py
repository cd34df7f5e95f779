"""Cut an ordered column into ranges that hold about equally many rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_bounds(df: DataFrame, order: str, ranges: int) -> list:
    """At most ``ranges - 1`` rising cut values of the column ``order``.

    They come from approximate quantiles (one scan of that column), so a far
    outlier or a burst of close values doesn't fill a single range. Empty for
    an empty table or one range.
    """
    if ranges < 2:
        return []
    cuts = df.select(F.percentile_approx(
        order, [i / ranges for i in range(1, ranges)], F.lit(50 * ranges))).first()[0]
    return sorted(set(cuts or []))


def range_number(value: Column, bounds: list) -> Column:
    """How many of the sorted ``bounds`` lie below ``value``: its range, from 0.

    A null value is in range 0. Looks in every k-th bound first and then in one
    stretch of k, so the cost per row grows with the root of their number.
    """
    if not bounds:
        return F.lit(0)
    step = math.isqrt(len(bounds)) or 1
    below = lambda bounds: F.size(F.filter(bounds, lambda b: b < value))
    whole, coarse = F.lit(bounds), F.lit(bounds[step - 1::step])
    skip = below(coarse) * step
    return skip + below(F.slice(whole, skip + 1, F.lit(step)))
