"""Skew-safe running aggregates per group ("keyed scans").

Many jobs here need, for every row, an aggregate over the rows of its group
that come before it in some order: the latest table version before an order
(as-of join), the greatest earlier timestamp (late records, effective time),
the running byte total (size retention). A window ``partitionBy(group)``
computes this, but runs each group in one task, and a hot customer key or a
log partition can hold a large share of all rows.

``running`` therefore splits hot groups:

1. Count rows per group (partial aggregation, so this shuffle carries one row
   per group and map task). Groups with more than ``rows_per_bucket`` rows are
   hot. Spark broadcasts this table only if it is small.
2. Rows of a hot group get a bucket number from quantiles of the order
   (``order_num``, a long that never decreases along the order), so no bucket
   holds many more than ``rows_per_bucket`` rows, however large the group is.
   Quantiles are taken of hot groups alone. Other groups use one bucket.
3. For hot groups only, a summary per (group, bucket) (max, sum or last
   value) is folded over the earlier buckets with a window partitioned by the
   group; that window sees at most a few rows per bucket.
4. Each carried-in summary enters its bucket as a leading sentinel row, and a
   window partitioned by (group, bucket) computes the running values in one
   shuffle. Sentinels are dropped afterwards.

Correctness never depends on which groups are found hot: with every group in
a single bucket the result is the same.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeweave.operators.transforms import spread
from changeweave.session import stored

DEFAULT_ROWS_PER_BUCKET = 500_000

_B = "_scan_bucket"
_S = "_scan_real"
_ON = "_scan_order_num"
ORDER_NUM = _ON


@dataclass(frozen=True)
class Agg:
    """One running aggregate.

    kind: "max", "sum" or "last" (the last non-null value in order).
    inclusive: whether the current row counts (else only earlier rows).
    """
    out: str
    kind: str
    source: str
    inclusive: bool = True


def hot_groups(df: DataFrame, group_cols: list[str], order_num: str,
               rows_per_bucket: int) -> DataFrame | None:
    """Groups holding more than ``rows_per_bucket`` rows, with the cuts between their buckets.

    The cuts are approximate quantiles of the order, so buckets hold about
    equally many rows even where one row lies far off or many lie close together.
    The largest group decides how fine the quantiles are. None if no group is hot.
    """
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    hot = stored(sizes.where(F.col("_n") > rows_per_bucket), "hot-groups")
    largest = hot.agg(F.max("_n")).first()[0]
    if largest is None:
        return None
    n = -(-largest // rows_per_bucket)
    quantiles = F.percentile_approx(order_num, [i / n for i in range(1, n)], F.lit(20 * n))
    step = F.greatest(F.lit(1), F.floor(F.lit(n * rows_per_bucket) / F.col("_n"))).cast("int")
    cuts = F.filter("_all", lambda x, i: (i + 1) % step == 0)
    return stored(df.join(hot, group_cols).groupBy(*group_cols, "_n").agg(quantiles.alias("_all"))
                  .select(*group_cols, F.array_distinct(cuts).alias("_cuts")), "hot-group-cuts")


def count_below(values: Column, x: Column, up_to: int = 1 << 24) -> Column:
    """How many entries of the sorted array ``values`` (``up_to`` at most) are less than ``x``, by binary search."""
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(up_to.bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        F.get(values, found + step - 1) < x, found + step).otherwise(found))


def _summary(a: Agg, order_cols: list[Column]) -> Column:
    c = F.col(a.source)
    if a.kind == "max":
        return F.max(c).alias(a.source)
    if a.kind == "sum":
        return F.sum(c).alias(a.source)
    ordering = F.when(c.isNotNull(), F.struct(*order_cols))
    return F.max_by(c, ordering).alias(a.source)


def _window_agg(kind: str, c: Column, w) -> Column:
    if kind == "max":
        return F.max(c).over(w)
    if kind == "sum":
        return F.sum(c).over(w)
    return F.last(c, ignorenulls=True).over(w)


def running(df: DataFrame, group_cols: list[str], order_cols: list[str],
            aggs: list[Agg], order_num: Column,
            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
            drop_copies_on: list[str] | None = None,
            row_bound: int | None = None,
            detect_sample: DataFrame | None = None,
            sample_fraction: float = 1.0) -> DataFrame:
    """Add running aggregates over each group's rows in ``order_cols`` order.

    ``drop_copies_on``: when given, a row equal on these columns to the row
    just before it in the order is dropped (exact repeat rows, which sort next
    to each other when these columns end the order).

    ``row_bound``: an upper bound on the rows of ``df`` (for instance the row
    count of the raw logs it is derived from). When it is at most
    ``rows_per_bucket`` no group can be hot and detection is skipped. It also
    decides over how many tasks the rows are spread.

    ``detect_sample``: rows sampled with ``sample_fraction`` from the inputs of
    ``df`` (columns: the group columns and ``_scan_order_num``), used to find
    hot groups without computing ``df`` twice. Detection only decides how
    rows are spread over tasks; results never depend on it.
    """
    base = df.withColumn(_ON, order_num)
    bound = row_bound or 0
    order = [F.col(c) for c in order_cols]
    if row_bound is not None and row_bound <= rows_per_bucket:
        rows = base.withColumn(_B, F.lit(None).cast("long")).withColumn(_S, F.lit(1))
        return _finish(rows, group_cols, order, aggs, drop_copies_on)
    if detect_sample is None:
        detect_sample, sample_fraction = base, 1.0
    threshold = max(1, int(rows_per_bucket * sample_fraction))
    hot = hot_groups(detect_sample, group_cols, _ON, threshold)
    if hot is None:
        rows = spread(base, bound, *group_cols).withColumn(_B, F.lit(None).cast("long")).withColumn(_S, F.lit(1))
        return _finish(rows, group_cols, order, aggs, drop_copies_on)
    bucket = F.when(F.col("_cuts").isNotNull(), count_below(F.col("_cuts"), F.col(_ON)).cast("long"))
    rows = (base.join(hot, on=group_cols, how="left")
            .withColumn(_B, bucket).drop("_cuts")
            .withColumn(_S, F.lit(1)))
    part = group_cols + [_B]
    sources = sorted({a.source for a in aggs})
    by_source = {a.source: a for a in aggs}

    hot_part = rows.where(F.col(_B).isNotNull())
    if drop_copies_on and any(a.kind == "sum" for a in aggs):
        # Sums must count each record once; max and last ignore copies.
        hot_part = hot_part.select(*part, *order_cols, *sources).dropDuplicates(
            part + list(drop_copies_on))
    summaries = hot_part.groupBy(*part).agg(*[_summary(by_source[s], order) for s in sources])
    prior = Window.partitionBy(*group_cols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = summaries.select(
        *part, *[_window_agg(by_source[s].kind, F.col(s), prior).alias(s) for s in sources])
    sentinels = carried.withColumn(_S, F.lit(0))
    rows = spread(rows.unionByName(sentinels, allowMissingColumns=True), bound, *part)
    return _finish(rows, group_cols, order, aggs, drop_copies_on)


def _finish(merged: DataFrame, group_cols: list[str], order: list[Column], aggs: list[Agg],
            drop_copies_on: list[str] | None) -> DataFrame:
    part = group_cols + [_B]
    w = Window.partitionBy(*part).orderBy(F.col(_S), *order)
    if drop_copies_on:
        # Copies sort next to each other; drop them before aggregating. Both
        # windows share partitioning and order, so no extra shuffle or sort.
        same = F.lit(True)
        for c in drop_copies_on:
            same = same & F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
        same = same & (F.lag(F.col(_S)).over(w) == F.lit(1))
        merged = (merged.withColumn("_scan_copy", F.coalesce(same, F.lit(False)))
                  .where(~F.col("_scan_copy")).drop("_scan_copy"))
    inc = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exc = w.rowsBetween(Window.unboundedPreceding, -1)
    out_cols = [_window_agg(a.kind, F.col(a.source), inc if a.inclusive else exc).alias(a.out)
                for a in aggs]
    result = merged.select("*", *out_cols).where(F.col(_S) == F.lit(1))
    return result.drop(_B, _S, _ON)
