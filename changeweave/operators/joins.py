"""Joins of streams and tables.

* ``join_as_of``: each event meets, for every table, the latest version of its
  key that comes before it on the timeline (an inner or left as-of join). It
  is computed with one keyed scan over the union of events and versions: no
  pairs of rows are ever formed, and hot keys are split (see ``scan``).
* ``join_history``: the same for one table with few versions per key, such as
  prices: an equality join with one sorted array of versions per key. The events
  are not shuffled while the planner finds the arrays small enough to broadcast.
* ``join_lookup``: foreign-key lookup in a current-state table. The planner
  broadcasts the table when its measured size is below the broadcast
  threshold (adaptive execution knows the real size of the aggregated
  snapshot) and shuffles both sides otherwise.
* ``join_within``: a band join of two event sets on an equal key within a time
  bound, bucketed by the bound so only neighbouring buckets meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeweave.operators.scan import DEFAULT_ROWS_PER_BUCKET, ORDER_NUM, Agg, count_below, running
from changeweave.session import stored

TIMELINE = ["_eff", "_side", "partition", "offset"]


def join_as_of(events: DataFrame, event_key: Column, event_time: Column,
               tables: list[tuple[str, DataFrame]],
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
               row_bound: int | None = None,
               detect_sample: DataFrame | None = None,
               sample_fraction: float = 1.0) -> DataFrame:
    """Attach to each event the latest version of each table before it.

    ``events`` must have ``partition`` and ``offset``; ``event_key`` and
    ``event_time`` give its join key and time. Each table is (name, versions)
    where versions has ``key``, ``effective_time``, ``partition``, ``offset``
    and ``state`` (a struct, non-null). The timeline orders rows by (time,
    side, partition, offset), where side ranks tables in list order and events
    last. Adds one struct column per table name (null when no version exists).
    Exact repeat event rows (equal partition and offset) collapse to one.

    ``detect_sample`` (columns ``key`` and ``time``), drawn with
    ``sample_fraction`` from the raw inputs, finds hot keys cheaply; see
    ``scan.running``.
    """
    names = [n for n, _ in tables]
    ev = (events.withColumn("_key", event_key).withColumn("_eff", event_time)
          .withColumn("_side", F.lit(len(tables))))
    parts = [ev]
    for side, (name, versions) in enumerate(tables):
        v = versions.select(
            F.col("key").alias("_key"), F.col("effective_time").alias("_eff"),
            F.lit(side).alias("_side"), "partition", "offset",
            F.col("state").alias(f"_state_{name}"))
        parts.append(v)
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    aggs = [Agg(name, "last", f"_state_{name}") for name in names]
    scanned = running(merged, ["_key"], TIMELINE, aggs,
                      order_num=F.unix_micros(F.col("_eff")),
                      rows_per_bucket=rows_per_bucket,
                      drop_copies_on=["_eff", "_side", "partition", "offset"],
                      row_bound=row_bound,
                      detect_sample=None if detect_sample is None else detect_sample.select(
                          F.col("key").alias("_key"),
                          F.unix_micros(F.col("time")).alias(ORDER_NUM)),
                      sample_fraction=sample_fraction)
    out = scanned.where(F.col("_side") == F.lit(len(tables)))
    return out.drop("_key", "_eff", "_side", *[f"_state_{n}" for n in names])


def join_history(events: DataFrame, event_key: Column, event_time: Column, name: str, versions: DataFrame,
                 versions_per_key: int = 10_000) -> DataFrame:
    """Attach to each event the latest version of its key at or before it, as struct ``name``.

    ``versions`` is as for ``join_as_of``; events without an earlier version are
    left out. Each key's versions are kept in one sorted array, in which a binary
    search finds the event's. If a key has more than ``versions_per_key``, arrays
    would grow too large and ``join_as_of`` does the work. Events stay as many as they are there:
    repeated rows (equal partition and offset) collapse to one.
    """
    place = ["effective_time", "partition", "offset"]
    rows = stored(versions.select("key", *place, "state"), "versions")
    if not rows.groupBy("key").count().where(F.col("count") > versions_per_key).isEmpty():
        return join_as_of(events, event_key, event_time, [(name, rows)]).where(F.col(name).isNotNull())
    history = stored(rows.groupBy("key").agg(F.array_sort(F.collect_list(F.struct(*place, "state"))).alias("_versions")), "histories")
    times = F.col("_versions.effective_time")
    # Versions at the event's own time come before it: count those less than the next microsecond.
    last = count_below(times, event_time + F.expr("INTERVAL '0.000001' SECOND"), versions_per_key)
    met = (events.join(history.withColumnRenamed("key", "_key"), event_key == F.col("_key"))
           .withColumn(name, F.get("_versions", last - 1)["state"]).drop("_key", "_versions"))
    return met.where(F.col(name).isNotNull()).dropDuplicates(["partition", "offset"])


def join_lookup(events: DataFrame, table: DataFrame, event_key: Column,
                how: str = "inner", table_key: str = "key", prefix: str = "") -> DataFrame:
    """Look each event's foreign key up in a current-state table.

    The event side keeps all its columns; table columns other than the key are
    added with ``prefix``.
    """
    t = table.select(F.col(table_key).alias("_lookup_key"),
                     *[F.col(c).alias(prefix + c) for c in table.columns if c != table_key])
    return (events.join(t, event_key == F.col("_lookup_key"), how)
            .drop("_lookup_key"))


def join_within(left: DataFrame, right: DataFrame, key: str, time: str,
                bound_seconds: float) -> DataFrame:
    """Pairs (l, r) with equal ``key`` and r.time - l.time in [0, bound].

    Both sides are bucketed by ``bound``; a left row meets right rows of its
    own bucket and the next one, so no key's rows are paired beyond the bound.
    Columns of the sides come out prefixed ``l_`` and ``r_``.
    """
    width = int(max(1, bound_seconds * 1_000_000))
    lb = F.floor(F.unix_micros(F.col(time)) / F.lit(width)).cast("long")
    lhs = left.select(*[F.col(c).alias("l_" + c) for c in left.columns], lb.alias("_lbk"))
    rhs = right.select(*[F.col(c).alias("r_" + c) for c in right.columns], lb.alias("_rb"))
    # A right row in bucket b meets left rows of buckets b and b - 1.
    rhs = rhs.withColumn("_rbk", F.explode(F.array(F.col("_rb"), F.col("_rb") - F.lit(1))))
    gap = F.unix_micros(F.col("r_" + time)) - F.unix_micros(F.col("l_" + time))
    cond = ((F.col("l_" + key) == F.col("r_" + key))
            & (F.col("_lbk") == F.col("_rbk"))
            & (gap >= F.lit(0)) & (gap <= F.lit(width)))
    return lhs.join(rhs, cond, "inner").drop("_lbk", "_rbk", "_rb")
