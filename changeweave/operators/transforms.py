"""Per-record operators on streams and changelogs.

They accept Column expressions, so Catalyst optimizes through them, and work
on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation


def select_key(events: DataFrame, key: Column) -> DataFrame:
    """Replace the record key with one derived from the record (as text).

    The next keyed step shuffles on the new key.
    """
    return events.withColumn("key", key.cast("string"))


def map_records(events: DataFrame, **columns: Column) -> DataFrame:
    """Replace or add columns of every record."""
    return events.withColumns(columns)


def filter_records(events: DataFrame, predicate: Column) -> DataFrame:
    """Keep the events that match ``predicate`` (a stream filter)."""
    return events.where(predicate)


def filter_changelog(versions: DataFrame, predicate: Column) -> DataFrame:
    """Filter a changelog: a version that fails ``predicate`` becomes a tombstone.

    Dropping a failing version instead would let the key's older, matching
    version show through in the snapshot. Versions keep their offsets, so the
    snapshot of the result holds exactly the keys whose latest version
    matches.
    """
    keep = F.coalesce(predicate, F.lit(False))
    return versions.withColumn("deleted", F.col("deleted") | ~keep)


def spread(df: DataFrame, rows: int, *by: str, rows_per_task: int = 100_000) -> DataFrame:
    """Deal ``df``, of at most ``rows`` rows, out by columns so that each task gets about ``rows_per_task``.

    Grouping or windows by these columns then need no further shuffle, and what
    a task holds does not grow with the table. Small tables are left to the planner.
    """
    return df if rows <= 10 * rows_per_task else df.repartition(-(-rows // rows_per_task), *by)


def tap(df: DataFrame, name: str, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Observe records without changing them: aggregate metrics (default a row
    count) are collected as the DataFrame is computed, with no extra pass."""
    obs = Observation(name)
    return df.observe(obs, *(metrics or (F.count(F.lit(1)).alias("records"),))), obs


def count_by_key(events: DataFrame, key: str = "key") -> DataFrame:
    """Events per key (combined on the map side before the shuffle)."""
    return events.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def aggregate_by_key(events: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Aggregates per key, e.g. ``F.sum("price")``, ``F.max("timestamp")``."""
    return events.groupBy(key).agg(*aggs)
