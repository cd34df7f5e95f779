"""Changelog tables: snapshots, effective times, applying change batches.

A changelog holds versions per record key; the latest version by offset is
the current one and a tombstone (``deleted``) removes the key. Snapshots are
computed with ``max_by`` aggregations, which combine on the map side, so a key
with many versions never gathers all of them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeweave.operators.scan import DEFAULT_ROWS_PER_BUCKET, Agg, running

VERSION_ORDER = ["offset", "partition"]


def latest_per_key(versions: DataFrame, key: str = "key",
                   order: list[str] | None = None) -> DataFrame:
    """The latest row per key (tombstones included), all columns kept."""
    order = order or VERSION_ORDER
    payload = [c for c in versions.columns if c != key]
    latest = F.max_by(F.struct(*payload), F.struct(*order))
    return versions.groupBy(key).agg(latest.alias("_latest")).select(key, "_latest.*")


def snapshot(versions: DataFrame, key: str = "key", order: list[str] | None = None) -> DataFrame:
    """Live keys: one row per key whose latest version is not a tombstone."""
    return (latest_per_key(versions, key, order)
            .where(~F.col("deleted")).drop("deleted"))


def effective_time(versions: DataFrame, group: list[str] | None = None,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                   row_bound: int | None = None) -> DataFrame:
    """Add ``effective_time``: the greatest timestamp of the key's versions at or
    before each version's offset, so a late record never moves back in time."""
    group = group or ["key"]
    return running(versions, group, VERSION_ORDER,
                   [Agg("effective_time", "max", "timestamp")],
                   order_num=F.col("offset"), rows_per_bucket=rows_per_bucket,
                   row_bound=row_bound)


def apply_changes(table: DataFrame, changes: DataFrame, key: str = "key",
                  order: list[str] | None = None) -> DataFrame:
    """Apply a batch of upserts and tombstones to a table of latest versions.

    Both have version columns and a ``deleted`` flag. Per key the newer version
    wins. Tombstones stay in the table with their offset, so that an older upsert
    that comes later can't revive the key; readers leave them out.
    """
    return latest_per_key(table.unionByName(changes.select(*table.columns)), key, order)
