"""Typed inputs shared by the jobs: decoded logs, versions and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeweave.functions.render import java_double_text
from changeweave.operators import records as R
from changeweave.operators.scan import DEFAULT_ROWS_PER_BUCKET
from changeweave.operators.tables import effective_time, snapshot
from changeweave.sources.logs import (ADDRESS_LOG, CONTACT_LOG, ITEM_LOG, ORDER_LOG,
                                      read_log)

SPECS = {ORDER_LOG: R.ORDER, CONTACT_LOG: R.CONTACT, ADDRESS_LOG: R.ADDRESS, ITEM_LOG: R.ITEM}


def row_bound(spark: SparkSession, data_dir: str, *logs: str) -> int:
    """Rows of the raw logs together: an upper bound on anything derived from
    them by decoding and filtering. Counting reads only Parquet metadata."""
    frames = [read_log(spark, data_dir, log).select() for log in logs]
    total = frames[0]
    for f in frames[1:]:
        total = total.unionByName(f)
    return total.count()


DETECTION_FRACTION = 0.01


def sampled_keys(spark: SparkSession, data_dir: str, fraction: float = DETECTION_FRACTION,
                 seed: int = 17) -> DataFrame:
    """(key, time) of a row sample of the order, contact and address logs,
    taken before decoding: the input for finding hot customer keys."""
    def decode_sample(log: str) -> DataFrame:
        raw = read_log(spark, data_dir, log)
        if fraction < 1.0:
            raw = raw.sample(fraction=fraction, seed=seed)
        return R.accepted(R.decode(raw, SPECS[log]), SPECS[log], dedupe=False)

    o = decode_sample(ORDER_LOG).select(F.col("customer_id").cast("string").alias("key"),
                                        F.col("timestamp").alias("time"))
    c = decode_sample(CONTACT_LOG).select("key", F.col("timestamp").alias("time"))
    a = decode_sample(ADDRESS_LOG).select("key", F.col("timestamp").alias("time"))
    return o.unionByName(c).unionByName(a)


def decoded(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    """Every raw row of a log, classified and typed (copies not collapsed)."""
    return R.decode(read_log(spark, data_dir, log), SPECS[log])


def accepted(spark: SparkSession, data_dir: str, log: str, dedupe: bool = True) -> DataFrame:
    return R.accepted(decoded(spark, data_dir, log), SPECS[log], dedupe=dedupe)


def orders(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    return accepted(spark, data_dir, ORDER_LOG, dedupe)


def contacts(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    return accepted(spark, data_dir, CONTACT_LOG, dedupe)


def addresses(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    return accepted(spark, data_dir, ADDRESS_LOG, dedupe)


def items(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    return accepted(spark, data_dir, ITEM_LOG, dedupe)


def contact_snapshot_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot(contacts(spark, data_dir, dedupe=False))


def address_snapshot_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot(addresses(spark, data_dir, dedupe=False))


def catalogue(spark: SparkSession, data_dir: str, with_price_text: bool = False,
              item_rows: DataFrame | None = None) -> DataFrame:
    """Current item catalogue: key, id, description, price (+ price_text)."""
    if item_rows is None:
        item_rows = items(spark, data_dir, dedupe=False)
    snap = snapshot(item_rows).select("key", "id", "description", "price")
    if with_price_text:
        snap = snap.withColumn("price_text", java_double_text(F.col("price")))
    return snap


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customer profiles: contact and address both live on a key."""
    c = contact_snapshot_df(spark, data_dir).select("key", "id", "name", "email")
    a = address_snapshot_df(spark, data_dir).select("key", "city")
    return c.join(a, "key", "inner")


def contact_versions(spark: SparkSession, data_dir: str,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                     rows: DataFrame | None = None, bound: int | None = None) -> DataFrame:
    """Contact versions with effective time and a ``state`` struct."""
    if rows is None:
        rows = contacts(spark, data_dir, dedupe=False)
    if bound is None:
        bound = row_bound(spark, data_dir, CONTACT_LOG)
    v = effective_time(rows, rows_per_bucket=rows_per_bucket, row_bound=bound)
    return v.withColumn("state", F.struct("deleted", "id", "name", "email"))


def address_versions(spark: SparkSession, data_dir: str,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                     rows: DataFrame | None = None, bound: int | None = None) -> DataFrame:
    """Address versions with effective time and a ``state`` struct."""
    if rows is None:
        rows = addresses(spark, data_dir, dedupe=False)
    if bound is None:
        bound = row_bound(spark, data_dir, ADDRESS_LOG)
    v = effective_time(rows, rows_per_bucket=rows_per_bucket, row_bound=bound)
    return v.withColumn("state", F.struct("deleted", "id", "city"))


def item_versions(spark: SparkSession, data_dir: str,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Item versions with effective time and a ``state`` struct."""
    v = effective_time(items(spark, data_dir, dedupe=False), rows_per_bucket=rows_per_bucket,
                       row_bound=row_bound(spark, data_dir, ITEM_LOG))
    return v.withColumn("state", F.struct("deleted", "id", "description", "price"))
