"""Rewrites of whole logs at a new location; the input stays as it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeweave.functions.json_fields import is_null_value
from changeweave.operators import records as R
from changeweave.operators.scan import DEFAULT_ROWS_PER_BUCKET, Agg, running
from changeweave.operators.tables import latest_per_key
from changeweave.operators.transforms import spread
from changeweave.plans import inputs as I
from changeweave.session import new_location
from changeweave.sources.logs import (ADDRESS_LOG, CONTACT_LOG, ENVELOPE_COLUMNS, MAIL_LOG, ORDER_LOG,
                                      RECORD_ID, read_log, write_log)

_OWNER = R.RecordSpec("", (R.Field("id", "long", "id"),), changelog=False)


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact, address and mail logs without the data of customers whose contact was deleted.

    Records go by their key, or without one by the id in their payload, even if
    the rest of it does not decode. Tombstones of the two tables stay, so that
    later readers delete too.
    """
    latest = latest_per_key(I.contacts(spark, data_dir, dedupe=False).select("key", "offset", "partition", "deleted"))
    erased = latest.where("deleted").select("key")
    tables = read_log(spark, data_dir, CONTACT_LOG).unionByName(read_log(spark, data_dir, ADDRESS_LOG))
    tombstone = is_null_value(F.col("value"))
    filled = tables.where(~tombstone)
    owners = R.decode(filled.where("key IS NULL"), _OWNER).where(
        F.col("id").isNotNull() & ~F.col("reason").eqNullSafe(R.MALFORMED))
    owned = owners.join(erased, owners["id"].cast("string") == erased["key"], "left_semi").select(*RECORD_ID)
    kept = (filled.unionByName(read_log(spark, data_dir, MAIL_LOG))
            .join(erased, "key", "left_anti").join(owned, RECORD_ID, "left_anti"))
    path = new_location(spark, "erased-logs")
    rows = spread(kept.unionByName(tables.where(tombstone)), I.row_bound(spark, data_dir, CONTACT_LOG, ADDRESS_LOG, MAIL_LOG), *RECORD_ID)
    write_log(rows.dropDuplicates(RECORD_ID), path, partition_by=["topic"])
    return spark.read.parquet(path).select(*ENVELOPE_COLUMNS)


def repartition_logs(spark: SparkSession, data_dir: str, partitions: int = 12,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Order, contact and address logs moved to a new number of partitions.

    A key's hash decides its partition, the same in all logs; records without a
    key are dealt in turn. New offsets follow the old ones without gaps.
    """
    logs = (ORDER_LOG, CONTACT_LOG, ADDRESS_LOG)
    bound = I.row_bound(spark, data_dir, *logs)
    order = ["old_offset", "old_partition"]

    def numbered(df: DataFrame, groups: list[str], out: str) -> DataFrame:
        return running(df.withColumn("_one", F.lit(1)), groups, order, [Agg(out, "sum", "_one")],
                       order_num=F.col("old_offset"), rows_per_bucket=rows_per_bucket,
                       drop_copies_on=order, row_bound=bound).drop("_one").withColumn(out, F.col(out) - 1)

    rows = read_log(spark, data_dir, logs[0])
    for log in logs[1:]:
        rows = rows.unionByName(read_log(spark, data_dir, log))
    rows = rows.withColumnsRenamed({"partition": "old_partition", "offset": "old_offset"})
    keyed = rows.where("key IS NOT NULL").withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    loose = numbered(rows.where("key IS NULL"), ["topic"], "_turn")
    loose = loose.withColumn("partition", F.pmod("_turn", F.lit(partitions)).cast("int")).drop("_turn")
    moved = numbered(keyed.unionByName(loose), ["topic", "partition"], "offset")
    path = new_location(spark, "repartitioned-logs")
    write_log(moved, path, partition_by=["topic", "partition"])
    return spark.read.parquet(path).select("topic", "old_partition", "old_offset", "partition", "offset",
                                           "timestamp", "key", "value", "headers")
