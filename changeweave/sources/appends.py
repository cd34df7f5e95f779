"""Appending records to a log, each with a partition, an offset and a time.

A log written here is a folder with one sub-folder per batch, and ``read_log``
reads it like any other. Records with equal keys share a partition. Offsets go on
without gaps where the partition ends, however many tasks write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeweave.session import new_location
from changeweave.sources.logs import ENVELOPE, FUNNEL_REPORTS, exists, table_path

BATCH = "batch_id"
SMALL_LOG = 100_000  # records of a log whose keys are few enough to be sent to every task
_STORED = T.StructType([*ENVELOPE.fields, T.StructField(BATCH, T.LongType())])


def _written(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.schema(_STORED).parquet(path) if exists(spark, path) else None


def placed(records: DataFrame, known: DataFrame | None, partitions: Column | int, order: tuple[str, ...] = ()) -> DataFrame:
    """Give each record a partition: the one where its key is already, if that is a single one,
    else one by the key's hash. Records without a key are dealt in turn.

    The rows come out sorted by partition and ``order`` within each task. To look up the
    keys of a large log, all records of a key meet in one task. They only pass through it,
    unsorted, and are then dealt out by ranges, so no task holds a busy key's records.
    """
    large = known is not None and known.count() > SMALL_LOG
    count = partitions if isinstance(partitions, Column) else F.lit(partitions)
    chosen = F.pmod(F.when(F.col("key").isNull(), F.monotonically_increasing_id()).otherwise(F.xxhash64("key")), count)
    if known is not None:
        homes = (known.where("key IS NOT NULL").groupBy("topic", "key")
                 .agg(F.min("partition").alias("_home"), F.max("partition").alias("_other"))
                 .where("_home = _other").drop("_other"))
        records = records.join(homes.hint("shuffle_hash") if large else homes, ["topic", "key"], "left")
        chosen = F.coalesce(F.col("_home"), chosen)
    records = records.withColumn("partition", chosen.cast("int")).drop("_home")
    if large:
        records = records.repartitionByRange("topic", "partition", *order, "key", "value")
    return records.sortWithinPartitions("topic", "partition", *order)


def append_log(records: DataFrame, path: str, *, partitions: Column | int = 3, earlier: DataFrame | None = None,
               batch: int | None = None, order: tuple[str, ...] = ()) -> DataFrame:
    """Append ``records`` (topic, key, value, and headers if any) to the log at ``path``.

    ``earlier`` holds records of the same topics that are stored elsewhere; offsets
    and keys' partitions follow them too. A ``batch`` that was written before is
    replaced, so a repeated micro-batch leaves no copies. ``order`` names columns that
    order the records of a task within their partition. Further columns are
    stored beside the record. Returns the records of this batch.

    The records are first written with their place in their task; the tasks'
    counts then give each task its first offset, so no record is shuffled for it.
    """
    spark = records.sparkSession
    written = _written(spark, path)
    if batch is None:
        batch = 0 if written is None else (written.agg(F.max(BATCH)).first()[0] or 0) + 1
    known = [] if earlier is None else [earlier.select("topic", "partition", "offset", "key")]
    if written is not None:
        known.append(written.where(F.col(BATCH) != batch).select("topic", "partition", "offset", "key"))
    before = known[0].union(known[1]) if len(known) == 2 else known[0] if known else None
    if "headers" not in records.columns:
        records = records.withColumn("headers", F.lit(None).cast(ENVELOPE["headers"].dataType))
    staged = new_location(spark, "appended")
    ready = placed(records, before, partitions, order).withColumn("_place", F.monotonically_increasing_id())
    ready.write.parquet(staged)
    rows = spark.read.schema(ready.schema).parquet(staged).withColumn("_task", F.shiftright("_place", 33))
    group = ["topic", "partition"]
    runs = rows.groupBy(*group, "_task").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    earlier_tasks = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_start", F.coalesce(F.sum("_rows").over(earlier_tasks), F.lit(0)) - F.col("_first")).drop("_first", "_rows")
    if before is not None:
        ends = before.groupBy(*group).agg((F.max("offset") + 1).alias("_end"))
        runs = runs.join(ends, group, "left").withColumn("_start", F.col("_start") + F.coalesce("_end", F.lit(0))).drop("_end")
    extra = [c for c in records.columns if c not in ENVELOPE.names]
    folder = f"{path}/{BATCH}={batch}"
    numbered = rows.join(runs, [*group, "_task"]).select(
        *group, (F.col("_place") + F.col("_start")).alias("offset"), F.current_timestamp().alias("timestamp"),
        "key", "value", "headers", *extra)
    numbered.write.mode("overwrite").option("compression", "gzip").parquet(folder)
    return spark.read.schema(numbered.schema).parquet(folder)


def run_header(run_id: str) -> Column:
    """Headers that name the run that wrote a message."""
    return F.array(F.struct(F.lit("run-id").alias("key"), F.lit(run_id).cast("binary").alias("value")))


def report_funnel(spark: SparkSession, log_dir: str, run_id: str, batch: int, counts: dict[str, int]) -> None:
    """Append a run's funnel counts to the reports beside its log; a later report replaces an earlier one."""
    row = spark.createDataFrame([(run_id, batch, *(counts[c] for c in FUNNEL_REPORTS.names[3:]))],
                                "run_id string, batch_id long, received long, with_profile long, with_item long")
    (row.withColumn("reported_at", F.current_timestamp()).select(*FUNNEL_REPORTS.names).coalesce(1)
     .write.mode("append").parquet(table_path(log_dir, "funnel_reports")))
