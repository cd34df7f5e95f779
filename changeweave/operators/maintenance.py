"""Log maintenance: compaction and retention, plus reader-group lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeweave.operators.scan import DEFAULT_ROWS_PER_BUCKET, Agg, running
from changeweave.sources.logs import ENVELOPE, ENVELOPE_COLUMNS, RECORD_ID, write_log


def record_size(key: str = "key", value: str = "value"):
    """UTF-8 bytes of key plus value, nulls counting 0."""
    return (F.coalesce(F.octet_length(F.col(key)), F.lit(0))
            + F.coalesce(F.octet_length(F.col(value)), F.lit(0))).cast("long")


def compact(log: DataFrame) -> DataFrame:
    """Keep the newest record per (partition, key) and every null-key record.

    Tombstones are kept (they delete the key for readers of the compacted
    log) and offsets are unchanged. Compacting again changes nothing.
    """
    records = log.select(*ENVELOPE_COLUMNS)
    keyed = records.where(F.col("key").isNotNull())
    newest = F.max_by(F.struct(*ENVELOPE_COLUMNS), F.col("offset"))
    kept = (keyed.groupBy("topic", "partition", "key").agg(newest.alias("_r"))
            .select("_r.*"))
    loose = records.where(F.col("key").isNull()).dropDuplicates(RECORD_ID)
    return kept.unionByName(loose)


def read_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """The records of a compacted log that is kept as ``files`` (name: path)."""
    if not files:
        return spark.createDataFrame([], ENVELOPE)
    return spark.read.schema(ENVELOPE).parquet(*files.values())


def fold_segment(files: dict[str, str], segment: DataFrame, folder: str) -> dict[str, str]:
    """Fold new records into a compacted log kept as ``files``; returns the files of the new version.

    Only files that hold a key of the segment are read whole and replaced by new
    ones in ``folder``; the others are part of the new version as they are. Nothing is removed,
    so the previous version stays readable. Each file holds a range of keys, so
    records of new or neighbouring keys touch few files.

    A record without a key is kept once per segment: all copies of a record carry
    one timestamp, so segments cut by time never share one.
    """
    spark, place = segment.sparkSession, ["topic", "partition", "key"]
    old = read_files(spark, files)
    touched = set()
    if files:
        homes = old.select(*place, F.col("_metadata.file_name").alias("_file")).join(segment.select(*place), place, "left_semi")
        touched = {r[0] for r in homes.select("_file").distinct().collect()}
    replaced = read_files(spark, {name: path for name, path in files.items() if name in touched})
    write_log(compact(replaced.unionByName(segment.select(*ENVELOPE_COLUMNS))).repartitionByRange(*place), folder)
    names = spark.read.schema(ENVELOPE).parquet(folder).select("_metadata.file_name").distinct().collect()
    return {n: path for n, path in files.items() if n not in touched} | {r[0]: f"{folder}/{r[0]}" for r in names}


def retain_time(log: DataFrame, as_of: str, horizon: str) -> DataFrame:
    """Rows with timestamp >= as_of - horizon (an interval such as '7 days')."""
    cut = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {horizon}")
    return log.where(F.col("timestamp") >= cut)


def retain_bytes(log: DataFrame, budget: int, offsets_per_range: int = 1_000_000) -> DataFrame:
    """Per partition, the newest records whose sizes sum to at most ``budget``.

    Bytes are summed per range of offsets first. Ranges that fit are kept whole,
    those behind the budget's end are left out, and only the one range where it
    ends is put in order to find the last record that fits.
    """
    place = ["topic", "partition", "_range"]
    ranged = log.select(*ENVELOPE_COLUMNS, F.expr(f"offset DIV {offsets_per_range}").alias("_range"), record_size().alias("_size"))
    sizes = ranged.select(*place, "offset", "_size").dropDuplicates().groupBy(*place).agg(F.sum("_size").alias("_bytes"))
    newer = Window.partitionBy("topic", "partition").orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (sizes.withColumn("_newer", F.coalesce(F.sum("_bytes").over(newer), F.lit(0)))
              .where(F.col("_newer") <= budget))
    records = ranged.join(ranges, place).dropDuplicates(RECORD_ID)
    fits = F.col("_newer") + F.col("_bytes") <= budget
    so_far = F.sum("_size").over(Window.partitionBy(*place).orderBy(F.desc("offset")))
    edge = records.where(~fits).withColumn("_total", F.col("_newer") + so_far).where(F.col("_total") <= budget)
    return records.where(fits).select(*ENVELOPE_COLUMNS).unionByName(edge.select(*ENVELOPE_COLUMNS))


def late(records: DataFrame, min_lateness_seconds: float = 0.0,
         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
         row_bound: int | None = None) -> DataFrame:
    """Records whose timestamp is behind the greatest earlier one in their
    partition; repeated rows of one record count once."""
    s = running(records, ["topic", "partition"], ["offset"],
                [Agg("prior_max", "max", "timestamp", inclusive=False)],
                order_num=F.col("offset"), rows_per_bucket=rows_per_bucket,
                drop_copies_on=["offset"], row_bound=row_bound)
    lateness = (F.unix_micros("prior_max") - F.unix_micros("timestamp")) / F.lit(1e6)
    return (s.withColumn("lateness_seconds", lateness.cast("double"))
            .where(F.col("lateness_seconds") > F.lit(float(min_lateness_seconds))))


def end_offsets(log: DataFrame) -> DataFrame:
    """One past the greatest offset of every (topic, partition)."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def group_lag(commits: DataFrame, ends: DataFrame) -> DataFrame:
    """Each reader group's position (latest commit) and lag per partition."""
    latest = F.max_by(F.struct("committed_offset", "commit_time"),
                      F.struct("commit_time", "committed_offset"))
    pos = (commits.groupBy("group_id", "topic", "partition").agg(latest.alias("_c"))
           .select("group_id", "topic", "partition",
                   F.col("_c.committed_offset").alias("position"),
                   F.col("_c.commit_time").alias("last_commit")))
    j = pos.join(ends, ["topic", "partition"], "left")
    return j.select("group_id", "topic", "partition", "position", "last_commit", "end_offset",
                    (F.col("end_offset") - F.col("position")).alias("lag"))
