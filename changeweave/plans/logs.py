"""Jobs over the raw logs: decoding with quarantine, health and volume
reports, hot keys, replay, lag, and the maintenance rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeweave.functions import json_fields as J
from changeweave.functions.json_fields import is_null_value
from changeweave.operators import maintenance as M
from changeweave.operators import records as R
from changeweave.operators.scan import DEFAULT_ROWS_PER_BUCKET
from changeweave.operators.transforms import spread
from changeweave.plans import inputs as I
from changeweave.session import new_location
from changeweave.sources.appends import append_log
from changeweave.sources.logs import (ADDRESS_LOG, CONTACT_LOG, ENVELOPE_COLUMNS, ITEM_LOG,
                                      ORDER_LOG, RECORD_ID, read_commits,
                                      read_lines, read_log, table_path, write_log)

LOGS = (ORDER_LOG, CONTACT_LOG, ADDRESS_LOG, ITEM_LOG)


def all_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = [read_log(spark, data_dir, n) for n in LOGS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---- decoding with quarantine ------------------------------------------------

def ingest(spark: SparkSession, data_dir: str, log: str, out_dir: str) -> str:
    """Decode one log into a typed table and its quarantine in one pass.

    Both are written as one Parquet table under ``out_dir/<log>``, partitioned
    by ``outcome`` (``accepted`` or ``rejected``): the raw value is kept only
    on rejected rows, and each record is written once. Read them back with
    ``read_typed`` and ``read_quarantine``. Returns the table path.
    """
    spec = I.SPECS[log]
    dec = I.decoded(spark, data_dir, log)
    typed_cols = R.typed_columns(spec)
    rejected = F.col("reason").isNotNull()
    out = dec.select(*typed_cols, F.when(rejected, F.col("value")).alias("value"), "reason",
                     F.when(rejected, F.lit("rejected")).otherwise(F.lit("accepted")).alias("outcome"))
    path = f"{out_dir}/{log}"
    out = spread(out, I.row_bound(spark, data_dir, log), *RECORD_ID)
    out.dropDuplicates(RECORD_ID).write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return path


def read_typed(spark: SparkSession, path: str, log: str) -> DataFrame:
    """Accepted, typed records of an ingested log."""
    return (spark.read.parquet(path).where(F.col("outcome") == "accepted")
            .select(*R.typed_columns(I.SPECS[log])))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected records of an ingested log, with raw value and reason."""
    return (spark.read.parquet(path).where(F.col("outcome") == "rejected")
            .select("topic", "partition", "offset", "timestamp", "key", "value", "reason"))


def _decode_job(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    path = ingest(spark, data_dir, log, new_location(spark, f"decode-{log}"))
    return read_typed(spark, path, log)


def decode_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order events; rejects go to a quarantine table beside them."""
    return _decode_job(spark, data_dir, ORDER_LOG)


def decode_contact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed contact versions and tombstones; rejects quarantined."""
    return _decode_job(spark, data_dir, CONTACT_LOG)


def decode_address_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed address versions and tombstones; rejects quarantined."""
    return _decode_job(spark, data_dir, ADDRESS_LOG)


def decode_item_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed item versions and tombstones; rejects quarantined."""
    return _decode_job(spark, data_dir, ITEM_LOG)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = [R.rejects(I.decoded(spark, data_dir, n)) for n in LOGS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected record of the four logs with its reason."""
    out_dir = new_location(spark, "quarantine")
    rejected_records(spark, data_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def reject_counts_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected and total distinct records per log and reason."""
    rej = rejected_records(spark, data_dir).groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("rejected"))
    totals = (all_logs(spark, data_dir).select(*RECORD_ID).distinct()
              .groupBy("topic").agg(F.count(F.lit(1)).alias("total")))
    return rej.join(totals, "topic", "inner").select("topic", "reason", "rejected", "total")


def reject_examples(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """At most ``k`` rejected records per log and reason, to look at before repairing the rest.

    They are those with the smallest hash of their position, so every run over the
    same records shows the same ones. Each task keeps its own ``k`` first, so
    a frequent reason doesn't gather in one task.
    """
    by_hash = Window.partitionBy("topic", "reason").orderBy(F.xxhash64(*RECORD_ID), *RECORD_ID)
    return (rejected_records(spark, data_dir).withColumn("example", F.row_number().over(by_hash))
            .where(F.col("example") <= k)
            .select("topic", "reason", "example", "partition", "offset", "timestamp", "key", "value"))


def payload_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON fields that each log really holds, by type, and whether its decoder knows them.

    A value counts if it is one JSON object, as for the decoders. Its fields are
    taken apart as VARIANTs; only objects with repeated names, which those refuse,
    go through a Python parser.
    """
    valid = (all_logs(spark, data_dir).dropDuplicates(RECORD_ID)
             .where(F.regexp_like("value", F.lit(J.OBJECT_START)) & F.expr(f"{J.parse_sql('x STRING')}.{J.CORRUPT_FIELD} IS NULL"))
             .select("topic", "timestamp", "value", F.try_parse_json("value").alias("v")))
    plain = spark.sql("""
        SELECT topic, timestamp, key AS field, split(lower(schema_of_variant(value)), '[<(]')[0] AS type
        FROM (SELECT topic, timestamp, v FROM {valid} WHERE v IS NOT NULL), LATERAL variant_explode(v) AS f(pos, key, value)
        """, valid=valid)
    names = {"void": "null", "string": "string", "boolean": "boolean", "object": "object", "array": "array"}
    kind = F.coalesce(*[F.when(F.col("type") == t, n) for t, n in names.items()], F.lit("number"))
    repeated = valid.where("v IS NULL").select("topic", "timestamp", F.explode(J.field_types("value")).alias("field", "json_type"))
    known = [(spec.topic, name, True) for spec in I.SPECS.values() for name in spec.json_names]
    return (plain.select("topic", "timestamp", "field", kind.alias("json_type")).unionByName(repeated)
            .groupBy("topic", "field", "json_type")
            .agg(F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .join(spark.createDataFrame(known, "topic string, field string, known boolean"), ["topic", "field"], "left")
            .select("topic", "field", "json_type", "records", "first_seen", "last_seen", F.coalesce("known", F.lit(False)).alias("known")))


# ---- loading and replay --------------------------------------------------------

def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine): ``key:value`` lines split at the first colon."""
    line = F.regexp_replace(F.col("line"), "\r\\z", "")
    at = F.instr(line, ":")
    l2 = lines.select("file", "line_no", "topic", line.alias("line"), at.alias("_at"))
    ok = l2.where(F.col("_at") > 0).select(
        "file", "line_no", "topic",
        F.expr("substring(line, 1, _at - 1)").alias("key"),
        F.expr("substring(line, _at + 1)").alias("value"))
    bad = l2.where(F.col("_at") == 0).select("file", "line_no", "line",
                                             F.lit("no_separator").alias("reason"))
    return ok, bad


def load_lines(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Append accepted lines as gzip records that continue their topic's log, quarantine the rest."""
    ok, bad = split_lines(read_lines(spark, data_dir))
    bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return append_log(ok, table_path(out_dir, "loaded_log"), earlier=all_logs(spark, data_dir), order=("file", "line_no"),
                      partitions=F.when(F.col("topic") == R.ITEM.topic, 1).otherwise(3))


def keyed_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ``key:value`` loader lines as keyed records (lines without a colon
    are quarantined)."""
    return load_lines(spark, data_dir, new_location(spark, "lines")).select("file", "line_no", "topic", "key", "value")


def replay(log: DataFrame, starts: dict[int, int] | None = None,
           ends: dict[int, int] | None = None) -> DataFrame:
    """Records from a start offset (inclusive) to an end offset (exclusive) per
    partition; partitions without a start begin at their earliest record.
    The range predicate is pushed down to the scan."""
    starts, ends = starts or {}, ends or {}
    cond = F.lit(True)
    for p in sorted(set(starts) | set(ends)):
        in_p = F.col("partition") == F.lit(p)
        rng = F.lit(True)
        if p in starts:
            rng = rng & (F.col("offset") >= F.lit(starts[p]))
        if p in ends:
            rng = rng & (F.col("offset") < F.lit(ends[p]))
        cond = cond & (~in_p | rng)
    return (log.where(cond).select("topic", "partition", "offset", "timestamp", "key", "value")
            .dropDuplicates(RECORD_ID))


def log_replay(spark: SparkSession, data_dir: str, log: str = ORDER_LOG,
               starts: dict[int, int] | None = None,
               ends: dict[int, int] | None = None) -> DataFrame:
    """Re-read one log from given positions."""
    return replay(read_log(spark, data_dir, log), starts, ends)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader group's position and lag per log partition."""
    ends = M.end_offsets(all_logs(spark, data_dir))
    return M.group_lag(read_commits(spark, data_dir), ends)


# ---- health and volume ---------------------------------------------------------

def _record_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_logs(spark, data_dir).select(
        *RECORD_ID, "timestamp", "key", is_null_value(F.col("value")).alias("tombstone"),
        M.record_size().alias("bytes"))


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: records, repeats, offsets, times, tombstones, keys, bytes."""
    facts = spread(_record_facts(spark, data_dir), I.row_bound(spark, data_dir, *LOGS), *RECORD_ID)
    per_record = facts.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("copies"), F.any_value("timestamp").alias("timestamp"),
        F.any_value("key").alias("key"), F.any_value("tombstone").alias("tombstone"),
        F.any_value("bytes").alias("bytes"))
    return per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeat_rows"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"),
        F.count(F.when(F.col("tombstone"), 1)).alias("tombstones"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count_distinct("key").alias("distinct_keys"),
        F.sum("bytes").cast("long").alias("bytes"))


def hourly_topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, tombstones and bytes per log and UTC hour."""
    facts = _record_facts(spark, data_dir).dropDuplicates(RECORD_ID)
    return facts.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("tombstone"), 1)).alias("tombstones"),
        F.sum("bytes").cast("long").alias("bytes"))


def _keys_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = all_logs(spark, data_dir).select(*RECORD_ID, "key").dropDuplicates(RECORD_ID)
    cust = I.orders(spark, data_dir).select(
        F.lit("ORDER/customer").alias("topic"), F.col("customer_id").cast("string").alias("key"))
    return recs.select("topic", "key").unionByName(cust)


def key_skew_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent keys of each log and their share of its records."""
    counts = _keys_with_customers(spark, data_dir).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy("topic").agg(F.sum("records").alias("_n"))
    counts = counts.where(F.col("key").isNotNull())
    w = Window.partitionBy("topic").orderBy(F.desc("records"), F.asc("key"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    # One total per topic: five rows at most, so the broadcast is bounded.
    return top.join(F.broadcast(totals), "topic").select(
        "topic", F.col("rank").cast("int"), "key", "records",
        (F.col("records") / F.col("_n")).cast("double").alias("share"))


def late_records(spark: SparkSession, data_dir: str, min_lateness_seconds: float = 0.0,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Records behind the greatest earlier timestamp of their partition."""
    recs = all_logs(spark, data_dir).select(*RECORD_ID, "key", "timestamp")
    out = M.late(recs, min_lateness_seconds, rows_per_bucket,
                 row_bound=I.row_bound(spark, data_dir, *LOGS))
    return out.select("topic", "partition", "offset", "key", "timestamp", "prior_max",
                      "lateness_seconds")


# ---- estimates -------------------------------------------------------------------

def approx_distinct_customers_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per item (HyperLogLog++, 1% error)."""
    o = I.orders(spark, data_dir, dedupe=False)
    return o.groupBy("item_id").agg(
        F.approx_count_distinct("customer_id", rsd=0.01).cast("double").alias("customers_est"))


def approx_hot_keys(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of a log's records.

    Counts are combined on the map side before the shuffle, so one pass over
    the records moves at most one partial count per key and map task; the
    counts reported are exact, well within the allowed error.
    """
    counts = _keys_with_customers(spark, data_dir).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("_c"))
    totals = counts.groupBy("topic").agg(F.sum("_c").alias("_n"))
    counts = counts.where(F.col("key").isNotNull())
    # One total per topic: five rows at most, so the broadcast is bounded.
    j = counts.join(F.broadcast(totals), "topic")
    return j.where(F.col("_c") >= F.col("_n") * F.lit(min_share)).select(
        "topic", "key", F.col("_c").cast("double").alias("records_est"))


def approx_value_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record value sizes per log: exact count and max, approximate p50/p90/p99."""
    recs = (all_logs(spark, data_dir).where(F.col("value").isNotNull())
            .select(*RECORD_ID, F.octet_length("value").alias("size")).dropDuplicates(RECORD_ID))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], 10000)
    return recs.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"),
                                     F.max("size").cast("long").alias("max_size")).select(
        "topic", "records", F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"), F.col("_q")[2].cast("double").alias("p99"),
        "max_size")


def approx_distinct_keys_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys and exact records per log partition."""
    recs = all_logs(spark, data_dir).select(*RECORD_ID, "key")
    keys = recs.groupBy("topic", "partition").agg(
        F.approx_count_distinct("key", rsd=0.01).cast("double").alias("keys_est"))
    n = recs.select(*RECORD_ID).distinct().groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"))
    return keys.join(n, ["topic", "partition"]).select("topic", "partition", "keys_est", "records")


# ---- maintenance -----------------------------------------------------------------

def _rewrite(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = new_location(spark, name)
    write_log(df, path)
    return spark.read.parquet(path).select(*ENVELOPE_COLUMNS)


def log_compaction(spark: SparkSession, data_dir: str, log: str = CONTACT_LOG) -> DataFrame:
    """Rewrite a changelog keeping the last record per key, at a new location."""
    return _rewrite(spark, M.compact(read_log(spark, data_dir, log)), f"compacted-{log}")


def incremental_compaction(spark: SparkSession, data_dir: str, log: str = ADDRESS_LOG,
                           cuts: tuple[str, ...] = ("2026-03-01 00:00:00", "2026-04-01 00:00:00")
                           ) -> DataFrame:
    """Fold successive time segments of a changelog into a compacted log.

    Each fold rewrites only the files that hold a key of its segment. The
    result is a new version; the previous one stays readable.
    """
    raw = read_log(spark, data_dir, log)
    bounds = [None, *cuts, None]
    files = {}
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        seg = raw
        if lo is not None:
            seg = seg.where(F.col("timestamp") >= F.lit(lo).cast("timestamp"))
        if hi is not None:
            seg = seg.where(F.col("timestamp") < F.lit(hi).cast("timestamp"))
        files = M.fold_segment(files, seg, new_location(spark, f"compacted-{log}"))
    return M.read_files(spark, files)


def retention_by_time(spark: SparkSession, data_dir: str, log: str = ORDER_LOG,
                      as_of: str = "2026-05-01 00:00:00", horizon: str = "7 days") -> DataFrame:
    """Drop records older than ``horizon`` before ``as_of``; write to a new location."""
    return _rewrite(spark, M.retain_time(read_log(spark, data_dir, log), as_of, horizon),
                    f"retained-{log}")


def retention_by_size(spark: SparkSession, data_dir: str, log: str = ORDER_LOG,
                      budget: int = 262_144) -> DataFrame:
    """Keep per partition the newest records within ``budget`` bytes."""
    return _rewrite(spark, M.retain_bytes(read_log(spark, data_dir, log), budget), f"sized-{log}")
