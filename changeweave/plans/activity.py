"""Log activity from stored hourly sketches.

Each log and hour is read once and kept as a few kilobytes: a sketch of its
distinct keys, one of its value sizes and one of its most frequent keys. Any longer
period is then answered by merging the sketches of its hours, without the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeweave.operators.maintenance import record_size
from changeweave.plans.logs import all_logs
from changeweave.session import stored
from changeweave.sources.logs import RECORD_ID

#: log2 of the buckets of a distinct-key sketch: a relative error of about 1%.
KEY_SKETCH = 14
#: Keys counted at a time in a sketch of frequent keys. A count may be off by an hour's records over this number.
TRACKED_KEYS = 10_000


def hourly_sketches(records: DataFrame) -> DataFrame:
    """One row per topic and UTC hour: records, bytes and the sketches ``keys``, ``sizes`` and ``top``.

    Repeated rows of a record count once. Records without a key count in
    ``records`` and ``sizes`` only. Hours of stored sketches and new ones can be mixed freely.
    """
    once = records.select(*RECORD_ID, "timestamp", "key", record_size().alias("size")).dropDuplicates(RECORD_ID)
    return once.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count("*").alias("records"), F.sum("size").alias("bytes"),
        F.hll_sketch_agg("key", F.lit(KEY_SKETCH)).alias("keys"),
        F.kll_sketch_agg_bigint("size").alias("sizes"),
        F.expr(f"approx_top_k_accumulate(key, {TRACKED_KEYS}) FILTER (WHERE key IS NOT NULL)").alias("top"))


def over_periods(sketches: DataFrame, period: str = "week", k: int = 3) -> DataFrame:
    """Merge hourly sketches into one row per topic and period (a unit of ``date_trunc``)."""
    merged = sketches.groupBy("topic", F.date_trunc(period, "hour").alias("period")).agg(
        F.sum("records").alias("records"), F.sum("bytes").alias("bytes"),
        F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("keys_est"),
        F.kll_merge_agg_bigint("sizes").alias("_sizes"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(top, {TRACKED_KEYS}), {k})").alias("_top"))
    size = F.kll_sketch_get_quantile_bigint("_sizes", F.array(F.lit(0.5), F.lit(0.99)))
    return merged.withColumn("_q", size).select(
        "topic", "period", "records", "bytes", "keys_est", F.col("_q")[0].alias("size_p50"), F.col("_q")[1].alias("size_p99"),
        F.transform("_top", lambda t: F.struct(t["item"].alias("key"), t["count"].alias("records_est"))).alias("top_keys"))


def weekly_log_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and week: records, bytes, distinct keys, record sizes and busiest keys, from hourly sketches."""
    return over_periods(stored(hourly_sketches(all_logs(spark, data_dir)), "hourly-sketches"))
