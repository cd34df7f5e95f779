"""Item catalogue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeweave.functions.render import java_double_text
from changeweave.operators.scan import DEFAULT_ROWS_PER_BUCKET, Agg, running
from changeweave.plans import inputs as I
from changeweave.session import new_location
from changeweave.sources.appends import append_log
from changeweave.sources.logs import ITEM_LOG, read_log, table_path

DEFAULT_CUTS = ("2026-03-01 00:00:00", "2026-03-21 00:00:00", "2026-04-10 00:00:00",
                "2026-05-01 00:00:00")


def item_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest live version of every item key."""
    return I.catalogue(spark, data_dir)


def item_price_history(spark: SparkSession, data_dir: str,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each live item version with the period it was valid."""
    v = I.item_versions(spark, data_dir, rows_per_bucket)
    rev = v.select("*", (-F.col("offset")).alias("_r0"), (-F.col("partition")).alias("_r1"),
                   F.struct("effective_time").alias("_next"))
    nxt = running(rev, ["key"], ["_r0", "_r1"],
                  [Agg("_after", "last", "_next", inclusive=False)],
                  order_num=F.col("_r0"), rows_per_bucket=rows_per_bucket,
                  drop_copies_on=["_r0", "_r1"],
                  row_bound=I.row_bound(spark, data_dir, ITEM_LOG))
    valid_to = F.col("_after.effective_time")
    return nxt.where(~F.col("deleted")).select(
        "key", "offset", "description", "price",
        F.col("effective_time").alias("valid_from"), valid_to.alias("valid_to"),
        F.col("_after").isNull().alias("is_current"))


def publish_records(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows as keyed JSON with every field a quoted string."""
    value = F.to_json(F.struct(F.col("id"), F.col("description"),
                               java_double_text(F.col("price")).alias("price")),
                      {"ignoreNullFields": "false"})
    return catalogue.select("key", value.alias("value"))


def table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current catalogue as gzip-compressed keyed JSON records of the
    ITEM log after its last one, every value quoted as the loader scripts write them."""
    records = publish_records(I.catalogue(spark, data_dir)).withColumn("topic", F.lit("ITEM"))
    return append_log(records, table_path(new_location(spark, "item-publish"), ITEM_LOG), partitions=1,
                      earlier=read_log(spark, data_dir, ITEM_LOG)).select("key", "value")


def apply_change_batches(spark: SparkSession, data_dir: str,
                         cuts: tuple[str, ...] = DEFAULT_CUTS) -> DataFrame:
    """Apply the item changelog in batches cut at ``cuts``; report each step.

    Batch i holds the records with timestamp in [cut(i-1), cut(i)); the
    first starts at the earliest record and a last batch runs to the end.
    After a step, the catalogue holds per key the newest version by offset
    among all batches applied so far.
    """
    rows = I.items(spark, data_dir)
    step = F.lit(1)
    for i, c in enumerate(cuts):
        step = F.when(F.col("timestamp") >= F.lit(c).cast("timestamp"), F.lit(i + 2)).otherwise(step)
    rows = rows.withColumn("step", step.cast("int"))
    n_steps = len(cuts) + 1
    counts = rows.groupBy("step").agg(
        F.count(F.when(~F.col("deleted"), 1)).alias("upserts"),
        F.count(F.when(F.col("deleted"), 1)).alias("deletes"))
    per_key = rows.groupBy("key", "step").agg(
        F.max(F.struct("offset", "partition", "deleted")).alias("_v"))
    # A key's newest version of step j is a candidate for every later step.
    spread = per_key.withColumn("at", F.explode(F.sequence(F.col("step"), F.lit(n_steps))))
    state = spread.groupBy("key", "at").agg(F.max("_v").alias("_v"))
    live = state.groupBy(F.col("at").alias("step")).agg(
        F.count(F.when(~F.col("_v.deleted"), 1)).alias("live_items"))
    steps = spark.range(1, n_steps + 1).select(F.col("id").cast("int").alias("step"))
    out = steps.join(counts, "step", "left").join(live, "step", "left")
    return out.select("step", F.coalesce("upserts", F.lit(0)).cast("long").alias("upserts"),
                      F.coalesce("deletes", F.lit(0)).cast("long").alias("deletes"),
                      F.coalesce("live_items", F.lit(0)).cast("long").alias("live_items"))
