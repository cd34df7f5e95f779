"""Checks on the messages that were sent: were all of them, and how soon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeweave.operators.scan import DEFAULT_ROWS_PER_BUCKET, Agg, running
from changeweave.plans.orders import dedup_orders_df
from changeweave.session import new_location
from changeweave.sources.logs import MAIL_LOG, RECORD_ID, read_funnel_reports, read_log


def order_mail_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages in the mail log against the counts that each run reported.

    A message names its run in its last ``run-id`` header; those without a
    readable one form the null run. A batch reported again counts as last reported.
    """
    raw = F.try_element_at(F.filter("headers", lambda h: h["key"] == "run-id"), F.lit(-1))["value"].cast("string")
    sent = (read_log(spark, data_dir, MAIL_LOG)
            .select(*RECORD_ID, F.when(F.is_valid_utf8(raw), raw).alias("run_id"))
            .dropDuplicates(RECORD_ID).groupBy("run_id").agg(F.count(F.lit(1)).alias("messages")))
    counts = ["received", "with_profile", "with_item"]
    reported = (read_funnel_reports(spark, data_dir).groupBy("run_id", "batch_id")
                .agg(F.max(F.struct("reported_at", *counts)).alias("_r"))
                .groupBy("run_id").agg(*[F.sum(f"_r.{c}").alias(c) for c in counts]))
    runs = (reported.unionByName(sent, allowMissingColumns=True).groupBy("run_id")
            .agg(*[F.max(c).alias(c) for c in counts], F.coalesce(F.max("messages"), F.lit(0)).alias("messages")))
    difference = F.col("messages") - F.col("with_item")
    return runs.select("run_id", *counts, "messages", difference.alias("difference"),
                       F.when(difference.isNull(), "unreported").when(difference < 0, "missing")
                       .when(difference > 0, "surplus").otherwise("complete").alias("status"))


def mail_delay_daily(spark: SparkSession, data_dir: str,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per UTC day of ordering: orders, how many got a message, and how long it took.

    The delay runs to an order's first message. The median and the 95th
    percentile are exact; a busy day is ranked in several tasks.
    """
    order_id = F.regexp_extract("value", r"^Order: OrderEnriched\(id=(-?[0-9]+),", 1)
    first = (read_log(spark, data_dir, MAIL_LOG).select(order_id.alias("order_id"), "timestamp")
             .where("order_id <> ''").groupBy("order_id").agg(F.min("timestamp").alias("mailed_at")))
    orders = dedup_orders_df(spark, data_dir).select("id", "timestamp", F.col("id").cast("string").alias("order_id"))
    path = new_location(spark, "mail-delays")
    orders.join(first, "order_id", "left").select(
        "id", F.to_date("timestamp").alias("day"),
        (F.unix_micros("mailed_at") - F.unix_micros("timestamp")).alias("delay"), F.lit(1).alias("one")).write.parquet(path)
    delays = spark.read.parquet(path)
    days = delays.groupBy("day").agg(F.count(F.lit(1)).alias("orders"), F.count("delay").alias("mailed"))
    ranked = running(delays.where("delay IS NOT NULL"), ["day"], ["delay", "id"], [Agg("rank", "sum", "one")],
                     order_num=F.col("delay"), rows_per_bucket=rows_per_bucket)

    def least(percent: int, name: str):
        enough = F.col("rank") * 100 >= F.col("mailed") * percent
        return (F.min(F.when(enough, F.col("delay"))) / F.lit(1e6)).alias(name)

    return days.join(ranked.select("day", "delay", "rank"), "day", "left").groupBy("day", "orders", "mailed").agg(
        least(50, "median_delay"), least(95, "p95_delay"), (F.max("delay") / F.lit(1e6)).alias("max_delay"))
