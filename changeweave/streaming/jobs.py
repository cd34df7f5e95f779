"""The continuous jobs.

Each ``run_*`` function runs one incremental pass of a streaming query
(everything available now) against a checkpoint, so repeated runs pick up
where the last one stopped. Given a ``trigger`` it instead starts a query that
runs until it is stopped, and returns it. ``source`` is the folder that holds
the logs, or a streaming DataFrame for each log, such as
``{"order_log": read_kafka_stream(...)}``. The ``*_stream`` functions used as named
queries run a pass into a fresh folder under the shared folder and read the
result back as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from changeweave.functions.render import java_double_text
from changeweave.operators import records as R
from changeweave.operators.joins import join_as_of
from changeweave.plans.inputs import SPECS
from changeweave.plans.orders import retry_pairs, send_notifications
from changeweave.plans.profiles import changes_of
from changeweave.session import new_location
from changeweave.sources.logs import (ADDRESS_LOG, CONTACT_LOG, ITEM_LOG, MAIL_LOG, ORDER_LOG,
                                      RECORD_ID, exists, read_log, read_log_stream, table_path)
from changeweave.streaming import stored as S
from changeweave.streaming.runner import latest_version, read_batches, run, version_path, write_batch

ORDER_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, key string, "
                "id bigint, customer_id bigint, item_id bigint")
QUARANTINE_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, "
                     "key string, value string, reason string")
CHANGE_SCHEMA = ("side string, partition int, offset bigint, timestamp timestamp, key string, "
                 "op string, id bigint, name string, email string, city string")
CATALOGUE_SCHEMA = "key string, id string, description string, price double"


Source = str | Mapping[str, DataFrame]


def _decoded_stream(spark: SparkSession, source: Source, log: str,
                    max_files_per_trigger: int | None) -> DataFrame:
    raw = read_log_stream(spark, source, log, max_files_per_trigger) if isinstance(source, str) else source[log]
    return R.decode(raw, SPECS[log])


def _once(df: DataFrame, delay: str) -> DataFrame:
    """Drop repeated deliveries of a record; its id is forgotten once the watermark
    (latest time minus ``delay``) has passed it."""
    return df.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(RECORD_ID)


# ---- order ingest ------------------------------------------------------------------

def run_order_ingest(spark: SparkSession, source: Source, out_dir: str,
                     max_files_per_trigger: int | None = None,
                     trigger: dict | None = None) -> StreamingQuery | None:
    """Typed order table and quarantine, each record written once."""
    dec = _decoded_stream(spark, source, ORDER_LOG, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = S.unseen(batch, f"{out_dir}/seen", batch_id).persist()
        try:
            write_batch(R.accepted(fresh, R.ORDER, dedupe=False), f"{out_dir}/typed", batch_id)
            write_batch(R.rejects(fresh), f"{out_dir}/quarantine", batch_id)
            S.mark_seen(fresh, f"{out_dir}/seen", batch_id)
        finally:
            fresh.unpersist()

    return run(dec.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint", trigger)


def order_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously ingest the order log into a typed table and a quarantine."""
    out = new_location(spark, "order-ingest")
    run_order_ingest(spark, data_dir, out)
    return read_batches(spark, f"{out}/typed", ORDER_SCHEMA)


# ---- running counts ------------------------------------------------------------------

def run_order_counts(spark: SparkSession, source: Source, out_dir: str,
                     max_files_per_trigger: int | None = None,
                     trigger: dict | None = None) -> StreamingQuery | None:
    """Running order count per customer. A micro-batch adds the counts of its own
    orders; they are summed up when read, and now and then in the stored table."""
    dec = _decoded_stream(spark, source, ORDER_LOG, max_files_per_trigger).select(*RECORD_ID, "customer_id", "reason")

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = S.unseen(batch, f"{out_dir}/seen", batch_id).persist()
        try:
            S.read_stored(spark, f"{out_dir}/counts", COUNTS, _summed, batch_id)  # folds the changes when it is time
            S.write_changes(fresh.where("reason IS NULL").groupBy("customer_id").agg(F.count("*").alias("orders")),
                            f"{out_dir}/counts", batch_id)
            S.mark_seen(fresh, f"{out_dir}/seen", batch_id)
        finally:
            fresh.unpersist()

    return run(dec.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint", trigger)


COUNTS = "customer_id bigint, orders bigint"


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("customer_id").agg(F.sum("orders").alias("orders"))


def read_order_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return S.read_stored(spark, f"{out_dir}/counts", COUNTS, _summed)


def order_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of orders per customer, updated per micro-batch."""
    out = new_location(spark, "order-counts")
    run_order_counts(spark, data_dir, out)
    return read_order_counts(spark, out)


# ---- windowed counts -------------------------------------------------------------------

def run_windowed_counts(spark: SparkSession, source: Source, out_dir: str,
                        delay: str = "2 hours", window: str = "1 hour",
                        max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery | None:
    """Orders per hour of order time; an hour closes once the watermark (latest
    order time minus ``delay``) passes its end, and later arrivals are dropped."""
    dec = _once(_decoded_stream(spark, source, ORDER_LOG, max_files_per_trigger), delay)
    counts = (dec.where(F.col("reason").isNull())
              .groupBy(F.window("timestamp", window)).agg(F.count(F.lit(1)).alias("orders"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "orders"))
    return run(counts.writeStream.outputMode("append").format("parquet")
               .option("path", f"{out_dir}/counts"), f"{out_dir}/_checkpoint", trigger)


def windowed_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed hourly order counts from a watermarked stream."""
    out = new_location(spark, "windowed-counts")
    run_windowed_counts(spark, data_dir, out)
    return read_batches(spark, f"{out}/counts",
                        "window_start timestamp, window_end timestamp, orders bigint")


# ---- stream-stream retry pairs --------------------------------------------------------

RECENT = "topic string, partition int, offset bigint, timestamp timestamp, id bigint, customer_id bigint, item_id bigint"


def run_retry_pairs(spark: SparkSession, source: Source, out_dir: str,
                    bound: str = "1 hour", delay: str = "2 hours",
                    max_files_per_trigger: int | None = None,
                    trigger: dict | None = None) -> StreamingQuery | None:
    """Pairs of order records with equal id, the second within ``bound`` after
    the first, from the order stream joined with itself.

    The watermark is the latest order time of earlier micro-batches minus ``delay``.
    Orders at or behind it come too late and are dropped; those that one after it can still pair
    with are kept in ``out_dir/recent``. A micro-batch joins its orders with each
    other and with these in one shuffle, so large ones need no keyed state in memory.
    """
    dec = _decoded_stream(spark, source, ORDER_LOG, max_files_per_trigger)
    seconds = spark.sql(f"SELECT unix_micros(TIMESTAMP_SECONDS(0) + INTERVAL {bound}) / 1e6D").first()[0]
    recent = f"{out_dir}/recent"

    def needed(orders: DataFrame) -> DataFrame:
        oldest = orders.agg(F.max("timestamp") - F.expr(f"INTERVAL {delay}") - F.expr(f"INTERVAL {bound}"))
        return orders.where(F.col("timestamp") >= F.lit(oldest.first()[0]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        known = S.read_stored(spark, recent, RECENT, needed, batch_id)
        watermark = known.agg(F.max("timestamp") - F.expr(f"INTERVAL {delay}")).first()[0]
        new = R.accepted(batch, R.ORDER).select(*known.columns)
        if watermark is not None:
            new = new.where(F.col("timestamp") > F.lit(watermark)).join(known.select(*RECORD_ID), RECORD_ID, "left_anti")
        S.write_changes(new, recent, batch_id)
        orders = S.read_changes(spark, recent, RECENT, batch_id).withColumn("new", F.lit(True))
        if watermark is not None:
            orders = orders.unionByName(known.withColumn("new", F.lit(False)))
        write_batch(retry_pairs(orders, seconds, new="new"), f"{out_dir}/pairs", batch_id)

    return run(dec.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint", trigger)


def order_retries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order retry pairs from a stream-stream join with watermarks."""
    out = new_location(spark, "retries")
    run_retry_pairs(spark, data_dir, out)
    return read_batches(spark, f"{out}/pairs",
                        "id bigint, first_partition int, first_offset bigint, "
                        "second_partition int, second_offset bigint, gap_seconds double, "
                        "same_content boolean")


# ---- item catalogue ----------------------------------------------------------------------

def run_item_catalogue(spark: SparkSession, source: Source, table_dir: str,
                       max_files_per_trigger: int | None = None,
                       trigger: dict | None = None) -> StreamingQuery | None:
    """Keep a stored catalogue current: each micro-batch writes a new complete
    version (``v=N``); readers take the newest version with a success marker,
    so an update is seen whole or not at all. Deleted keys stay in the stored
    table with their offset, so an older record can never revive them. Rejected
    records go to ``table_dir/quarantine``."""
    dec = _decoded_stream(spark, source, ITEM_LOG, max_files_per_trigger)

    def sink(decoded: DataFrame, batch_id: int) -> None:
        write_batch(R.rejects(decoded), f"{table_dir}/quarantine", batch_id)
        batch = R.accepted(decoded, R.ITEM, dedupe=False).select(
            "key", "offset", "partition", "deleted", "id", "description", "price")
        cur = latest_version(spark, table_dir)
        merged = batch
        if cur is not None:
            merged = spark.read.parquet(cur).unionByName(batch)
        newest = F.max_by(F.struct("offset", "partition", "deleted", "id", "description", "price"),
                          F.struct("offset", "partition"))
        table = (merged.groupBy("key").agg(newest.alias("_v")).select("key", "_v.*"))
        table.write.mode("overwrite").parquet(version_path(table_dir, batch_id + 1))

    return run(dec.writeStream.foreachBatch(sink), f"{table_dir}/_checkpoint", trigger)


def read_item_catalogue(spark: SparkSession, table_dir: str, with_price_text: bool = False) -> DataFrame:
    cur = latest_version(spark, table_dir)
    if cur is None:
        df = spark.createDataFrame([], CATALOGUE_SCHEMA)
    else:
        df = (spark.read.parquet(cur).where(~F.col("deleted"))
              .select("key", "id", "description", "price"))
    if with_price_text:
        df = df.withColumn("price_text", java_double_text(F.col("price")))
    return df


def item_catalogue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored item catalogue kept current from the item log stream."""
    table = new_location(spark, "item-catalogue")
    run_item_catalogue(spark, data_dir, table)
    return read_item_catalogue(spark, table)


# ---- profile changes and notifications -----------------------------------------------------

def _decoded_together(spark: SparkSession, source: Source, logs: tuple[str, ...],
                      max_files_per_trigger: int | None) -> DataFrame:
    """The records of several logs as one stream, with the name of their ``log``."""
    parts = [_decoded_stream(spark, source, log, max_files_per_trigger).withColumn("log", F.lit(log)) for log in logs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _versions(fresh: DataFrame) -> DataFrame:
    side = F.when(F.col("log") == CONTACT_LOG, S.CONTACT).when(F.col("log") == ADDRESS_LOG, S.ADDRESS)
    return fresh.where("reason IS NULL").withColumn("side", side).where("side IS NOT NULL").select(
        "side", "key", "offset", "partition", "deleted", "timestamp", "id", "name", "email", "city")


def run_profile_changes(spark: SparkSession, source: Source, out_dir: str,
                        max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery | None:
    """Append profile change rows. ``stored.current_profiles`` reads the profiles of
    the moment from ``out_dir/versions``, where each micro-batch adds its newest versions."""
    dec = _decoded_together(spark, source, (CONTACT_LOG, ADDRESS_LOG), max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        versions = _versions(batch).dropDuplicates(["side", "partition", "offset"]).persist()
        bound = 3 * versions.count()  # with a stored contact and address for each key
        timed = S.advanced(versions, versions.select("key").distinct(), f"{out_dir}/versions", batch_id, bound).persist()
        try:
            changes = changes_of(S.timeline(timed, S.CONTACT), S.timeline(timed, S.ADDRESS), bound)
            write_batch(changes.drop("side_rank"), f"{out_dir}/changes", batch_id)
            S.store_versions(timed, f"{out_dir}/versions", batch_id)
        finally:
            timed.unpersist()
            versions.unpersist()

    return run(dec.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint", trigger)


def customer_profile_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile change feed maintained from the contact and address streams."""
    out = new_location(spark, "profile-changes")
    run_profile_changes(spark, data_dir, out)
    return read_batches(spark, f"{out}/changes", CHANGE_SCHEMA)


def run_order_notifications(spark: SparkSession, source: Source, out_dir: str,
                            catalogue_dir: str,
                            max_files_per_trigger: int | None = None,
                            trigger: dict | None = None, run_id: str | None = None) -> StreamingQuery | None:
    """The flagship as a stream.

    Each micro-batch first takes new item records into the stored catalogue. Its
    orders then meet the contact and address versions of their customers: those
    of the micro-batch, and before them the ones stored by earlier ones. Messages
    are appended to the ORDER-MAIL log in ``out_dir`` with their funnel counts, and
    rejected records to ``out_dir/quarantine``. ``run_id`` names the stream in
    both, by default by its folder; a restarted stream keeps it.
    """
    run_id = run_id or out_dir.rstrip("/").rsplit("/", 1)[-1]
    dec = _decoded_together(spark, source, (ORDER_LOG, CONTACT_LOG, ADDRESS_LOG), max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        run_item_catalogue(spark, source, catalogue_dir)
        catalogue = read_item_catalogue(spark, catalogue_dir, with_price_text=True).withColumnRenamed("id", "payload_id")
        fresh = S.unseen(batch, f"{out_dir}/seen", batch_id).persist()
        bound = 3 * fresh.count()  # with a stored contact and address for each key
        orders = (fresh.where((F.col("log") == ORDER_LOG) & F.col("reason").isNull())
                  .select("partition", "offset", "timestamp", "id", "customer_id", "item_id",
                          F.col("customer_id").cast("string").alias("customer_key")))
        versions = _versions(fresh)
        keys = orders.select(F.col("customer_key").alias("key")).union(versions.select("key")).distinct()
        timed = S.advanced(versions, keys, f"{out_dir}/versions", batch_id, bound).persist()
        try:
            at = join_as_of(orders, F.col("customer_key"), F.col("timestamp"),
                            [("contact", S.timeline(timed, S.CONTACT)), ("address", S.timeline(timed, S.ADDRESS))],
                            row_bound=bound)
            live = [F.col(s).isNotNull() & ~F.col(f"{s}.deleted") for s in ("contact", "address")]
            send_notifications(at.withColumn("has_profile", live[0] & live[1]), catalogue, out_dir, run_id, batch_id)
            write_batch(R.rejects(fresh), f"{out_dir}/quarantine", batch_id)
            S.store_versions(timed, f"{out_dir}/versions", batch_id)
            S.mark_seen(fresh, f"{out_dir}/seen", batch_id)
        finally:
            timed.unpersist()
            fresh.unpersist()

    return run(dec.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint", trigger)


def read_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Keyed messages that a notification stream has sent so far."""
    if not exists(spark, table_path(out_dir, MAIL_LOG)):
        return spark.createDataFrame([], "key string, value string")
    return read_log(spark, out_dir, MAIL_LOG).select("key", "value")


def order_notifications_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship run as streams: catalogue first, then orders with profiles."""
    out = new_location(spark, "order-mail-stream")
    run_order_notifications(spark, data_dir, out, f"{out}/catalogue")
    return read_messages(spark, out)
