"""The order-notification jobs.

An order is matched when, just before it on the timeline, its customer's
latest contact and latest address both exist and are live, and its item is
in the current catalogue. Each matched order gives one message keyed by the
customer id. The timeline orders table versions by their effective time and
orders by their timestamp, with ties broken by (side, partition, offset) and
contacts before addresses before orders.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeweave.functions.render import notification_text
from changeweave.functions.text import canonical_name_col
from changeweave.operators.joins import join_as_of, join_history, join_lookup, join_within
from changeweave.operators.scan import DEFAULT_ROWS_PER_BUCKET
from changeweave.operators.transforms import tap
from changeweave.plans import inputs as I
from changeweave.plans.logs import LOGS, ingest, read_typed
from changeweave.session import new_location
from changeweave.sources.appends import append_log, report_funnel, run_header
from changeweave.sources.logs import (ADDRESS_LOG, CONTACT_LOG, ITEM_LOG, MAIL_LOG, ORDER_LOG, read_log, table_path,
                                      write_log)

MAIL_TOPIC = "ORDER-MAIL"


def _live(state: str):
    return F.col(state).isNotNull() & ~F.col(f"{state}.deleted")


def orders_at_profile(spark: SparkSession, data_dir: str, orders: DataFrame | None = None,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                      contacts: DataFrame | None = None,
                      addresses: DataFrame | None = None,
                      sample_fraction: float = I.DETECTION_FRACTION) -> DataFrame:
    """Every accepted order with the customer's contact and address as of it.

    Adds ``customer_key`` (customer id as decimal text), ``contact`` and
    ``address`` (state structs or null) and ``has_profile``. Hot customer
    keys are found on a ``sample_fraction`` row sample of the raw logs.
    """
    if orders is None:
        orders = I.orders(spark, data_dir, dedupe=False)
    key = F.col("customer_key")
    # One count of the raw rows bounds the union and each version scan alike.
    bound = I.row_bound(spark, data_dir, ORDER_LOG, CONTACT_LOG, ADDRESS_LOG)
    out = join_as_of(
        orders.withColumn("customer_key", F.col("customer_id").cast("string")), key,
        F.col("timestamp"),
        [("contact", I.contact_versions(spark, data_dir, rows_per_bucket, contacts, bound)),
         ("address", I.address_versions(spark, data_dir, rows_per_bucket, addresses, bound))],
        rows_per_bucket=rows_per_bucket,
        row_bound=bound,
        detect_sample=I.sampled_keys(spark, data_dir, sample_fraction),
        sample_fraction=sample_fraction)
    return out.withColumn("has_profile", _live("contact") & _live("address"))


def _enriched(at_profile: DataFrame) -> DataFrame:
    return at_profile.where("has_profile").select(
        F.col("customer_key").alias("key"), "id",
        F.col("contact.name").alias("customer_name"),
        F.col("address.city").alias("customer_city"),
        F.col("contact.email").alias("customer_email"),
        "item_id", "partition", "offset", "timestamp")


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders joined to the customer profile as it was when they happened."""
    return _enriched(orders_at_profile(spark, data_dir))


def _matched(spark: SparkSession, data_dir: str, at_profile: DataFrame,
             item_rows: DataFrame | None = None) -> DataFrame:
    cat = (I.catalogue(spark, data_dir, with_price_text=True, item_rows=item_rows)
           .withColumnRenamed("id", "payload_id"))
    e = _enriched(at_profile)
    m = join_lookup(e, cat, F.col("item_id").cast("string"), prefix="item_")
    return m.withColumn("item_key", F.col("item_id").cast("string"))


def matched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that produce a notification, with profile and item fields."""
    return _matched(spark, data_dir, orders_at_profile(spark, data_dir))


def _message(m: DataFrame):
    return notification_text(
        F.col("id"), F.col("customer_name"), F.col("customer_city"), F.col("customer_email"),
        F.col("item_id"), F.col("item_payload_id"), F.col("item_description"),
        F.col("item_price_text"))


def order_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: one (customer key, message) per matched order, retries kept."""
    m = matched_orders(spark, data_dir)
    return m.select("key", _message(m).alias("value"))


def order_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders received, orders that met a live profile, orders that also found their item."""
    at = orders_at_profile(spark, data_dir)
    cat = I.catalogue(spark, data_dir).select(F.col("key").alias("_item_key"))
    j = at.join(cat, F.col("item_id").cast("string") == F.col("_item_key"), "left")
    hit = F.col("has_profile") & F.col("_item_key").isNotNull()
    return j.agg(F.count(F.lit(1)).alias("received"),
                 F.count(F.when(F.col("has_profile"), 1)).alias("with_profile"),
                 F.count(F.when(hit, 1)).alias("with_item"))


def dropped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted orders that gave no message: no_profile or no_item, and
    whether the customer has a profile now."""
    at = orders_at_profile(spark, data_dir)
    cat = I.catalogue(spark, data_dir).select(F.col("key").alias("_item_key"))
    now = I.profiles(spark, data_dir).select(F.col("key").alias("_profile_key"))
    j = at.join(cat, F.col("item_id").cast("string") == F.col("_item_key"), "left")
    j = j.where(~(F.col("has_profile") & F.col("_item_key").isNotNull()))
    j = j.join(now, F.col("customer_key") == F.col("_profile_key"), "left")
    reason = F.when(~F.col("has_profile"), F.lit("no_profile")).otherwise(F.lit("no_item"))
    return j.select("partition", "offset", "id", "customer_id", "item_id", "timestamp",
                    reason.alias("reason"), F.col("_profile_key").isNotNull().alias("profile_later"))


def catch_up_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages for orders that came before their customer's profile, now that it exists.

    They carry the profile and item of today. They are written as records that
    continue the ORDER-MAIL log; the result names the order's own position and time.
    An order that met a profile at its time is never among them.
    """
    now = I.profiles(spark, data_dir).select(
        F.col("key").alias("customer_key"), F.col("name").alias("customer_name"),
        F.col("city").alias("customer_city"), F.col("email").alias("customer_email"))
    cat = (I.catalogue(spark, data_dir, with_price_text=True)
           .withColumnRenamed("id", "payload_id"))
    missed = orders_at_profile(spark, data_dir).where(~F.col("has_profile")).select(
        "partition", "offset", "timestamp", "customer_key", "id", "item_id")
    m = join_lookup(missed.join(now, "customer_key"), cat, F.col("item_id").cast("string"), prefix="item_")
    sent = append_log(
        m.select(F.lit(MAIL_TOPIC).alias("topic"), F.col("customer_key").alias("key"), _message(m).alias("value"),
                 F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"),
                 F.col("timestamp").alias("order_time")),
        table_path(new_location(spark, "catch-up"), MAIL_LOG), earlier=read_log(spark, data_dir, MAIL_LOG),
        order=("order_time",))
    return sent.select(F.col("order_partition").alias("partition"), F.col("order_offset").alias("offset"),
                       F.col("order_time").alias("timestamp"), "key", "value")


def dedup_orders_df(spark: SparkSession, data_dir: str) -> DataFrame:
    o = I.orders(spark, data_dir, dedupe=False)
    first = F.min_by(F.struct("customer_id", "item_id", "key", "partition", "offset", "timestamp"),
                     F.struct("timestamp", "partition", "offset"))
    return (o.groupBy("id").agg(first.alias("_f"))
            .select("id", "_f.customer_id", "_f.item_id", "_f.key", "_f.partition",
                    "_f.offset", "_f.timestamp"))


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per order id: the first by (timestamp, partition, offset)."""
    return dedup_orders_df(spark, data_dir)


def order_notifications_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications for de-duplicated orders: at most one message per order id."""
    first = dedup_orders_df(spark, data_dir)
    at = orders_at_profile(spark, data_dir, orders=first)
    m = _matched(spark, data_dir, at)
    return m.select(F.col("id").alias("order_id"), "key", _message(m).alias("value"))


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids carried by two or more accepted records."""
    o = I.orders(spark, data_dir)
    return (o.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.struct("customer_id", "item_id")).alias("contents"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
        .where(F.col("records") >= 2))


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, distinct order ids and items, first and last order per customer."""
    o = I.orders(spark, data_dir)
    return o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("id").alias("distinct_orders"),
        F.count_distinct("item_id").alias("distinct_items"),
        F.min("timestamp").alias("first_order"), F.max("timestamp").alias("last_order"))


def rekey(orders: DataFrame) -> DataFrame:
    """Orders keyed by customer id (decimal text), with their source position."""
    return orders.select(F.col("customer_id").cast("string").alias("key"), "id", "customer_id",
                         "item_id", F.col("partition").alias("source_partition"),
                         F.col("offset").alias("source_offset"), "timestamp")


def write_rekeyed(rekeyed: DataFrame, path: str, partitions: int = 3) -> None:
    """Write re-keyed orders as a log whose partition is a hash of the new key,
    so all orders of a customer share one partition. Every task writes its own
    files, so neither a partition nor a busy customer gathers in one task."""
    part = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    write_log(rekeyed.withColumn("partition", part), path, partition_by=["partition"])


def rekey_orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key the order stream by customer id and write it as a keyed log."""
    path = new_location(spark, "orders-by-customer")
    write_rekeyed(rekey(I.orders(spark, data_dir)), path)
    return spark.read.parquet(path).select("key", "id", "customer_id", "item_id",
                                           "source_partition", "source_offset", "timestamp")


def orders_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their item from the current catalogue; the order key is kept."""
    o = I.orders(spark, data_dir)
    cat = I.catalogue(spark, data_dir).select("key", "description", "price")
    j = join_lookup(o, cat, F.col("item_id").cast("string"))
    return j.select("partition", "offset", "key", "id", "customer_id", "item_id",
                    "description", "price")


def orders_with_item_as_of(spark: SparkSession, data_dir: str,
                           rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                           versions_per_key: int = 10_000) -> DataFrame:
    """Orders priced with the item version current when they happened."""
    o = I.orders(spark, data_dir, dedupe=False)
    iv = I.item_versions(spark, data_dir, rows_per_bucket)
    iv = iv.withColumn("state", F.struct("deleted", "description", "price",
                                         F.col("offset").alias("item_offset")))
    at = join_history(o, F.col("item_id").cast("string"), F.col("timestamp"), "item", iv, versions_per_key)
    return at.where(_live("item")).select(
        "partition", "offset", "id", "customer_id", "item_id",
        F.col("item.description").alias("description"), F.col("item.price").alias("price"),
        F.col("item.item_offset").alias("item_offset"))


def item_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: matched orders, distinct customers, revenue, first and last order."""
    m = matched_orders(spark, data_dir)
    return m.groupBy(F.col("item_key").alias("item_key")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("key").alias("customers"),
        F.sum("item_price").cast("double").alias("revenue"),
        F.min("timestamp").alias("first_order"), F.max("timestamp").alias("last_order"))


def notifications_per_customer_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per customer and UTC day."""
    m = matched_orders(spark, data_dir)
    return m.groupBy("key", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("notifications"))


def item_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched orders and revenue per item and UTC day."""
    m = matched_orders(spark, data_dir)
    return m.groupBy("item_key", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("item_price").cast("double").alias("revenue"))


def city_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched orders and customers per canonical city at order time.

    Orders are first counted per (stored city, customer), so the Python
    normalization runs once per distinct pair rather than once per order.
    """
    m = matched_orders(spark, data_dir)
    pairs = m.groupBy("customer_city", "key").agg(F.count(F.lit(1)).alias("_n"))
    pairs = pairs.withColumn("city_norm", canonical_name_col(F.col("customer_city")))
    return pairs.groupBy("city_norm").agg(F.sum("_n").cast("long").alias("orders"),
                                          F.count_distinct("key").alias("customers"))


def top_items_by_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k items with most matched orders (ties by item key)."""
    m = matched_orders(spark, data_dir)
    counts = m.groupBy("item_key").agg(F.count(F.lit(1)).alias("orders"),
                                       F.first("item_description").alias("description"))
    top = counts.orderBy(F.desc("orders"), F.asc("item_key")).limit(k)
    w = Window.orderBy(F.desc("orders"), F.asc("item_key"))
    return top.select(F.row_number().over(w).alias("rank"), "item_key", "description", "orders")


def top_customers_by_spend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the highest catalogue value of matched orders."""
    m = matched_orders(spark, data_dir)
    spend = m.groupBy("key").agg(F.sum("item_price").cast("double").alias("spend"),
                                 F.count(F.lit(1)).alias("orders"))
    top = spend.orderBy(F.desc("spend"), F.asc("key")).limit(k)
    w = Window.orderBy(F.desc("spend"), F.asc("key"))
    return top.select(F.row_number().over(w).alias("rank"), "key", "spend", "orders")


def retry_pairs(orders: DataFrame, bound_seconds: float, new: str = "true") -> DataFrame:
    """Pairs of distinct order records with equal id, the second at most
    ``bound_seconds`` after the first (ties ordered by partition, offset).
    At least one of the two is ``new``, a condition on orders."""
    o = orders.select("id", "partition", "offset", "timestamp", "customer_id", "item_id", F.expr(new).alias("new"))
    pairs = join_within(o, o, "id", "timestamp", bound_seconds)
    first = F.struct("l_timestamp", "l_partition", "l_offset")
    second = F.struct("r_timestamp", "r_partition", "r_offset")
    pairs = pairs.where((first < second) & (F.col("l_new") | F.col("r_new")))
    gap = (F.unix_micros("r_timestamp") - F.unix_micros("l_timestamp")) / F.lit(1e6)
    same = (F.col("l_customer_id").eqNullSafe(F.col("r_customer_id"))
            & F.col("l_item_id").eqNullSafe(F.col("r_item_id")))
    return pairs.select(
        F.col("l_id").alias("id"), F.col("l_partition").alias("first_partition"),
        F.col("l_offset").alias("first_offset"), F.col("r_partition").alias("second_partition"),
        F.col("r_offset").alias("second_offset"), gap.cast("double").alias("gap_seconds"),
        same.alias("same_content"))


def order_retries_within_window(spark: SparkSession, data_dir: str,
                                bound_seconds: float = 3600.0) -> DataFrame:
    """Order records paired with later records of the same id within a bound."""
    return retry_pairs(I.orders(spark, data_dir), bound_seconds)


def run_order_notifications(spark: SparkSession, data_dir: str, out_dir: str,
                            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, run_id: str | None = None,
                            earlier: DataFrame | None = None) -> dict:
    """The flagship batch job, end to end.

    1. Decode each of the four logs once into a typed table and a quarantine
       under ``out_dir/<run_id>/<log>`` (partitions ``outcome=accepted|rejected``).
    2. Join orders to the profile as of each order and to the catalogue,
       reading the typed tables (column-pruned Parquet, no JSON re-parsing).
    3. Append the messages as gzip-compressed keyed records to the ORDER-MAIL
       log in ``out_dir``, each with a header that names the run. Offsets continue
       those of the log there, and of ``earlier`` records kept elsewhere.
    4. Report the funnel (received, with profile, with item) beside the log. The
       counts are observed during the write, so no extra pass is needed.

    A further run into the same folder needs a new ``run_id``. Returns the funnel
    counts, the run and its messages.
    """
    run_id = run_id or uuid.uuid4().hex
    # The four decodes are independent jobs; submitting them together lets
    # small logs share the cluster instead of queueing behind each other.
    with ThreadPoolExecutor(max_workers=len(LOGS)) as pool:
        paths = list(pool.map(lambda log: ingest(spark, data_dir, log, f"{out_dir}/{run_id}"), LOGS))
    typed = {log: read_typed(spark, path, log) for log, path in zip(LOGS, paths)}
    at = orders_at_profile(spark, data_dir, orders=typed["order_log"],
                           rows_per_bucket=rows_per_bucket,
                           contacts=typed["contact_log"], addresses=typed["address_log"])
    cat = (I.catalogue(spark, data_dir, with_price_text=True, item_rows=typed["item_log"])
           .withColumnRenamed("id", "payload_id"))
    return send_notifications(at, cat, out_dir, run_id, earlier=earlier)


def send_notifications(at_profile: DataFrame, catalogue: DataFrame, log_dir: str, run_id: str, batch: int | None = None,
                       earlier: DataFrame | None = None) -> dict:
    """Look up the items of orders that know their profile, append the messages to the
    ORDER-MAIL log in ``log_dir`` and report the funnel. A ``batch`` sent before is replaced."""
    looked = join_lookup(_enriched_all(at_profile), catalogue, F.col("item_id").cast("string"), how="left", prefix="item_")
    found = F.col("has_profile") & F.col("item_price_text").isNotNull()
    looked, funnel = tap(looked, "order_funnel", F.count(F.lit(1)).alias("received"),
                         F.count(F.when(F.col("has_profile"), 1)).alias("with_profile"),
                         F.count(F.when(found, 1)).alias("with_item"))
    m = looked.where(found)
    mail = m.select(F.lit(MAIL_TOPIC).alias("topic"), "key", _message(m).alias("value"), run_header(run_id).alias("headers"),
                    F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"),
                    F.col("timestamp").alias("order_time"))
    sent = append_log(mail, table_path(log_dir, MAIL_LOG), batch=batch, earlier=earlier, order=("order_time",))
    report_funnel(at_profile.sparkSession, log_dir, run_id, batch or 0, funnel.get)
    return {"run_id": run_id, "messages": sent, **funnel.get}


def _enriched_all(at_profile: DataFrame) -> DataFrame:
    return at_profile.select(
        F.col("customer_key").alias("key"), "id",
        F.col("contact.name").alias("customer_name"),
        F.col("address.city").alias("customer_city"),
        F.col("contact.email").alias("customer_email"),
        "item_id", "partition", "offset", "timestamp", "has_profile")


def order_notifications_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flagship job into a new folder and read its ORDER-MAIL output."""
    return run_order_notifications(spark, data_dir, new_location(spark, "order-mail"))["messages"].select("key", "value")


def publish_order_mail(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Append a run's notifications to the mailer's log and report its funnel.

    The new records continue the stored mail log: keys stay in their partition and
    offsets go on where they end. Each message comes with its order's position.
    """
    run = run_order_notifications(spark, data_dir, new_location(spark, "published-mail"), run_id=run_id,
                                  earlier=read_log(spark, data_dir, MAIL_LOG))
    return run["messages"].select("order_partition", "order_offset", "topic", "partition", "offset", "timestamp",
                                  "key", "value", "headers")


def resend_lost_notifications(spark: SparkSession, data_dir: str, since: str | None = None) -> DataFrame:
    """Messages that were due since a time but never reached the mail log; they are sent now.

    Without ``since``, orders count from the earliest message on, as older ones have
    left the log. An order is mailed if any message starts with its id.
    """
    mail = read_log(spark, data_dir, MAIL_LOG)
    start = F.lit(since).cast("timestamp") if since else F.lit(mail.agg(F.min("timestamp")).first()[0])
    first = dedup_orders_df(spark, data_dir)
    m = _matched(spark, data_dir, orders_at_profile(spark, data_dir, orders=first))
    due = m.where(start.isNull() | (F.col("timestamp") >= start))
    mailed = mail.select(F.regexp_extract("value", r"^Order: OrderEnriched\(id=(-?[0-9]+),", 1).alias("_mailed")).distinct()
    lost = due.join(mailed, F.col("id").cast("string") == F.col("_mailed"), "left_anti")
    sent = append_log(lost.select(F.lit(MAIL_TOPIC).alias("topic"), "key", _message(lost).alias("value"),
                                  F.col("id").alias("order_id"), F.col("timestamp").alias("order_time")),
                      table_path(new_location(spark, "resent-mail"), MAIL_LOG), earlier=mail, order=("order_time",))
    return sent.select("order_id", F.col("order_time").alias("timestamp"), "key", "value")
