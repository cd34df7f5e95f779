"""Customer profile jobs: the profile table, its change feed and history.

A profile exists for a customer key while its latest contact and latest
address (each a changelog keyed by customer id) both exist and are live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeweave.functions.text import canonical_name, canonical_name_col
from changeweave.operators.joins import TIMELINE
from changeweave.operators.scan import DEFAULT_ROWS_PER_BUCKET, Agg, running
from changeweave.operators.tables import apply_changes, latest_per_key, snapshot
from changeweave.operators.transforms import filter_changelog
from changeweave.plans import inputs as I
from changeweave.session import new_location
from changeweave.sources.logs import ADDRESS_LOG, CONTACT_LOG

PROFILE_COLUMNS = ["key", "id", "name", "email", "city"]
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _live(c: Column) -> Column:
    return c.isNotNull() & ~c["deleted"]


def contact_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest live contact per customer key."""
    return I.contact_snapshot_df(spark, data_dir).select(
        "key", "id", "name", "email", "offset", "timestamp")


def address_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest live address per customer key."""
    return I.address_snapshot_df(spark, data_dir).select(
        "key", "id", "city", "offset", "timestamp")


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profiles: contact and address joined on the customer key."""
    return I.profiles(spark, data_dir).select(*PROFILE_COLUMNS)


def profile_changes(spark: SparkSession, data_dir: str,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The profile change feed of the stored contact and address logs."""
    return changes_of(I.contact_versions(spark, data_dir, rows_per_bucket),
                      I.address_versions(spark, data_dir, rows_per_bucket),
                      I.row_bound(spark, data_dir, CONTACT_LOG, ADDRESS_LOG), rows_per_bucket)


def changes_of(contacts: DataFrame, addresses: DataFrame, row_bound: int,
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """An upsert after every contact or address version that leaves both live, and
    a delete when a live profile ends. Versions marked ``carried``, if the inputs
    have that column, are known from before and give no change of their own."""
    def side(v: DataFrame, rank: int, name: str) -> DataFrame:
        carried = F.col("carried") if "carried" in v.columns else F.lit(False)
        return v.select("key", F.col("effective_time").alias("_eff"), F.lit(rank).alias("_side"),
                        "partition", "offset", F.col("state").alias(name), carried.alias("_carried"))

    v = side(contacts, 0, "_c").unionByName(side(addresses, 1, "_a"), allowMissingColumns=True)
    scanned = running(v, ["key"], TIMELINE, [
        Agg("c_now", "last", "_c"), Agg("a_now", "last", "_a"),
        Agg("c_before", "last", "_c", inclusive=False),
        Agg("a_before", "last", "_a", inclusive=False),
    ], order_num=F.unix_micros(F.col("_eff")), rows_per_bucket=rows_per_bucket,
        drop_copies_on=TIMELINE, row_bound=row_bound).where(~F.col("_carried"))
    live_now = _live(F.col("c_now")) & _live(F.col("a_now"))
    live_before = _live(F.col("c_before")) & _live(F.col("a_before"))
    op = (F.when(live_now, F.lit("upsert"))
          .when(live_before, F.lit("delete")))
    up = F.col("op") == F.lit("upsert")
    out = scanned.select(
        F.when(F.col("_side") == 0, F.lit("contact")).otherwise(F.lit("address")).alias("side"),
        "partition", "offset", F.col("_eff").alias("timestamp"), "key", op.alias("op"),
        "c_now", "a_now", "_side")
    return out.where(F.col("op").isNotNull()).select(
        "side", "partition", "offset", "timestamp", "key", "op",
        F.when(up, F.col("c_now.id")).alias("id"),
        F.when(up, F.col("c_now.name")).alias("name"),
        F.when(up, F.col("c_now.email")).alias("email"),
        F.when(up, F.col("a_now.city")).alias("city"),
        F.col("_side").alias("side_rank"))


def customer_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change feed of the customer profile table."""
    return profile_changes(spark, data_dir).drop("side_rank")


def profile_history(spark: SparkSession, data_dir: str,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each profile version with the period it was valid (slowly changing history)."""
    ch = profile_changes(spark, data_dir, rows_per_bucket)
    rev = ch.select("*",
                    (-F.unix_micros("timestamp")).alias("_r0"), (-F.col("side_rank")).alias("_r1"),
                    (-F.col("partition")).alias("_r2"), (-F.col("offset")).alias("_r3"),
                    F.col("timestamp").alias("_ts"))
    nxt = running(rev, ["key"], ["_r0", "_r1", "_r2", "_r3"],
                  [Agg("valid_to", "last", "_ts", inclusive=False)],
                  order_num=F.col("_r0"), rows_per_bucket=rows_per_bucket,
                  row_bound=I.row_bound(spark, data_dir, CONTACT_LOG, ADDRESS_LOG))
    return nxt.where(F.col("op") == "upsert").select(
        "side", "partition", "offset", "key", "id", "name", "email", "city",
        F.col("timestamp").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def deleted_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose profile existed but whose last change is a delete."""
    ch = profile_changes(spark, data_dir)
    order = F.struct("timestamp", "side_rank", "partition", "offset")
    last = F.max_by(F.struct("op", "timestamp", "side"), order)
    last_up = F.max_by(F.struct("name", "email", "city"),
                       F.when(F.col("op") == "upsert", order))
    g = ch.groupBy("key").agg(last.alias("_l"), last_up.alias("_u"))
    return g.where(F.col("_l.op") == "delete").select(
        "key", F.col("_l.timestamp").alias("deleted_at"), F.col("_l.side").alias("cause"),
        F.col("_u.name").alias("last_name"), F.col("_u.email").alias("last_email"),
        F.col("_u.city").alias("last_city"))


def _email_norm(c: Column) -> Column:
    return F.translate(F.regexp_replace(c, r"^\s+|\s+$", ""), _UPPER, _LOWER)


def email_changes(spark: SparkSession, data_dir: str,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every change of a customer's e-mail between consecutive live contacts."""
    c = I.contacts(spark, data_dir, dedupe=False).where(~F.col("deleted"))
    c = c.withColumn("_e", F.struct("email"))
    s = running(c, ["key"], ["offset", "partition"], [Agg("_prev", "last", "_e", inclusive=False)],
                order_num=F.col("offset"), rows_per_bucket=rows_per_bucket,
                drop_copies_on=["offset", "partition"],
                row_bound=I.row_bound(spark, data_dir, CONTACT_LOG))
    changed = ~_email_norm(F.col("_prev.email")).eqNullSafe(_email_norm(F.col("email")))
    return s.where(F.col("_prev").isNotNull() & changed).select(
        "key", "partition", "offset", "timestamp",
        F.col("_prev.email").alias("old_email"), F.col("email").alias("new_email"))


def normalize_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live address version with its canonical city."""
    a = I.addresses(spark, data_dir).where(~F.col("deleted"))
    return a.select("partition", "offset", "key", "city",
                    canonical_name_col(F.col("city")).alias("city_norm"))


def city_moves(spark: SparkSession, data_dir: str,
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Moves between canonical cities from consecutive address versions."""
    n = normalize_city_names(spark, data_dir).withColumn("_c", F.struct("city_norm"))
    s = running(n, ["key"], ["offset", "partition"], [Agg("_prev", "last", "_c", inclusive=False)],
                order_num=F.col("offset"), rows_per_bucket=rows_per_bucket,
                row_bound=I.row_bound(spark, data_dir, ADDRESS_LOG))
    frm = F.col("_prev.city_norm")
    moves = s.where(frm.isNotNull() & F.col("city_norm").isNotNull() & (frm != F.col("city_norm")))
    return moves.groupBy(frm.alias("from_city"), F.col("city_norm").alias("to_city")).agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("key").alias("customers"))


def customers_in_city(spark: SparkSession, data_dir: str, city: str = "Itaperuna Nova") -> DataFrame:
    """Current customers whose address is in ``city`` (compared canonically).

    The newest version of each customer's address is filtered as a changelog: one elsewhere
    becomes a tombstone, so a customer who moves away drops out. Only these
    newest versions are compared, one per customer.
    """
    target = canonical_name(city)
    newest = latest_per_key(I.addresses(spark, data_dir, dedupe=False))
    inside = filter_changelog(newest, canonical_name_col(F.col("city")) == F.lit(target))
    return inside.where(~F.col("deleted")).select("key", "id", "city", "offset")


def _as_of(versions: DataFrame, moment: str) -> DataFrame:
    return snapshot(versions.where(F.col("effective_time") <= F.lit(moment).cast("timestamp"))
                    .drop("state", "effective_time"))


def profile_as_of_df(spark: SparkSession, data_dir: str, moment: str) -> DataFrame:
    c = _as_of(I.contact_versions(spark, data_dir), moment).select("key", "id", "name", "email")
    a = _as_of(I.address_versions(spark, data_dir), moment).select("key", "city")
    return c.join(a, "key", "inner")


def profile_as_of(spark: SparkSession, data_dir: str,
                  moment: str = "2026-04-01 00:00:00") -> DataFrame:
    """The profile table as it stood at ``moment`` (UTC)."""
    return profile_as_of_df(spark, data_dir, moment)


def snapshot_diff(spark: SparkSession, data_dir: str, before: str = "2026-03-15 00:00:00",
                  after: str = "2026-04-15 00:00:00") -> DataFrame:
    """Profiles added, removed or changed between two moments."""
    a = profile_as_of_df(spark, data_dir, before).select(
        "key", *[F.col(c).alias("b_" + c) for c in ("id", "name", "email", "city")])
    b = profile_as_of_df(spark, data_dir, after).select(
        "key", *[F.col(c).alias("a_" + c) for c in ("id", "name", "email", "city")])
    in_a = F.col("_ka").isNotNull()
    in_b = F.col("_kb").isNotNull()
    j = (a.withColumn("_ka", F.lit(1)).join(b.withColumn("_kb", F.lit(1)), "key", "full_outer"))
    same = F.lit(True)
    for c in ("id", "name", "email", "city"):
        same = same & F.col("b_" + c).eqNullSafe(F.col("a_" + c))
    change = (F.when(in_a & ~in_b, F.lit("removed")).when(~in_a & in_b, F.lit("added"))
              .when(~same, F.lit("changed")))
    return j.select("key", change.alias("change"),
                    F.col("b_name").alias("before_name"), F.col("a_name").alias("after_name"),
                    F.col("b_email").alias("before_email"), F.col("a_email").alias("after_email"),
                    F.col("b_city").alias("before_city"), F.col("a_city").alias("after_city")
                    ).where(F.col("change").isNotNull())


def json_encode_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles as keyed JSON: bare integer id, strings, explicit nulls."""
    p = customer_profiles(spark, data_dir)
    value = F.to_json(F.struct("id", "email", "name", "city"), {"ignoreNullFields": "false"})
    return p.select("key", value.alias("value"))


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current profiles lack a name, e-mail or city."""
    p = customer_profiles(spark, data_dir)

    def missing(c: str) -> Column:
        return F.col(c).isNull() | (F.regexp_replace(F.col(c), r"^\s+|\s+$", "") == F.lit(""))

    return p.agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count(F.when(missing("name"), 1)).alias("no_name"),
        F.count(F.when(missing("email"), 1)).alias("no_email"),
        F.count(F.when(missing("city"), 1)).alias("no_city"),
        F.count(F.when(~(missing("name") | missing("email") | missing("city")), 1)).alias("complete"))


def merge_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """MERGE a profile change feed into a profile table by key.

    ``changes`` rows carry ``op`` and a timeline position (timestamp,
    side_rank, partition, offset); the latest change of a key decides:
    upsert replaces or inserts the row, delete removes it. Keys without
    changes keep their row. Merging the same changes again changes nothing.
    """
    t = target.select(*PROFILE_COLUMNS, F.lit("upsert").alias("op"),
                      F.struct(F.lit(0).alias("g"), F.lit(None).cast("timestamp").alias("t"),
                               F.lit(0).alias("s"), F.lit(0).alias("p"),
                               F.lit(0).cast("long").alias("o")).alias("_pos"))
    c = changes.select(*PROFILE_COLUMNS, "op",
                       F.struct(F.lit(1).alias("g"), F.col("timestamp").alias("t"),
                                F.col("side_rank").alias("s"), F.col("partition").alias("p"),
                                F.col("offset").alias("o")).alias("_pos"))
    both = t.unionByName(c)
    last = F.max_by(F.struct("op", "id", "name", "email", "city"), F.col("_pos"))
    return (both.groupBy("key").agg(last.alias("_l")).where(F.col("_l.op") == "upsert")
            .select("key", "_l.id", "_l.name", "_l.email", "_l.city"))


def _store(spark: SparkSession, df: DataFrame, root: str, version: int) -> DataFrame:
    """Write a new version of a stored table and read it back; the previous
    version stays readable until the new one is complete."""
    path = f"{root}/v={version:012d}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merge_profiles_into_table(spark: SparkSession, data_dir: str,
                              cut: str = "2026-04-01 00:00:00") -> DataFrame:
    """Build the stored profile table from the changes before ``cut``, then
    merge the later changes into it by key (insert, update, delete)."""
    root = new_location(spark, "profile-table")
    ch = profile_changes(spark, data_dir)
    c = F.lit(cut).cast("timestamp")
    empty = spark.createDataFrame([], "key string, id bigint, name string, email string, city string")
    target = _store(spark, merge_changes(empty, ch.where(F.col("timestamp") < c)), root, 1)
    return _store(spark, merge_changes(target, ch.where(F.col("timestamp") >= c)), root, 2)


def apply_address_changes(spark: SparkSession, data_dir: str,
                          cut: str = "2026-04-01 00:00:00") -> DataFrame:
    """Apply the address records from ``cut`` on to the stored table as of
    before it: insert, replace and delete by key."""
    root = new_location(spark, "address-table")
    a = I.addresses(spark, data_dir, dedupe=False)
    c = F.lit(cut).cast("timestamp")
    a = a.select("timestamp", "key", "id", "city", "offset", "partition", "deleted")
    table = _store(spark, latest_per_key(a.where(F.col("timestamp") < c).drop("timestamp")), root, 1)
    merged = _store(spark, apply_changes(table, a.where(F.col("timestamp") >= c)), root, 2)
    return merged.where(~F.col("deleted")).select("key", "id", "city", "offset")


def key_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table records whose key differs from the id in their payload."""
    parts = []
    for frame in (I.contacts(spark, data_dir), I.addresses(spark, data_dir),
                  I.items(spark, data_dir)):
        parts.append(frame.where(~F.col("deleted")).select(
            "topic", "partition", "offset", "key", F.col("id").cast("string").alias("payload_id")))
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.where(~F.col("key").eqNullSafe(F.col("payload_id")))


def profile_churn_daily(spark: SparkSession, data_dir: str,
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Profiles created, changed and deleted per UTC day of the change feed.

    An upsert creates a profile when the key's previous change was a delete
    or there was none, and changes it otherwise.
    """
    ch = profile_changes(spark, data_dir, rows_per_bucket).withColumn("_op", F.struct("op"))
    s = running(ch, ["key"], ["timestamp", "side_rank", "partition", "offset"],
                [Agg("_prev", "last", "_op", inclusive=False)],
                order_num=F.unix_micros("timestamp"), rows_per_bucket=rows_per_bucket,
                row_bound=I.row_bound(spark, data_dir, CONTACT_LOG, ADDRESS_LOG))
    kind = (F.when(F.col("op") == "delete", F.lit("deleted"))
            .when(F.col("_prev.op") == "upsert", F.lit("changed"))
            .otherwise(F.lit("created")))
    return s.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.when(kind == "created", 1)).alias("created"),
        F.count(F.when(kind == "changed", 1)).alias("changed"),
        F.count(F.when(kind == "deleted", 1)).alias("deleted"))
