"""Tables that a stream keeps between micro-batches.

A table is a base and the changes of each micro-batch since. A micro-batch writes
its changes only; readers merge them with the base, and after some micro-batches
the merged rows become the new base. A micro-batch that is repeated reads what lay
there before it and replaces its own changes, so it does the same again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeweave.operators.tables import effective_time
from changeweave.sources.logs import RECORD_ID
from changeweave.streaming.runner import batch_path, complete, version_path, write_batch

FOLD_AFTER = 32  # micro-batches whose changes are merged into a new base
Merge = Callable[[DataFrame], DataFrame]

SEEN = "topic string, partition int, block long, words array<long>, bits binary"
VERSIONS = ("side int, key string, offset long, partition int, deleted boolean, timestamp timestamp, "
            "id long, name string, email string, city string")
CONTACT, ADDRESS = 0, 1


def read_stored(spark: SparkSession, root: str, schema: str, merge: Merge, before: int | None = None) -> DataFrame:
    """The merged table, as it was before micro-batch ``before`` if one is given."""
    until = 2**62 if before is None else before
    base = max((n for n in complete(spark, f"{root}/base", "v=") if n <= until), default=None)
    later = [n for n in complete(spark, f"{root}/changes", "batch_id=") if (base or 0) <= n < until]
    paths = [f"{root}/changes/batch_id={n}" for n in later] + ([] if base is None else [version_path(f"{root}/base", base)])
    if not paths:
        return spark.createDataFrame([], schema)
    table = merge(spark.read.schema(schema).parquet(*paths))
    if before is not None and len(later) >= FOLD_AFTER:
        table.write.mode("overwrite").parquet(version_path(f"{root}/base", before))
        table = spark.read.schema(schema).parquet(version_path(f"{root}/base", before))
    return table


def write_changes(df: DataFrame, root: str, batch_id: int) -> None:
    write_batch(df, f"{root}/changes", batch_id)


def read_changes(spark: SparkSession, root: str, schema: str, batch_id: int) -> DataFrame:
    """What micro-batch ``batch_id`` has written."""
    return spark.read.schema(schema).parquet(batch_path(f"{root}/changes", batch_id))


# ---- records seen: one bit each ------------------------------------------------------

WORD, BLOCK = 32, 32_768  # offsets


def _marks(records: DataFrame) -> DataFrame:
    """One row for each word of offsets in which there are records, with a bit for each of them."""
    return records.groupBy("topic", "partition", "word").agg(F.bit_or("mark").alias("mark"))


def _packed(marks: DataFrame) -> DataFrame:
    """The marks of each block of offsets in one row. Words without records take no room,
    so a log with gaps between its offsets costs a few bytes for each record at most."""
    cells = F.array_sort(F.collect_list(F.struct("word", "mark")))
    blocks = marks.groupBy("topic", "partition", F.expr(f"word DIV {BLOCK // WORD}").alias("block")).agg(cells.alias("_cells"))
    return blocks.select("topic", "partition", "block", F.col("_cells.word").alias("words"),
                         F.expr("unhex(array_join(transform(_cells, c -> lpad(hex(c.mark), 8, '0')), ''))").alias("bits"))


def _unpacked(seen: DataFrame) -> DataFrame:
    return (seen.select("topic", "partition", "bits", F.posexplode("words").alias("_at", "word"))
            .select("topic", "partition", "word", F.expr("CAST(conv(hex(substring(bits, 4 * _at + 1, 4)), 16, 10) AS LONG)").alias("mark")))


def _seen(df: DataFrame) -> DataFrame:
    return _packed(_marks(_unpacked(df)))


def _placed(records: DataFrame) -> DataFrame:
    return records.withColumns({"word": F.expr(f"offset DIV {WORD}"),
                                "mark": F.expr(f"shiftleft(1L, CAST(offset % {WORD} AS INT))")})


def unseen(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The records of a micro-batch that no earlier one had, each once.

    They are dealt out by their place in the log, which serves to find copies and to
    look up what was seen, so that no task has to sort what it reads.
    """
    place = ["topic", "partition", "word"]
    seen = _unpacked(read_stored(batch.sparkSession, root, SEEN, _seen, batch_id)).withColumnRenamed("mark", "_known")
    records = _placed(batch).repartition(*place).dropDuplicates([*place, "offset"])
    known = F.coalesce(F.col("_known").bitwiseAND(F.col("mark")) != 0, F.lit(False))
    return records.join(seen, place, "left").where(~known).drop("word", "mark", "_known")


def mark_seen(fresh: DataFrame, root: str, batch_id: int) -> None:
    """Remember the records that ``unseen`` returned."""
    write_changes(_packed(_marks(_placed(fresh.select(*RECORD_ID)))), root, batch_id)


# ---- latest contact and address of each customer ----------------------------------------

def latest_versions(df: DataFrame) -> DataFrame:
    """The newest contact and the newest address of each key, tombstones included."""
    rest = [c for c in df.columns if c not in ("side", "key")]
    newest = F.max_by(F.struct(*rest), F.struct("offset", "partition"))
    return df.groupBy("side", "key").agg(newest.alias("_v")).select("side", "key", "_v.*")


def advanced(versions: DataFrame, keys: DataFrame, root: str, batch_id: int, row_bound: int) -> DataFrame:
    """New versions of a micro-batch after the stored ones of the same ``keys`` (column ``key``).

    ``effective_time`` never goes back within a key's log. Stored versions are marked
    ``carried`` and count as earlier than everything new. A version at or below the
    offset already stored for its key is left out.
    """
    stored = read_stored(versions.sparkSession, root, VERSIONS, latest_versions, batch_id).join(keys, "key", "left_semi")
    last = stored.select("side", "key", F.struct("offset", "partition").alias("_last"))
    newer = (versions.join(last, ["side", "key"], "left")
             .where(F.col("_last").isNull() | (F.struct("offset", "partition") > F.col("_last"))).drop("_last"))
    rows = newer.withColumn("carried", F.lit(False)).unionByName(stored.withColumn("carried", F.lit(True)))
    return effective_time(rows, ["side", "key"], row_bound=row_bound)


def store_versions(timed: DataFrame, root: str, batch_id: int) -> None:
    """Store the newest of the new versions, with the time their key's log has reached."""
    new = timed.where(~F.col("carried")).withColumn("timestamp", F.col("effective_time")).drop("carried", "effective_time")
    write_changes(latest_versions(new), root, batch_id)


def timeline(timed: DataFrame, side: int) -> DataFrame:
    """One side's versions as an as-of join takes them."""
    first = F.lit("0001-01-01").cast("timestamp")
    fields = ["deleted", "id", "name", "email"] if side == CONTACT else ["deleted", "id", "city"]
    return timed.where(F.col("side") == side).select(
        "key", F.when(F.col("carried"), first).otherwise(F.col("effective_time")).alias("effective_time"),
        "partition", "offset", F.struct(*fields).alias("state"), "carried")


def current_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose latest contact and address both exist."""
    live = read_stored(spark, root, VERSIONS, latest_versions).where(~F.col("deleted"))
    return (live.where(F.col("side") == CONTACT).select("key", "id", "name", "email")
            .join(live.where(F.col("side") == ADDRESS).select("key", "city"), "key"))
