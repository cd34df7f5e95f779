"""Cut documents into shards whose largest is as small as possible.

Equal texts stay together: a document belongs to one of a fixed number of atomic
groups by the hash of its text. The groups' sizes, a bounded list, are laid out
in order; the smallest capacity at which greedy filling needs no more than the
wanted shards is found by binary search, and the order is cut there.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeweave.llm.common import packed, table, unpacked


def fits(total: list[int], capacity: int, shards: int) -> list[int] | None:
    """Greedy cuts, filled from the end: the earliest place at which each shard may end.

    ``total`` are running sums from 0. None if ``shards`` shards don't suffice.
    """
    ends = [len(total) - 1]
    while len(ends) <= shards:
        ends.append(bisect_left(total, total[ends[-1]] - capacity))
    return ends[-2::-1] if ends[-1] == 0 else None


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """End positions of ``shards`` contiguous parts of ``sizes`` with the least possible maximum.

    Within that maximum each part takes its even share of what is left.
    """
    total = [0, *accumulate(sizes)]
    low, high = max(sizes, default=0), total[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(total, middle, shards) else (middle + 1, high)
    cuts, at = [], 0
    for k, earliest in enumerate(fits(total, low, shards)):
        share = total[at] + (total[-1] - total[at]) / (shards - k)
        near = bisect_left(total, share)
        if near and near > at + 1 and share - total[near - 1] < total[min(near, len(sizes))] - share:
            near -= 1
        latest = bisect_right(total, total[at] + low) - 1
        at = max(earliest, min(near, latest))
        cuts.append(at)
    return cuts


def sharded(docs: DataFrame, shards: int = 24, key: str = "doc_id", text: str = "text",
            groups: int = 65_536, lanes: int = 1_024) -> DataFrame:
    """Add size, text_crc32, shard (from 0) and slot (gapless from 0 within the shard).

    Size is the text's UTF-8 bytes plus 8; null texts count as empty. Columns of
    these names are replaced, others kept. Repeated rows each get a slot, keys may
    be null; an empty table stays empty. Groups larger than an even share come
    first in the order, so the rest is spread evenly over the remaining shards.

    Slots are counted in ``lanes`` lanes per shard, so no task numbers a whole
    shard. Only sizes of groups and counts of lanes leave the tasks; neither
    grows with the table.
    """
    whole = F.coalesce(F.col(text), F.lit("")).cast("string")
    names = docs.columns
    docs = packed(docs, F.col(key).alias("_key"), (F.octet_length(whole).cast("long") + 8).alias("size"),
                  F.crc32(whole.cast("binary")).alias("text_crc32"),
                  F.pmod(F.xxhash64(whole), F.lit(groups)).cast("int").alias("_group"))
    sizes = dict(docs.groupBy("_group").agg(F.sum("size")).collect())
    even = sum(sizes.values()) / shards
    large = sorted(g for g, n in sizes.items() if n > even)
    order = large + sorted(g for g in sizes if sizes[g] <= even)
    ends = minimax_cuts([sizes[g] for g in order], shards)
    shard_of = {g: bisect_right(ends, i) for i, g in enumerate(order)}
    shard, firsts = F.lit(0), {}
    for g in order[len(large):]:
        firsts.setdefault(shard_of[g], g)
    for s, g in sorted(firsts.items()):
        shard = F.when(F.col("_group") >= g, s).otherwise(shard) if s else shard
    for g in large:
        shard = F.when(F.col("_group") == g, shard_of[g]).otherwise(shard)
    docs = (docs.withColumn("shard", shard)
            .withColumn("_lane", F.pmod(F.xxhash64("_key", "text_crc32", "size"), F.lit(lanes)).cast("int")))
    counts = docs.groupBy("shard", "_lane").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "_lane", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    in_lane = Window.partitionBy("shard", "_lane").orderBy("_key", "text_crc32")
    numbered = (docs.withColumn("_nth", F.row_number().over(in_lane) - 1)
                .join(F.broadcast(first), ["shard", "_lane"])
                .withColumn("slot", F.col("_first") + F.col("_nth")))
    return unpacked(numbered, names, "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, equal texts together."""
    return sharded(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
