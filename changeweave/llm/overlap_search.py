"""Documents with overlapping word shingles, found in inverted lists (DivideSkip).

Two sets with a Jaccard similarity of at least ``SHARE`` percent have at least
that share of the larger one in common. So a document has a partner only if
enough of its shingles occur elsewhere, and partners can be looked up in the
inverted lists of its shingles: those that occur in enough lists are kept.

1. Every document puts its smallest shingle hashes forward. Partners have a
   known number of those in common; documents without so many drop out.
2. The others count in how many documents each shingle occurs. Shingles of one
   document only can't be shared; those left are ordered from rare to frequent.
3. Each document is compared with the first one in each list of its rarest
   shingles. This joins most of a group of near copies, however large it is,
   with one comparison for each member and list.
4. What may still be linked across groups is searched: documents are dealt into
   blocks of bounded size, and those of the smaller group go to each block
   where one of their rarest shingles occurs. There the short lists are merged
   on a heap and the long ones probed by binary search.

Pairs within a group that is already connected are never formed.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeweave.llm.common import stored, table, utf8
from changeweave.llm.simhash import components

SHARE = 85  # least Jaccard similarity of linked sets, in percent
FORWARD = 7  # shingles put forward beyond those that a partner may lack, in percent
ROWS = 500  # documents whose sets a task holds at a time
BLOCK_SHINGLES = 500_000  # about so many shingles in a searched block
GROUP = 1_000  # larger groups are spread over several blocks
QUERIES = 20_000  # at most about so many documents look a block up in one task
PART_BITS = 32_768  # bits that ``bitmap_construct_agg`` keeps in one row
FILTER_PARTS = 8_192  # rows of a filter at most, 4 KB each


def needed(n):
    """Shingles that a set of ``n`` has in common with any partner, at least."""
    return -(-SHARE * n // 100)


_NEEDED = f"CAST(({SHARE} * n + 99) DIV 100 AS INT)"


def shingle_set(raw: bytes, words: int) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct word shingles of a UTF-8 text."""
    w = raw.lower().split()
    parts = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)] if w else []
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64).view(np.int64))


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """(rows, their shingle sets, the sets' own hashes), for some rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            rows = batch.slice(start, ROWS)
            sets = [shingle_set(x, words) for x in rows["text"].to_pylist()]
            yield rows, sets, np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)


def _marked(words: int):
    """The task: each row with its set's hash and size, and the shingle hashes it puts forward."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets, f in _sets(batches, words):
            forward = [s[:len(s) - needed(len(s)) + -(-len(s) * FORWARD // 100)] for s in sets]
            ends = np.cumsum([0, *map(len, forward)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows["id"], rows["t"], pa.array(f), pa.array([len(s) for s in sets], pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(forward)))], ["id", "t", "f", "n", "h"])

    return run


def _members(words: int):
    """The task: a row (f, x) for each shingle hash of each set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets, f in _sets(batches, words):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(f, [len(s) for s in sets])), pa.array(np.concatenate(sets))], ["f", "x"])

    return run


def merge_skip(lists: list[list[int]], least: int) -> Iterator[tuple[int, int]]:
    """(value, lists that hold it) for each value in at least ``least`` ascending lists.

    When too few lists stand at the smallest value, as many more as could make
    up the number are moved on together, past everything that can't reach it.
    """
    heap = [(x[0], i, 0) for i, x in enumerate(lists)]
    heapify(heap)
    while len(heap) >= least:
        value, taken = heap[0][0], []
        while heap and heap[0][0] == value:
            taken.append(heappop(heap))
        if len(taken) >= least:
            yield value, len(taken)
            goal = value + 1
        else:
            while heap and len(taken) < least - 1:
                taken.append(heappop(heap))
            if not heap:
                return
            goal = heap[0][0]
        for _, i, at in taken:
            at = bisect_left(lists[i], goal, at)
            if at < len(lists[i]):
                heappush(heap, (lists[i][at], i, at))


def occurrences(lists: list[np.ndarray], least: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` values (a mask) in at least ``least`` ascending lists, and in how many each is.

    Short lists are merged on a heap; what they leave possible is probed in the long
    ones. All values are probed together, which is cheap, so most lists count as long.
    """
    lists = sorted(lists, key=len)
    n_long = min(least - 1, int(least / (0.001 * math.log2(len(lists[-1]) + 1) + 1))) if lists else 0
    short, long = lists[:max(0, len(lists) - n_long)], lists[max(0, len(lists) - n_long):]
    found = np.array(list(merge_skip([x.tolist() for x in short], least - n_long)), np.int64).reshape(-1, 2)
    found = found[wanted[found[:, 0]]]
    values, counts = found[:, 0], found[:, 1]
    for left, x in zip(range(len(long), 0, -1), long):
        possible = counts + left >= least
        values, counts = values[possible], counts[possible]
        if not len(values):
            break
        counts += x[np.minimum(np.searchsorted(x, values), len(x) - 1)] == values
    return values[counts >= least], counts[counts >= least]


def _search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """One link (u, v) from each query to each larger group that has a partner of it in the block."""
    hashes = np.concatenate([*block["h"], np.array([], np.int64)])
    order = np.argsort(hashes, kind="stable")
    known, starts = np.unique(hashes[order], return_index=True)
    holders = np.split(np.repeat(np.arange(len(block)), block["h"].map(len))[order], starts[1:])
    f, n, group, size = (block[c].to_numpy() for c in ("f", "n", "c", "s"))
    links = []
    for q in queries.itertuples(index=False):
        i = np.minimum(np.searchsorted(known, q.h), len(known) - 1)
        own = [holders[j] for j in i[known[i] == q.h]]
        larger = (size > q.s) | (size == q.s) & (group > q.c)
        at, common = occurrences(own, needed(q.n), larger)
        at = at[100 * common >= SHARE * (q.n + n[at] - common)]
        links += [(q.f, f[i]) for i in at[np.unique(group[at], return_index=True)[1]]]
    return pd.DataFrame(links, columns=["u", "v"], dtype="int64")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (u, v) whose sets are similar enough."""
    u = sets.select(F.col("f").alias("u"), F.col("n").alias("nu"), F.col("h").alias("hu"))
    v = sets.select(F.col("f").alias("v"), F.col("n").alias("nv"), F.col("h").alias("hv"))
    both = pairs.join(u, "u").join(v, "v").withColumn("k", F.size(F.array_intersect("hu", "hv")))
    return both.where(f"100 * k >= {SHARE} * (nu + nv - k)").select("u", "v")


def _shared(rows: DataFrame) -> DataFrame:
    """(f, x, df): the rows whose hash ``x`` occurs in several sets, with the number of rows that have it.

    One shuffle of two numbers a row serves both to count and to look up. A very common
    hash gathers in one task, which reads it as a stream and spills what it can't hold.
    """
    same = Window.partitionBy("x")
    return (rows.select("f", "x", F.count("*").over(same).alias("df"), F.min("f").over(same).alias("a"),
                        F.max("f").over(same).alias("b")).where("a != b").select("f", "x", "df"))


def _passed(rows: DataFrame, chosen: DataFrame, *on: str) -> DataFrame:
    """All ``rows`` whose columns ``on`` occur in ``chosen``, and about one in 400 of the others.

    A Bloom filter with two bytes for each chosen row, 32 MB at most, is sent to every
    task, so the rows themselves, with their texts, stay where they are read. Beyond
    that size it lets more of the others through.
    """
    parts = min(FILTER_PARTS, 1 + 16 * chosen.count() // PART_BITS)
    part = F.pmod(F.xxhash64(*on), F.lit(parts)).alias("_part")
    places = F.array(*(F.pmod(F.xxhash64(*on, F.lit(i)), F.lit(PART_BITS)) for i in range(4)))
    bits = chosen.select(part, F.explode(places).alias("at")).groupBy("_part").agg(F.bitmap_construct_agg("at").alias("_bits"))
    byte = lambda at: F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.select("*", part).join(F.broadcast(bits), "_part")
            .where(F.forall(places, lambda at: F.getbit(byte(at), (at % 8).cast("int")) == 1)).drop("_part", "_bits"))


def _ranked(docs: DataFrame, marked: DataFrame, words: int) -> DataFrame:
    """(f, n, h) of the sets that may have a partner; ``h``: their shared hashes, rare ones first."""
    met = _shared(marked.select("f", F.explode("h").alias("x"))).groupBy("f").agg(F.count("*").alias("met"))
    # A partner may be smaller and put fewer forward, so its share of the needed ones counts.
    # Copies of a set count several times here, which keeps some sets too many.
    chosen = stored(marked.join(met, "f").where(f"100 * met >= {FORWARD} * {_NEEDED}")
                    .groupBy("f", "n").agg(F.min(F.struct("t", "id")).alias("r")).select("f", "n", "r.*"), "likely")
    # Some other texts may pass as well: their shingles count, but they are not among the chosen sets below.
    texts = _passed(docs.withColumn("t", F.xxhash64("text")), chosen, "t", "id")
    ranked = _shared(texts.select(utf8("text").alias("text")).mapInArrow(_members(words), "f long, x long")).groupBy("f").agg(F.array_sort(F.collect_set(F.struct("df", "x"))).alias("h"))
    return stored(ranked.join(chosen.select("f", "n"), "f").where(f"size(h) >= {_NEEDED}")
                  .select("f", "n", F.col("h.x").alias("h")), "shared-shingles")


def _searched(sets: DataFrame, lists: DataFrame, roots: DataFrame) -> DataFrame:
    """Links (u, v) between sets of different groups, by looking them up in blocks.

    Who looks up where is settled on narrow rows; the sets then travel once. A group
    shares a block unless it is too large for one.
    """
    grouped = sets.select("f").join(roots.withColumnsRenamed({"u": "f", "v": "c"}), "f", "left").withColumn("c", F.coalesce("c", "f"))
    blocks = max(1, (sets.agg(F.sum(F.size("h"))).first()[0] or 0) // BLOCK_SHINGLES)
    piece = F.pmod(F.xxhash64("f"), F.ceil(F.col("s") / GROUP))
    grouped = stored(grouped.join(grouped.groupBy("c").agg(F.count("*").alias("s")), "c")
                     .select("f", "c", "s", F.pmod(F.xxhash64("c", piece), F.lit(blocks)).cast("int").alias("b")), "groups")
    placed = lists.join(grouped.select("f", "b", F.struct("s", "c").alias("r")), "f")
    there = placed.groupBy("x", "b").agg(F.max("r").alias("top"))
    lowest = placed.groupBy("x").agg(F.min("r").alias("least"))
    sent = stored(placed.select("x", "f", "r").join(there, "x").where("r < top").select("f", "b").distinct(), "lookups")
    # Only sets with a smaller group in one of their lists can be found.
    wanted = stored(placed.join(lowest, "x").where("least < r").select("f").distinct(), "wanted")
    parts = sent.groupBy("b").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("parts"))
    queries = stored(sent.join(parts, "b").select("f", F.col("b").alias("at"), F.pmod(F.xxhash64("f", F.lit(1)), "parts").cast("int").alias("part"))
                     .join(grouped.drop("b"), "f"), "queries")
    index = stored(grouped.join(wanted, "f").join(parts, "b")
                   .select("f", F.col("b").alias("at"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "c", "s"), "index")
    whole = [side.join(sets.select(*[F.col(c).alias(c) for c in ("f", "n", "h")]), "f").groupBy("at", "part") for side in (index, queries)]
    return whole[0].cogroup(whole[1]).applyInPandas(_search, "u long, v long")


def overlapping(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4) -> DataFrame:
    """(key, n_shingles, component_id): one row per document.

    ``component_id`` is the smallest key among all documents that can be reached
    over pairs of sets with a Jaccard similarity of at least 85 %. Texts without
    words are linked with nothing. Repeated rows stay repeated and share a
    component; null keys stay and are never the smallest; other columns are
    ignored; an empty table gives no rows. Shingles count as equal when their
    64-bit hashes are.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    marked = stored(docs.select("id", F.xxhash64("text").alias("t"), utf8("text").alias("text"))
                    .mapInArrow(_marked(words), f"id {docs.schema['id'].dataType.simpleString()}, t long, f long, n int, h array<long>"),
                    "shingles")
    sets = _ranked(docs, marked.where("n > 0"), words)
    lists = stored(sets.select("f", F.explode(F.slice("h", 1, F.size("h") - F.expr(_NEEDED) + 1)).alias("x")), "rare-lists")
    heads = lists.groupBy("x").agg(F.min("f").alias("v"))
    pairs = stored(lists.join(heads, "x").where("f != v").select(F.col("f").alias("u"), "v").distinct(), "pairs")
    near = stored(_compared(pairs, sets), "links")
    far = _searched(sets, lists, components(near))
    roots = components(near.union(far).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))
    rooted = marked.join(roots.withColumnsRenamed({"u": "f", "v": "root"}), "f", "left").withColumn("root", F.coalesce("root", "f"))
    least = rooted.where("n > 0").groupBy("root").agg(F.min("id").alias("component_id"))
    return rooted.join(least, "root", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def document_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles overlap by at least 85 %."""
    return overlapping(table(spark, data_dir, "documents"))
