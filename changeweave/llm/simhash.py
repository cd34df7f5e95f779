"""SimHash near-duplicates found by meeting in the middle.

Two fingerprints at most ``d`` bits apart have a value between them that is at
most ``d / 2`` bits from each. Every distinct fingerprint therefore emits all
values within ``d / 2`` bits of itself, and those that share a value meet after
one shuffle. No band is chosen, so no link is missed and no large group of
unrelated fingerprints arises: a meeting holds at most one fingerprint per
emitted flip.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeweave.llm.common import stored, table, utf8


def simhash(raw: bytes, words: int) -> int:
    """Signed 64-bit SimHash of the word shingles of a UTF-8 text; 0 without words."""
    w = raw.lower().split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    digests = b"".join([xxhash.xxh64_digest(s, 42) for s in shingles])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    ones = bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big", signed=True)


def fingerprinted(docs: DataFrame, text: str = "text", words: int = 3,
                  out: str = "fingerprint") -> DataFrame:
    """Add the SimHash of each whole text as a long (null text: as empty, 0)."""
    @F.pandas_udf("long")
    def of(raw: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, words) for x in raw], dtype="int64")

    return docs.withColumn(out, of(utf8(text)))


def links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges (u, v), v < u, that connect all fingerprints within ``max_distance`` bits.

    ``fingerprints`` has one distinct long column ``f``. Those that meet at a
    value are all within the distance of each other, so each is linked to the
    smallest of them only; the connected groups are those of all pairs.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    flips = [sum(1 << i for i in c) for n in range(max_distance // 2 + 1)
             for c in combinations(range(64), n)]
    signed = [x - (1 << 64) if x >> 63 else x for x in flips]
    meet = fingerprints.select("f", F.explode(F.array(*(F.lit(x) for x in signed))).alias("x"))
    return (meet.select("f", F.col("f").bitwiseXOR(F.col("x")).alias("at"))
            .select(F.col("f").alias("u"), F.min("f").over(Window.partitionBy("at")).alias("v"))
            .where("v < u").distinct()
            .where(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_distance))


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("u != v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(u, v): every vertex but the smallest of each connected group, with that smallest one.

    Alternates two steps until nothing changes: hang each vertex's larger
    neighbours, then its smaller ones, below the least neighbour. Each step is a
    grouped minimum and a join, so a vertex with very many neighbours is summed
    before the shuffle and split by the join. Edges are written after each pass.
    """
    edges, before = stored(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges
        before = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = _tidy(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        small = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
        edges = stored(_tidy(small), "links")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    words: int = 3, max_distance: int = 2) -> DataFrame:
    """(key, fingerprint, component_id): one row per document.

    ``component_id`` is the smallest key among all documents that can be reached
    over fingerprints at most ``max_distance`` bits apart. Null and empty texts
    have fingerprint zero and are linked like any other. Repeated rows stay
    repeated; other columns are ignored; an empty table gives no rows.
    """
    marked = stored(fingerprinted(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), words=words)
                    .select("id", F.col("fingerprint").alias("f")), "fingerprints")
    distinct = marked.groupBy("f").agg(F.min("id").alias("first"))
    roots = components(links(distinct.select("f"), max_distance)).select(F.col("u").alias("f"), F.col("v").alias("root"))
    rooted = distinct.join(roots, "f", "left").withColumn("root", F.coalesce("root", "f"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("f", "component_id")
    return marked.join(named, "f").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the document with the smallest key of every near-duplicate group, all columns.

    Of rows that repeat a key, each stays if its key does; a null key stays.
    """
    groups = near_duplicates(docs, key, text)
    later = groups.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(later, key, "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    return near_duplicates(table(spark, data_dir, "documents"))
