"""The best documents for each benchmark item, from impact-sorted lists (NRA).

A term's list holds the documents with that term, those where it counts most
first. The lists of an item are read from the top, in step. What a document has
got so far is a lower bound of its score; with the impacts that the lists stand
at, for terms not seen in it yet, it is an upper bound too. Reading goes on until
every document that could be among the best has its exact score.

Each task keeps lists of its own documents only and remembers the best of them
across batches, so no list is ever shuffled or held whole. Items are taken in
blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeweave.llm.common import stored, table, utf8

ITEM_BYTES = 8_000_000  # about so many bytes of item texts are sent to the tasks at once
LENGTH_SHARE = 75  # percent of a term's damping that depends on the document's length
UNIT = 1_000_000_000  # impact of a term that occurs without end
LAST = 2**63 - 1  # stands for a null key, so that it comes last among equals

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(raw: bytes) -> list[bytes]:
    """ASCII letters (in lower case), digits and all other characters beyond ASCII make up terms."""
    return raw.translate(_LETTERS).split()


def best(lists: list[tuple[np.ndarray, np.ndarray]], docs: int, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(documents, exact scores) of all that may be among the ``k`` best with at least ``floor``.

    Each list is (document numbers below ``docs``, impacts in falling order).
    """
    lower = np.zeros(docs, np.int64)
    unseen = np.ones((docs, len(lists)), bool)
    at, depth = 0, 64
    while True:
        for i, (who, impact) in enumerate(lists):
            lower[who[at:at + depth]] += impact[at:at + depth]
            unseen[who[at:at + depth], i] = False
        at, depth = at + depth, 2 * depth
        ahead = np.array([impact[at] if at < len(impact) else 0 for _, impact in lists], np.int64)
        bar = max(floor, np.partition(lower, docs - k)[docs - k] if docs > k else 0)
        hope = np.nonzero(lower + ahead.sum() >= bar)[0]
        rest = unseen[hope] @ ahead
        hope, rest = hope[lower[hope] + rest >= bar], rest[lower[hope] + rest >= bar]
        if not rest.any():
            return hope, lower[hope]


def _postings(vocabulary: dict[bytes, int]):
    @F.pandas_udf("n long, term array<int>, tf array<long>")
    def of(raw: pd.Series) -> pd.DataFrame:
        rows = []
        for x in raw:
            words = terms(x)
            counts = Counter(map(vocabulary.get, words))
            counts.pop(None, None)
            rows.append((len(words), list(counts), list(counts.values())))
        return pd.DataFrame(rows, columns=["n", "term", "tf"])

    return of


def _search(items: list[Counter], weights: np.ndarray, documents: int, length: int, k: int):
    """The task: (item, doc, score) of the best documents of its batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.array([], np.int64), np.array([], np.int64))] * len(items)
        for b in batches:
            ids, n = b["id"].to_numpy(), b["n"].to_numpy()
            damping = 100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // max(1, length)
            who = np.repeat(np.arange(len(ids)), b["term"].value_lengths().to_numpy())
            term, tf = b["term"].flatten().to_numpy(), b["tf"].flatten().to_numpy()
            impact = weights[term] * (UNIT * tf // (1000 * tf + 8 * damping[who]))
            order = np.lexsort((-impact, term))
            who, impact = who[order], impact[order]
            ends = np.searchsorted(term[order], np.arange(len(weights) + 1))
            for i, item in enumerate(items):
                lists = [(who[ends[t]:ends[t + 1]], times * impact[ends[t]:ends[t + 1]]) for t, times in item.items()]
                old_ids, old = top[i]
                found, scores = best(lists, len(ids), k, old[-1] if len(old) == k else 1)
                doc, score = np.concatenate([old_ids, ids[found]]), np.concatenate([old, scores])
                first = np.lexsort((doc, -score))[:k]
                top[i] = doc[first], score[first]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(items), dtype=np.int32), [len(d) for d, _ in top])),
            pa.array(np.concatenate([np.array([], np.int64), *(d for d, _ in top)])),
            pa.array(np.concatenate([np.array([], np.int64), *(s for _, s in top)]))], ["item", "doc", "score"])

    return run


def _ranked(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    rows = items.collect()
    counted = [Counter(terms((r["text"] or "").encode())) for r in rows]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*counted)))}
    kept = stored(docs.select("id", _postings(vocabulary)(utf8("text")).alias("p")).select("id", "p.*"), "postings")
    documents, length = kept.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for t, df in kept.select(F.explode("term").alias("t")).groupBy("t").count().collect():
        weights[t] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    numbered = [Counter({vocabulary[t]: c for t, c in item.items()}) for item in counted]
    found = kept.mapInArrow(_search(numbered, weights, documents, length, k), "item int, doc long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    names = docs.sparkSession.createDataFrame([(i, r["item"]) for i, r in enumerate(rows)], f"item int, name {items.schema['item'].dataType.simpleString()}")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(names, "item")
            .select("name", "rank", F.nullif("doc", F.lit(LAST)).alias("doc"), "score"))


def search(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
           item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_key, rank, key, score): the ``k`` best documents with a score above 0 for each item.

    Equal scores are ranked by ascending key, null last. Null and empty texts
    match nothing. Equal items count once, other items that share a key are ranked
    each by itself; repeated documents stay repeated. Other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col(key), F.lit(LAST)).alias("id"), F.col(text).alias("text"))
    items = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    found = [_ranked(docs, items.where(block == i), k) for i in range(blocks)]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0].select(F.col("name").alias(item_key), "rank", F.col("doc").alias(key), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
