"""Hard negatives for embedding training, found with one-bit codes.

Every vector is rotated at random and reduced to the signs of its components. How
well these signs stand for it (its alignment with them) is stored beside them.
With popcounts of an anchor's bit planes against the signs, this gives an estimate
of the inner product, and by the Cauchy-Schwarz inequality a bound on what the
estimate leaves out. A row is scored in whole numbers only if its interval reaches
the best scores found so far, so the result is exact.

Anchors are taken in blocks of bounded size; each block meets all rows where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeweave.llm.common import stored

SCALE = 256  # components are scored as floor(SCALE * x)
LARGEST = 2**27  # larger ones count as this, so that scores fit into a long
ANCHORS = 50_000  # anchors sent to the tasks at once
PLANES = 6  # bits of an anchor's component in an estimate
PAIRS = 4_000_000  # estimates made at a time in a task


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, always the same for a size."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    b = np.packbits(bits, axis=-1)
    return np.pad(b, [(0, 0)] * (b.ndim - 1) + [(0, -b.shape[-1] % 8)]).view(np.uint64)


def encoded(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sign words, length, alignment of the vector with its signs) for each row."""
    turned, length = vectors @ turn, np.linalg.norm(vectors, axis=1)
    alignment = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-9) / np.sqrt(vectors.shape[1])
    return packed(turned > 0), length, np.minimum(alignment, 1.0)


def intervals(anchors: np.ndarray, turn: np.ndarray, codes: np.ndarray, length: np.ndarray,
              alignment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the inner products of all anchors (rows) with all vectors (columns)."""
    size = anchors.shape[1]
    turned, own = anchors @ turn, np.linalg.norm(anchors, axis=1)[:, None]
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum(turned.max(axis=1, keepdims=True) - low, 1e-9) / (2**PLANES - 1)
    level = np.rint((turned - low) / step)
    lost = np.linalg.norm(turned - low - step * level, axis=1)[:, None]
    total = np.zeros((len(anchors), len(codes)))
    for p in range(PLANES):
        plane = packed(level.astype(np.int64) >> p & 1)
        for w in range(codes.shape[1]):
            total += np.bitwise_count(plane[:, w, None] & codes[:, w]) * float(2**p)
    ones = np.bitwise_count(codes).sum(axis=1)
    along = (2 * (low * ones + step * total) - (low * size + step * level.sum(axis=1, keepdims=True))) / np.sqrt(size)
    across = np.sqrt(np.maximum(own**2 - np.maximum(np.abs(along) - lost, 0)**2, 0))
    middle = along * alignment * length
    reach = (alignment * lost + np.sqrt(1 - alignment**2) * across + 1e-6 * own) * length + 1e-6
    return middle - reach, middle + reach


def scores(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; as doubles, which is faster, while they hold them."""
    if np.abs(vectors).max(initial=0) * float(np.abs(anchor).max(initial=0)) * len(anchor) < 2**53:
        return (vectors.astype(float) @ anchor.astype(float)).astype(np.int64)
    return vectors @ anchor


def _codes(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        for b in batches:
            v = np.zeros((len(b), size), np.int64)
            lengths = b["v"].value_lengths().to_numpy()
            v[np.arange(size) < lengths[:, None]] = np.clip(
                np.floor(SCALE * b["v"].flatten().to_numpy().astype(float)), -LARGEST, LARGEST)
            code, length, alignment = encoded(v.astype(float), turn)
            yield pa.RecordBatch.from_arrays([
                b["id"], b["label"], pa.array([x.tobytes() for x in v], pa.binary()),
                pa.array([x.tobytes() for x in code], pa.binary()), pa.array(length), pa.array(alignment)],
                ["id", "label", "v", "code", "length", "alignment"])

    return run


def _matrix(column: pa.Array, dtype: type, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(rows, -1)


def _search(ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, ranges: list[list[tuple[int, int]]],
            same: bool, k: int):
    """The task: for each anchor and each of its ranges (lowest and highest score), the ``k`` best
    of its rows with the same label, or with another one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn, none = rotation(anchors.shape[1]), np.array([], np.int64)
        top = [[(none, none)] * len(r) for r in ranges]
        for b in batches:
            other, label = b["id"].to_numpy(), b["label"].to_numpy()
            v, code = _matrix(b["v"], np.int64, len(b)), _matrix(b["code"], np.uint64, len(b))
            length, alignment = b["length"].to_numpy(), b["alignment"].to_numpy()
            some = max(1, PAIRS // max(1, len(b)))
            for start in range(0, len(ids), some):
                lower, upper = intervals(anchors[start:start + some].astype(float), turn, code, length, alignment)
                for i, lo, hi in zip(range(start, len(ids)), lower, upper):
                    bars = [max(least, s[-1] if len(s) == k else least) for (least, _), (_, s) in zip(ranges[i], top[i])]
                    if not bars:
                        continue
                    fits = ((label == labels[i]) == same) & (other != ids[i]) & (hi >= min(bars))
                    fits = np.nonzero(fits & (lo <= max(most for _, most in ranges[i])))[0]
                    score = scores(v[fits], anchors[i])
                    for j, (_, most) in enumerate(ranges[i]):
                        good = (score >= bars[j]) & (score <= most)
                        doc = np.concatenate([top[i][j][0], other[fits[good]]])
                        val = np.concatenate([top[i][j][1], score[good]])
                        first = np.lexsort((doc, -val))[:k]
                        top[i][j] = doc[first], val[first]
        found = [(i, j, d, s) for i, t in enumerate(top) for j, (doc, val) in enumerate(t) for d, s in zip(doc, val)]
        columns = np.array(found, np.int64).reshape(-1, 4)
        yield pa.RecordBatch.from_arrays([pa.array(columns[:, c]) for c in range(4)], ["anchor", "slot", "id", "score"])

    return run


def _best(codes: DataFrame, k: int, *task) -> DataFrame:
    found = codes.mapInArrow(_search(*task, k), "anchor long, slot long, id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    The rows where ``anchor`` holds are anchors. An anchor's positives are the rows of
    its label with the highest scores. For each, the best ``negatives`` rows of other
    labels are returned whose score is ``least`` to ``most`` percent of the positive's.
    Equal scores are ranked by key. Rows take no part if key, label, vector or any
    component is null or a component is not finite. Shorter vectors are filled up with
    zeros, rows that repeat an anchor's key are never its partners, and an empty
    table gives no rows. Other columns are ignored.
    """
    x = F.col(vector)
    whole = ~F.exists(x, lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & x.isNotNull() & whole)
    size = rows.agg(F.max(F.size(x))).first()[0] or 1
    codes = stored(rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), x.cast("array<double>").alias("v"))
                   .mapInArrow(_codes(size), "id long, label long, v binary, code binary, length double, alignment double"), "codes")
    chosen = stored(rows.where(anchor).select(F.col(key).cast("long").alias("id")).distinct(), "anchors")
    blocks = chosen.count() // ANCHORS + 1
    parts = []
    for block in range(blocks):
        own = codes.join(chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block), "id", "left_semi")
        taken = own.dropDuplicates(["id"]).select("id", "label", "v").toArrow().combine_chunks()
        ids, labels = taken["id"].to_numpy(), taken["label"].to_numpy()
        matrix = _matrix(taken["v"], np.int64, len(ids)) if len(ids) else np.zeros((0, size), np.int64)
        every = [[(-2**62, 2**62)]] * len(ids)
        near: list[list[tuple[int, int]]] = [[] for _ in ids]
        for r in _best(codes, positives, ids, labels, matrix, every, True).orderBy("anchor", "rank").collect():
            near[r["anchor"]].append((r["id"], r["score"]))
        ranges = [[(-(-least * s // 100), most * s // 100) for _, s in p] for p in near]
        names = [(i, j, int(ids[i]), d, s) for i, p in enumerate(near) for j, (d, s) in enumerate(p)]
        names = vectors.sparkSession.createDataFrame(names, "anchor long, slot long, anchor_id long, positive_id long, positive_score long")
        parts.append(_best(codes, negatives, ids, labels, matrix, ranges, False).join(names, ["anchor", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    for more in parts[1:]:
        parts[0] = parts[0].union(more)
    return parts[0]
