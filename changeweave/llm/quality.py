"""Quality scores from document statistics by kernel ridge regression.

Random Fourier features stand in for a Gaussian kernel over a few statistics of
each text. Every task sums the normal equations of its labelled rows, so the fit
uses all labels and only sums leave the tasks. Isotonic calibration on
predictions for rows that a fit hasn't seen turns the ridge values into
probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from changeweave.llm.common import remainder, stored, table, utf8

N_STATISTICS = 14
_KIND = np.full(256, 5)  # 0 lower, 1 upper, 2 digit, 3 blank, 4 prose mark, 5 symbol, 6 beyond ASCII
for _i, _chars in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t\r\n", b".,;:?'\"()-")):
    _KIND[list(_chars)] = _i
_KIND[128:] = 6


def statistics(raw: bytes) -> list[float]:
    """Shares and scaled lengths, each about 0 to 1, of a UTF-8 text; zeros if it is empty."""
    words = raw.split()
    if not words:
        return [0.0] * N_STATISTICS
    kinds = np.bincount(_KIND, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), 7) / len(raw)
    lines = [x for x in raw.split(b"\n") if x]
    counts = Counter(words)
    odd = sum(not w[-1:].isalnum() and w[-1] < 128 and w[-1] not in b".,;:?'\")" for w in words)
    runs = sum(a == b for a, b in zip(words, words[1:]))
    return [*kinds.tolist(), len(counts) / len(words), max(counts.values()) / len(words),
            min(1.0, len(raw) / len(words) / 20), odd / len(words), runs / len(words),
            1 - len(set(lines)) / len(lines), np.log1p(len(words)).item() / 12]


@F.pandas_udf(ArrayType(DoubleType()))
def statistics_of(raw: pd.Series) -> pd.Series:
    return raw.map(statistics)


@dataclass
class QualityModel:
    """Frequencies and phases of the features, ridge weights, and calibration knots."""
    frequency: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]

    def features(self, x: np.ndarray) -> np.ndarray:
        waves = np.sqrt(x) @ self.frequency + self.phase
        return np.c_[np.cos(waves) * np.sqrt(2 / len(self.phase)), np.ones(len(x))]

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.features(x) @ self.weights, *self.knots)


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the best rising fit to ``y`` over the sorted ``x`` (pooled neighbours)."""
    pools: list[list[float]] = []
    for a, b, w in zip(x, y, weight):
        pools.append([a * w, b * w, w])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [p + q for p, q in zip(pools[-1], last)]
    p = np.array(pools).T
    return p[0] / p[2], (p[1] + 0.5) / (p[2] + 1)


def fit_quality(labelled: DataFrame, features: int = 160, scale: float = 4.0, ridge: float = 1e-3,
                folds: int = 2, seed: int = 7) -> QualityModel:
    """Fit on all rows of (fold int, x array<double>, y 0/1), ``fold`` below ``folds``.

    Without rows every score is a half.
    """
    rng = np.random.default_rng(seed)
    model = QualityModel(rng.normal(0, scale, (N_STATISTICS, features)), rng.uniform(0, 2 * np.pi, features),
                         np.zeros(features + 1), (np.array([0.0]), np.array([0.5])))
    size = features + 2

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((folds, size, size))
        for b in batches:
            for fold, rows in b.groupby("fold"):
                z = np.c_[model.features(np.stack(rows["x"])), rows["y"]]
                total[fold] += z.T @ z
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = labelled.mapInPandas(sums, "cell int, value double").groupBy("cell").agg(F.sum("value")).toPandas()
    total = np.zeros((folds, size, size))
    total.ravel()[cells.iloc[:, 0].to_numpy(int)] = cells.iloc[:, 1]

    def solve(t: np.ndarray) -> np.ndarray:
        n = max(1.0, t[-2, -2])
        return np.linalg.solve(t[:-1, :-1] / n + ridge * np.eye(size - 1), t[:-1, -1] / n)

    if not total[:, -2, -2].any():
        return model
    model.weights = solve(total.sum(0))
    unseen = np.stack([solve(total.sum(0) - t) for t in total])

    @F.pandas_udf("double")
    def predicted(fold: pd.Series, x: pd.Series) -> pd.Series:
        z = model.features(np.stack(x)) if len(x) else np.zeros((0, size - 1))
        return pd.Series(np.einsum("ij,ij->i", z, unseen[fold.to_numpy(int)])).clip(-1, 2).round(3)

    bins = (labelled.groupBy(predicted("fold", "x").alias("at"))
            .agg(F.avg("y").alias("y"), F.count("*").alias("n")).orderBy("at").toPandas())
    model.knots = isotonic(*(bins[c].to_numpy(float) for c in ("at", "y", "n")))
    return model


def trained(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
            label: str = "quality") -> QualityModel:
    """Fit on every labelled document outside the held-out third of keys."""
    known = (labels.where(F.col(label).isNotNull() & (remainder(key, 3) != 1))
             .select(F.col(key).alias("id"), F.col(label).cast("double").alias("y")))
    described = (docs.where(remainder(key, 3) != 1)
                 .select(F.col(key).alias("id"), statistics_of(utf8(text)).alias("x")))
    rows = described.join(known, "id").select(F.pmod(F.xxhash64("id"), F.lit(2)).cast("int").alias("fold"), "x", "y")
    return fit_quality(stored(rows, "labelled-statistics"))


def quality_score(model: QualityModel, text: str = "text"):
    """Probability column that a text is of good quality; null counts as empty."""
    @F.pandas_udf("double")
    def score(raw: pd.Series) -> pd.Series:
        x = np.array([statistics(r) for r in raw]).reshape(-1, N_STATISTICS)
        return pd.Series(model.score(x))

    return score(utf8(text))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents that score ``least`` or more, with their own columns."""
    return docs.where(quality_score(trained(docs, labels)) >= least)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learnt from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = trained(docs, table(spark, data_dir, "labels"))
    return (docs.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
