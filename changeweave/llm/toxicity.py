"""Toxicity scores with a subsequence string kernel.

The kernel compares a word with a short string by the letter sequences they share
in order, gaps allowed at a discount, so an insult with inserted characters stays
close to itself. A few landmark strings, taken from labelled texts, stand in for
all training texts (Nystroem): a text is described by how near its words are to
each landmark on average, whitened by the landmarks' own kernel matrix, and a
linear support vector machine learns from these.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeweave.llm.common import remainder, sample, table, utf8

LENGTH = 4      # letters of a compared subsequence; the start of a word counts as one
DECAY = 0.6     # factor for each letter skipped
_LONGEST = 24   # a longer word is compared in overlapping pieces of this many bytes
_START = b"\x01"
_USUAL = 0.01   # share of near words at which a text counts as half full of them
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def words_of(raw: bytes) -> set[bytes]:
    """Distinct lower-cased words of a UTF-8 text after a start mark, without punctuation, also inside words."""
    found = {_START + w for w in raw.decode("utf-8", "replace").lower().encode().translate(None, _MARKS).split()}
    long = [w for w in found if len(w) > _LONGEST]
    for w in long:
        found.remove(w)
        found.update(w[i:i + _LONGEST] for i in range(0, len(w) - _LONGEST // 2, _LONGEST // 2))
    return found


def _letters(words: list[bytes]) -> np.ndarray:
    """Bytes of the words as rows padded with zeros."""
    width = max(map(len, words), default=1)
    return np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)


def common_length(letters: np.ndarray, mark: bytes) -> np.ndarray:
    """Longest common subsequence of each row with a string of under 64 bytes (one bit per byte)."""
    at = np.zeros(256, np.uint64)
    for i, c in enumerate(mark):
        at[c] |= np.uint64(1 << i)
    open_ = np.full(len(letters), 2 ** 64 - 1, np.uint64)
    for column in letters.T:
        hit = open_ & at[column]
        open_ = (open_ + hit) | (open_ - hit)
    return np.bitwise_count(~open_ & np.uint64((1 << len(mark)) - 1))


def subsequence_kernel(letters: np.ndarray, mark: bytes) -> np.ndarray:
    """Sum over common subsequences of LENGTH letters of DECAY to the letters skipped in both."""
    n, m = len(letters), len(mark)
    ends = np.zeros((LENGTH, m, n), np.float32)  # discounted sums of sequences that may go on, by length and place in mark
    total = np.zeros(n, np.float32)
    for column in letters.T:
        new = ends * np.float32(DECAY)
        same = [column == c for c in mark]
        for length in range(LENGTH):
            before = np.zeros(n, np.float32)
            for j in range(m):
                ended = same[j] * (np.float32(1) if length == 0 else before)
                if length == LENGTH - 1:
                    total += ended
                else:
                    new[length, j] += ended
                before = before * np.float32(DECAY) + (ends[length - 1, j] if length else 0)
        ends = new
    return total


@dataclass
class ToxicityModel:
    landmarks: list[bytes]
    whiten: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))
    slope: tuple[float, float] = (0.0, -2.0)
    cache: dict = field(default_factory=dict)

    def nearness(self, words: list[bytes]) -> np.ndarray:
        """Kernel of each word with each landmark, relative to the landmark's with itself, at most 1."""
        out = np.zeros((len(words), len(self.landmarks)), np.float32)
        letters = _letters(words)
        for j, mark in enumerate(self.landmarks):
            near = np.flatnonzero(common_length(letters, mark) >= LENGTH)
            if len(near):
                own = subsequence_kernel(_letters([mark]), mark)
                out[near, j] = np.minimum(1, subsequence_kernel(letters[near], mark) / own)
        return out

    def describe(self, raws) -> np.ndarray:
        """For each text the share of its distinct words near each landmark, on a scale from 0 to 1."""
        texts = [words_of(r) for r in raws]
        if len(self.cache) > 1_000_000:
            self.cache.clear()
        new = sorted(set().union(*texts).difference(self.cache), key=len)
        for i in range(0, len(new), 20_000):
            some = new[i:i + 20_000]
            near = self.nearness(some) ** 3
            told = near.any(axis=1)
            self.cache.update((w, near[k].copy() if told[k] else None) for k, w in enumerate(some))
        get, zero = self.cache.get, np.zeros(len(self.landmarks), np.float32)
        share = np.array([np.sum([x for w in t if (x := get(w)) is not None] or [zero], axis=0) / max(1, len(t))
                          for t in texts], np.float32).reshape(len(texts), len(self.landmarks))
        return share / (share + _USUAL)

    def score(self, described: np.ndarray) -> np.ndarray:
        margin = np.c_[described @ self.whiten, np.ones(len(described))] @ self.weights
        return 1 / (1 + np.exp(-(self.slope[0] * margin + self.slope[1])))


def find_landmarks(raws: list[bytes], toxic: np.ndarray, count: int) -> list[bytes]:
    """Pieces of words that tell toxic texts from others best, none much like another.

    Pieces have LENGTH to 10 bytes and are at least four times as frequent in toxic
    texts. Each round takes the piece with the highest
    log-likelihood ratio that shares few letters in order with those taken.
    """
    seen = [Counter(), Counter()]
    for raw, bad in zip(raws, toxic):
        seen[bool(bad)].update({w[i:i + n] for w in words_of(raw) for n in range(LENGTH, 11) for i in range(len(w) - n + 1)})
    n1, n0 = max(1, toxic.sum()), max(1, len(toxic) - toxic.sum())
    gain = {}
    for piece, k in seen[1].items():
        p, q = k / n1, (seen[0][piece] + 0.5) / (n0 + 1)
        if p > 4 * q and k * np.log(p / q) > 12:
            gain[piece] = k * np.log(p / q)
    taken: list[bytes] = []
    for piece in sorted(gain, key=lambda x: (-gain[x], -len(x), x))[:20_000]:
        if len(taken) == count:
            break
        letters = _letters([piece])
        if all(common_length(letters, t)[0] < min(len(t), len(piece), LENGTH + 1) for t in taken):
            taken.append(piece)
    return taken


def support_vectors(x: np.ndarray, y: np.ndarray, cost: float = 20.0, steps: int = 600) -> np.ndarray:
    """Linear machine with squared hinge loss, classes weighed alike; x ends in a constant column."""
    sign, share = 2.0 * y - 1, np.where(y, 0.5 / max(1, y.sum()), 0.5 / max(1, (~y).sum()))
    w, move = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    rate = 1 / (1 + 2 * cost * (share @ np.square(x).sum(1)))
    for i in range(steps):
        ahead = w + i / (i + 3) * move
        short = np.maximum(0, 1 - sign * (x @ ahead))
        step = ahead - rate * (np.r_[ahead[:-1], 0] - 2 * cost * (x.T @ (share * sign * short)))
        w, move = step, step - w
    return w


def fit_toxicity(raws: list[bytes], toxic: np.ndarray, count: int = 32) -> ToxicityModel:
    """Landmarks, machine and probabilities from labelled texts, on one machine."""
    model = ToxicityModel(find_landmarks(raws, toxic, count) if toxic.any() else [])
    if not model.landmarks:
        return model
    own = model.nearness(model.landmarks) ** 3
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    model.whiten = vectors / np.sqrt(np.maximum(values, 0.1))
    described = model.describe(raws)
    x = np.c_[described @ model.whiten, np.ones(len(raws))]
    model.weights = support_vectors(x, toxic)
    margin, slope = x @ model.weights, np.array([1.0, -2.0])
    for _ in range(2_000):  # logistic fit of the labels to the margin
        wrong = 1 / (1 + np.exp(-(slope[0] * margin + slope[1]))) - toxic
        slope -= 0.5 * np.array([np.mean(wrong * margin), np.mean(wrong)])
    model.slope, model.cache = tuple(slope), {}
    return model


def trained(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
            rows: int = 6_000) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents outside the held-out quarter of keys."""
    known = labels.where(F.col(label).isNotNull() & (remainder(key, 4) != 2)).select(key, F.col(label).alias("_y"))
    chosen = F.broadcast(sample(known, key, rows))
    got = docs.select(key, utf8(text).alias("_t")).join(chosen, key).orderBy(F.xxhash64(key)).select("_t", "_y").collect()
    return fit_toxicity([bytes(r[0]) for r in got], np.array([bool(r[1]) for r in got], bool))


def toxicity_score(model: ToxicityModel, text: str = "text"):
    """Probability column that a text is toxic; null counts as empty."""
    @F.pandas_udf("double")
    def score(raw: pd.Series) -> pd.Series:
        parts = [model.score(model.describe(raw[i:i + 500])) for i in range(0, len(raw), 500)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score(utf8(text))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, learnt from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = trained(docs, table(spark, data_dir, "labels"))
    return (docs.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), toxicity_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
