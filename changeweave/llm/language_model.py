"""Score text with a log-bilinear language model.

A word is predicted in two steps. The first gives its class from the classes of the
two words before it, the second the word within its class from the class of the word
before it. Frequent words are classes of their own, where the second step is certain;
the others share a class with those of the same last two bytes. Words beyond the
vocabulary share one place in their class and are told apart by their counts.

Vectors are trained in numpy by noise-contrastive estimation: first on a small sample,
then on groups of documents, side by side, whose results are averaged. The groups
depend on the documents alone, not on how the table is split. For scoring, matrix
products sum the scores of all classes and of all words of a class, so each
probability is exactly normalised.

Word counts cover all training documents. The most frequent words, a bounded
number, go to every task; counts of the others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeweave.llm.common import remainder, stored, table, utf8

END = b""  # the token after the last word of a text; no word is empty


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for b in batches:
        for raw in b.column(0):
            counts.update(raw.as_py().lower().split())
            counts[END] += 1
            if len(counts) > 500_000:
                yield batch()
                counts.clear()
    yield batch()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word binary, n): how often each word, and the end of a text, occurs."""
    return docs.select(utf8(text)).mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Places of words, ordered by class: those of class c are start[c] to start[c + 1].

    A known word has a place of its own. The first place of each ending's class is shared
    by all other words with that ending; ``types`` says how many there are (else 0).
    """
    place: dict[bytes, int]
    ending: dict[bytes, int]
    start: np.ndarray
    count: np.ndarray
    types: np.ndarray

    def __post_init__(self):
        self.word_class = np.repeat(np.arange(len(self.start) - 1, dtype=np.int32), np.diff(self.start))
        self.shared = self.start[-2]  # the place of words with any other ending

    def places(self, words: list[bytes]) -> np.ndarray:
        """Places of a text's words, and of its end."""
        found = np.array([*map(self.place.get, words, repeat(-1)), self.place[END]], np.int32)
        other = np.flatnonzero(found < 0)
        found[other] = [self.ending.get(words[i][-2:], self.shared) for i in other.tolist()]
        return found


def vocabulary(counts: DataFrame, known: int = 100_000, least: int = 5, own_class: int = 768, endings: int = 255) -> Vocabulary:
    """Read at most ``known`` words, the most frequent, and totals of the others by ending (at most 65,793).

    Words seen fewer than ``least`` times teach how likely new words are, so they aren't known.
    A histogram of the counts tells how frequent a word must be; words of about the
    same count are known together or not at all.
    """
    step = F.floor(20 * F.log2("n"))
    bins = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    fitting = [r.step for r, total in zip(bins, accumulate(r["count"] for r in bins)) if total <= known]
    chosen = ((step >= min(fitting, default=1 << 30)) & (F.col("n") >= least)) | (F.length("word") == 0)
    count = {bytes(r.word): r.n for r in counts.where(chosen).toLocalIterator()}
    words = sorted(count, key=lambda w: (-count[w], w))
    own = list(dict.fromkeys([*words[:own_class], END]))
    others = (counts.where(~chosen).groupBy(F.expr("substring(word, greatest(1, length(word) - 1), 2)").alias("e"))
              .agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect())
    totals = Counter({bytes(r.e): r.n for r in others})
    rest = [w for w in words[own_class:] if w != END]
    for w in rest:
        totals[w[-2:]] += count[w]
    number = {e: i for i, e in enumerate(sorted(totals, key=lambda e: (-totals[e], e))[:endings])}
    members: list[list] = [[w] for w in own] + [[None] for _ in range(len(number) + 1)]
    for w in rest:
        members[len(own) + number.get(w[-2:], len(number))].append(w)
    start = np.cumsum([0, *map(len, members)])
    flat = [w for m in members for w in m]
    n, types = np.array([count.get(w, 0) for w in flat], float), np.zeros(len(flat))
    for r in others:
        at = start[len(own) + number.get(bytes(r.e), len(number))]
        n[at] += r.n
        types[at] += r.types
    return Vocabulary({w: i for i, w in enumerate(flat) if w is not None},
                      {e: int(start[len(own) + i]) for e, i in number.items()}, start, n, types)


class LogBilinear:
    """Vectors whose products are the scores of classes and words.

    The rows of one array are, in turn: each class as the word before last, as the last
    word, as the last word for the second step, and as the next; then each place. The last
    column holds biases of what is predicted, and ones or zeros for what predicts.
    """

    def __init__(self, words: Vocabulary, size: int = 16, seed: int = 3):
        self.words, self.classes = words, len(words.start) - 1
        weight = words.count + 0.5
        self.sums = np.r_[0, np.cumsum(weight)]
        total = np.diff(self.sums[words.start])
        self.noise, self.within = total / total.sum(), weight / total[words.word_class]
        c = self.classes
        self.rows = np.random.default_rng(seed).normal(0, 0.1, (4 * c + len(weight), size + 1)).astype(np.float32)
        self.rows[:, -1] = np.r_[np.ones(c), np.zeros(c), np.ones(c), np.log(self.noise), np.log(self.within)]
        self.speed = np.full((len(self.rows), 2), 0.1, np.float32)  # of the vector, of the bias
        self.used = np.zeros(len(self.rows))

    def contexts(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Two classes before each place, and its own; before a text there are ends."""
        c = self.words.word_class[places]
        end = self.words.word_class[self.words.place[END]]
        return np.r_[end, end, c[:-2]][:len(c)].astype(np.int32), np.r_[end, c[:-1]].astype(np.int32), c

    def _move(self, rows: np.ndarray, by: np.ndarray, rate: float) -> None:
        """Add up the steps of each row; rows that have moved much take smaller ones."""
        low = rows.min()
        moved = np.bincount(rows - low) > 0
        at, nth = np.flatnonzero(moved) + low, (np.cumsum(moved) - 1)[rows - low]
        step = np.stack([np.bincount(nth, c, len(at)) for c in by.T], 1).astype(np.float32)
        self.speed[at] += np.c_[np.square(step[:, :-1]).mean(1), np.square(step[:, -1])]
        step[:, :-1] /= np.sqrt(self.speed[at, :1])
        step[:, -1] /= np.sqrt(self.speed[at, 1])
        self.rows[at] += rate * step

    def train(self, texts: list[np.ndarray], rng: np.random.Generator, noises: int = 100, word_noises: int = 2,
              rate: float = 0.1, batch: int = 4096) -> None:
        """One pass of noise-contrastive estimation over the places of texts."""
        a, b, c = (np.concatenate(x) for x in zip(*map(self.contexts, texts)))
        e, order, n = np.concatenate(texts), rng.permutation(len(a)), self.classes
        for rows in (a, n + b, 2 * n + b, 3 * n + c, 4 * n + e):
            self.used += np.bincount(rows, minlength=len(self.rows))
        for i in range(0, len(e), batch):
            at = order[i:i + batch]
            self._train_classes(a[at], b[at], c[at], rng, noises, rate)
            at = at[np.diff(self.words.start)[c[at]] > 1]
            if len(at):
                self._train_words(b[at], c[at], e[at], rng, word_noises, rate)

    def _train_classes(self, a, b, c, rng, noises: int, rate: float) -> None:
        """All examples share their noise classes."""
        n = self.classes
        drawn = np.minimum(np.searchsorted(np.cumsum(self.noise), rng.random(noises)), n - 1)
        floor = np.log(noises * self.noise).astype(np.float32)
        context, right, wrong = self.rows[a] + self.rows[n + b], self.rows[3 * n + c], self.rows[3 * n + drawn]
        real = 1 / (1 + np.exp(np.einsum("ij,ij->i", context, right) - floor[c]))
        fake = 1 / (1 + np.exp(floor[drawn] - context @ wrong.T))
        up = real[:, None] * right - fake @ wrong
        up[:, -1] = 0
        self._move(np.r_[a, n + b], np.r_[up, up], rate)
        self._move(3 * n + np.r_[c, drawn], np.r_[real[:, None] * context, -fake.T @ context], rate)

    def _train_words(self, b, c, e, rng, noises: int, rate: float) -> None:
        """Each example draws its noise from the words of its class."""
        n, start = self.classes, self.words.start
        low, high = self.sums[start[c]], self.sums[start[c + 1]]
        drawn = np.searchsorted(self.sums, low + rng.random((noises, len(c))) * (high - low), "right") - 1
        places = np.vstack([e, np.clip(drawn, start[c], start[c + 1] - 1)]).T
        context, words = self.rows[2 * n + b], self.rows[4 * n + places]
        score = np.matmul(words, context[:, :, None])[:, :, 0] - np.log(noises * self.within[places]).astype(np.float32)
        push = -1 / (1 + np.exp(-score))
        push[:, 0] += 1
        up = np.matmul(push[:, None, :], words)[:, 0]
        up[:, -1] = 0
        self._move(2 * n + b, up, rate)
        self._move(4 * n + places.ravel(), (push[:, :, None] * context[:, None, :]).reshape(-1, context.shape[1]), rate)

    def scorer(self):
        """Function that gives the log10 probability of every place in a text."""
        n, start = self.classes, self.words.start
        first, second, near, target, words = np.split(self.rows, [n, 2 * n, 3 * n, 4 * n])
        p, q = first @ target.T, second @ target.T
        high_p, high_q = p.max(1, keepdims=True), q.max(1, keepdims=True)
        total = np.log(np.exp(p - high_p) @ np.exp(q - high_q).T) + high_p + high_q.T
        shared = np.diff(start) > 1
        inner = np.zeros((n, n), np.float32)  # [class, class of the word before]
        for c in np.flatnonzero(shared):
            score = words[start[c]:start[c + 1]] @ near.T
            high = score.max(0)
            inner[c] = np.log(np.exp(score - high).sum(0)) + high

        def score(places: np.ndarray) -> np.ndarray:
            a, b, c = self.contexts(places)
            found = (p[a, c] + q[b, c] - total[a, b]).astype(float)
            i = np.flatnonzero(shared[c])
            found[i] += np.einsum("ij,ij->i", near[b[i]], words[places[i]]) - inner[c[i], b[i]]
            return found / np.log(10)

        return score


def _encode(words: Vocabulary):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            places = [words.places(x.as_py().lower().split()).tobytes() for x in b.column("raw")]
            yield pa.RecordBatch.from_arrays([b.column("at"), pa.array(places, pa.binary())], ["at", "places"])

    return encode


def _decoded(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), np.int32) for x in column]


def fit_language_model(docs: DataFrame, words: Vocabulary, text: str = "text", key: str = "doc_id", first_rows: int = 2_000,
                       first_bytes: int = 20_000, passes: int = 3, group_tokens: int = 4_000_000) -> LogBilinear:
    """Start on a few documents, then average one pass over each group of all documents.

    The start takes about ``first_rows`` documents of at most ``first_bytes``. A hash of key
    and text deals documents to groups of about ``group_tokens`` words, and orders them there.
    A row of the model weighs as much in the average as its group's texts have used it. The averages
    are taken on the cluster; the model's size is bounded by that of the vocabulary.
    """
    model, tokens = LogBilinear(words), words.count.sum()
    raw = docs.select(F.xxhash64(key, text).alias("at"), utf8(text).alias("raw"))
    short = raw.where(F.length("raw") <= first_bytes)
    chosen = short.where(F.pmod("at", F.lit(1_000_000)) < int(1_000_000 * min(1.0, first_rows / max(1, words.count[words.place[END]]))) + 1)
    start = sorted((r.at, bytes(r.raw)) for r in chosen.toLocalIterator())
    start = [words.places(r.lower().split()) for _, r in start]
    for i in range(passes if start else 0):
        model.train(start, np.random.default_rng(i))
    model.used[:] = 0
    names = [f"v{i}" for i in range(model.rows.shape[1])]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for b in batches:
            if b.num_rows:
                model.train(_decoded(b.column("places")), rng)
        at = np.flatnonzero(model.used)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(model.used[at])]
                                         + [pa.array(np.ascontiguousarray(c)) for c in model.rows[at].T], ["row", "used", *names])

    learnt = (raw.mapInArrow(_encode(words), "at long, places binary")
              .repartition(int(tokens // group_tokens) + 1, "at").sortWithinPartitions("at")
              .mapInArrow(train, "row int, used double, " + ", ".join(f"{c} float" for c in names))
              .groupBy("row").agg(*((F.sum(F.col(c) * F.col("used")) / F.sum("used")).cast("float").alias(c) for c in names)).toArrow())
    model.rows[learnt["row"].to_numpy()] = np.stack([learnt[c].to_numpy() for c in names], 1)
    return model


_PARTS = "n_tokens long, n_known long, log_count double, log_model double, rare array<struct<word:binary,n:long>>"


def _score(model: LogBilinear):
    """Task function: all of a text's score but the counts of its words outside the vocabulary."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, probability = model.words, model.scorer()
        known = np.array([i in own for own in [set(words.place.values())] for i in range(len(words.count))])
        log_count = np.where(known, np.log10(words.count + 1), 0.0)
        among = np.where(known, 0.0, np.log10(words.count + words.types + 1))
        for batch in batches:
            rows, rare_words, times, ends = [], [], [], [0]
            for raw in batch.column("raw"):
                tokens = raw.as_py().lower().split()
                places = words.places(tokens)
                rare = Counter([tokens[i] for i in np.flatnonzero(~known[places]).tolist()])
                rows.append((len(places), int((log_count[places] > 0).sum()), float(log_count[places].sum()),
                             float((probability(places) - among[places]).sum())))
                rare_words.extend(rare)
                times.extend(rare.values())
                ends.append(len(rare_words))
            pairs = pa.StructArray.from_arrays([pa.array(rare_words, pa.binary()), pa.array(times, pa.int64())], ["word", "n"])
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row"), *columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)],
                                                 ["id", "row", "n_tokens", "n_known", "log_count", "log_model", "rare"])

    return score


def scored(docs: DataFrame, training, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) of every text.

    ``training`` is a condition that chooses the documents to learn from. The base
    score is that of smoothed word counts alone; both are log10 probabilities of
    the text and its end. Null texts count as empty. Repeated rows stay repeated;
    other columns are ignored. Without training documents every word is unknown.
    """
    learn = docs.where(training)
    counts = stored(word_counts(learn, text), "word-counts")
    words = vocabulary(counts)
    tokens, types = int(words.count.sum()), int(words.types.sum() + (words.count[words.types == 0] > 0).sum())
    model = fit_language_model(learn, words, text, key)
    texts = docs.select(F.col(key).alias("id"), F.monotonically_increasing_id().alias("row"), utf8(text).alias("raw"))
    kind = docs.schema[key].dataType.simpleString()
    parts = stored(texts.mapInArrow(_score(model), f"id {kind}, row long, {_PARTS}"), "text-scores")
    rare = (parts.select("row", F.explode("rare").alias("r")).select("row", "r.word", F.col("r.n").alias("times"))
            .join(counts, "word").groupBy("row")
            .agg(F.sum("times").alias("found"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log_found")))
    more = F.coalesce("log_found", F.lit(0.0))
    return (parts.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_count") + more - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
        (F.col("log_model") + more).alias("score")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learnt from six sevenths of them."""
    held_out = remainder("doc_id", 7) == 2
    found = scored(table(spark, data_dir, "documents").select("doc_id", "text"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
