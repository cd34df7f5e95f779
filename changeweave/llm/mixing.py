"""Mix documents so that expected domain totals meet target weights.

A document belongs softly to several domains: a classifier learnt from a table
of documents with known domains gives its posterior for each. Every document
then gets a rate, the expected number of its copies in the mix. The rates are
the smallest change from one copy each for which the rate-weighted sum of
posterior tokens equals the wanted total of every domain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from changeweave.llm.common import packed, sample, stored, table, unpacked, utf8

#: Wanted share of all tokens for each language.
LANGUAGE_WEIGHTS = {"de": 0.2, "en": 0.5, "es": 0.1, "fr": 0.2}


def byte_shares(raw: bytes) -> np.ndarray:
    """Square roots of the shares of each byte value in a lower-cased text; zeros if empty."""
    counts = np.bincount(np.frombuffer(raw.lower(), np.uint8), minlength=256)
    return np.sqrt(counts / max(1, len(raw)))


@dataclass
class DomainModel:
    domains: list[str]
    weights: np.ndarray  # (257, domains)

    def posterior(self, x: np.ndarray) -> np.ndarray:
        z = np.c_[x, np.ones(len(x))] @ self.weights
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def fit_domains(docs: DataFrame, domains: list[str], domain: str = "lang", key: str = "doc_id",
                text: str = "text", rows: int = 4_000, steps: int = 400) -> DomainModel:
    """Softmax regression on byte shares of at most ``rows`` documents of known domain.

    Without such documents all domains are equally likely.
    """
    @F.pandas_udf(ArrayType(DoubleType()))
    def shares(raw: pd.Series) -> pd.Series:
        return raw.map(byte_shares)

    known = sample(docs.where(F.col(domain).isin(domains)), key, rows)
    got = known.select(F.col(domain).alias("domain"), shares(utf8(text)).alias("x")).toPandas()
    model = DomainModel(domains, np.zeros((257, len(domains))))
    if len(got):
        x, y = np.stack(got["x"]), np.equal.outer(got["domain"].to_numpy(), np.array(domains, object))
        for _ in range(steps):
            wrong = model.posterior(x) - y
            model.weights -= 8 * (np.c_[x, np.ones(len(x))].T @ wrong / len(x) + 1e-5 * model.weights)
    return model


def described(docs: DataFrame, model: DomainModel, text: str = "text") -> DataFrame:
    """Add the columns n_tokens (words, at least 1) and posterior (array, in the model's order)."""
    @F.pandas_udf("n_tokens long, posterior array<double>")
    def describe(raw: pd.Series) -> pd.DataFrame:
        x = np.array([byte_shares(r) for r in raw]).reshape(-1, 256)
        return pd.DataFrame({"n_tokens": [max(1, len(r.split())) for r in raw], "posterior": list(model.posterior(x))})

    return (docs.withColumn("_d", describe(utf8(text)))
            .withColumn("n_tokens", F.col("_d.n_tokens")).withColumn("posterior", F.col("_d.posterior")).drop("_d"))


def _rate(pull: np.ndarray, least: float):
    """max(least, 1 + posterior . pull)"""
    change = sum((F.get("posterior", F.lit(i)) * float(p) for i, p in enumerate(pull)), F.lit(1.0))
    return F.greatest(F.lit(float(least)), change)


def fit_pull(rows: DataFrame, weights: list[float], total: float | None = None, least: float = 0.0,
             steps: int = 100, tolerance: float = 1e-4) -> tuple[np.ndarray, float]:
    """Projected gradient for the rates of (n_tokens, posterior) rows: one number per domain, and the gap left.

    The gradient of the squared gap is the same combination of domains for every
    document, so only its sum over the steps is kept; each step projects the rates
    onto ``least`` or more and sums the domains' tokens in one pass. Steps are
    scaled by the curvature over the documents that the projection leaves free.

    ``total`` is the wanted number of tokens. By default it is the least with which no
    domain shrinks, and it rises while a domain holds more than its share. A domain
    without tokens can't be filled; the others meet their targets. The gap is
    the greatest distance from a target as a share of ``total``. The search ends when it is within
    ``tolerance`` or hasn't shrunk for five steps, which happens if no rates meet the targets; the best rates found count.
    """
    n, share, free = len(weights), np.array(weights) / sum(weights), total is None
    pull, p = np.zeros(n), [F.get("posterior", F.lit(i)) for i in range(n)]
    best, since = (pull.copy(), np.inf), 0
    for _ in range(steps):
        rate, tokens = _rate(pull, least), F.col("n_tokens")
        moving = F.when(rate > least, tokens).otherwise(0.001 * tokens) if pull.any() else tokens
        sums = rows.agg(*(F.sum(rate * tokens * a) for a in p), *(F.sum(moving * a * b) for a in p for b in p)).first()
        if sums[0] is None:
            return pull, 0.0
        have, curve = np.array(sums[:n]), np.array(sums[n:]).reshape(n, n)
        if free:
            total = max(total or 0, (have[have > 0] / share[have > 0]).max())
        gap = total * share - have
        gap[have <= 1e-9 * have.sum()] = 0
        left = float(np.abs(gap).max() / total)
        since = 0 if left < 0.99 * best[1] else since + 1
        if left < best[1]:
            best = pull.copy(), left
        if left <= tolerance or since == 5:
            break
        pull += np.linalg.lstsq(curve, gap, rcond=1e-9)[0]
    return best


def mixing_rates(docs: DataFrame, weights: dict[str, float], domain: str = "lang", key: str = "doc_id",
                 text: str = "text", total: float | None = None, least: float = 0.0) -> DataFrame:
    """Add n_tokens, posterior, rate, copies and target_gap to every document.

    ``copies`` is the rate rounded up or down by a hash of the key, so that its
    expectation is the rate. ``target_gap`` is the same for all: how far the expected mix is from
    its worst-met target, as a share of all tokens. Columns of these names are replaced, others kept;
    null texts count as empty; rows that repeat a key get the same copies, and so do rows without one.
    """
    domains = sorted(weights)
    model = fit_domains(docs, domains, domain, key, text)
    rows = stored(described(docs.select(F.col(text).alias("text")), model).select("n_tokens", "posterior"), "posteriors")
    pull, gap = fit_pull(rows, [weights[d] for d in domains], total, least)
    chance = F.pmod(F.xxhash64("_key", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    rated = (described(packed(docs, F.col(key).alias("_key"), F.col(text).alias("_text")), model, "_text")
             .withColumn("rate", _rate(pull, least))
             .withColumn("copies", F.floor(F.col("rate") + chance).cast("int")).withColumn("target_gap", F.lit(gap)))
    return unpacked(rated, docs.columns, "n_tokens", "posterior", "rate", "copies", "target_gap")


def mixed(docs: DataFrame, weights: dict[str, float] = LANGUAGE_WEIGHTS) -> DataFrame:
    """The mix itself: each document as often as its copies say, at least once, with its own columns.

    Repeated rows are repeated each; an empty table stays empty.
    """
    rated = mixing_rates(docs.select("doc_id", "text", "lang", F.struct(*docs.columns).alias("row")), weights, least=1.0)
    return rated.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language posteriors, rate and copies of every document for the wanted language shares."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return mixing_rates(docs, LANGUAGE_WEIGHTS, least=1.0).drop("text", "lang")
