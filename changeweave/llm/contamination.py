"""Find benchmark passages in training documents with suffix arrays.

Each task builds a suffix array over the word positions of the documents it
holds: a shard. Every suffix of every benchmark item is then located in it by
binary search, which gives all verbatim occurrences and their places. Only
positions that start with words of the benchmark enter the array, since no other
can match, so the array stays far smaller than the text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeweave.llm.common import packed, stored, table, unpacked, utf8

#: A word is a run of digits, letters a-z and characters beyond ASCII.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_FOUND = ("n_words long, n_hit long, longest long, longest_at int, longest_item string, "
          "spans array<int>, items array<string>")
_SLICE = 8_000_000  # bytes of texts that a task searches at a time (one text at least)


def words_of(raw: bytes) -> list[bytes]:
    return raw.lower().translate(_WORD_BYTES).split()


class TestSuffixes:
    """The first ``window`` words of every suffix of the items, as search keys.

    Words are numbered; a key is ``window`` numbers of four bytes, so that keys
    compare as their word sequences do. An item of fewer words has one short key.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window, self.number, keys = window, {}, {}
        self.names, self.begins, at = [], [], 0
        for item, raw in items:
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(raw)]
            self.names.append(item)
            self.begins.append(at)
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                keys.setdefault(tuple(ids[i:i + window]), []).append(at + i)
            at += len(ids) + 1
        self.places = list(keys.values())  # word positions over all items, one apart
        self.length = np.array([len(k) for k in keys], np.int64)
        self.low = self._keys([k + (0,) * (window - len(k)) for k in keys])
        self.high = self._keys([k + (2 ** 32 - 1,) * (window - len(k)) for k in keys])

    def _keys(self, rows) -> np.ndarray:
        packed = np.ascontiguousarray(np.array(rows, ">u4").reshape(-1, self.window))
        return packed.view(f"S{4 * self.window}").ravel()

    def item_at(self, place: int) -> str:
        return self.names[bisect_right(self.begins, place) - 1]

    def longest(self, starts: list[int], keys: list[int]) -> tuple[int, int, str]:
        """(words, start, item) of the longest match: windows of one item that follow each other in both texts."""
        best, chains, last = (0, 0, 0), {}, -2
        for at, key in sorted(zip(starts, keys)):
            size = int(self.length[key])
            if size == self.window:
                before = chains if at == last + 1 else {}
                chains, last = {place: before.get(place - 1, 0) + 1 for place in self.places[key]}, at
                place, run = max(chains.items(), key=lambda c: c[1])
                size += run - 1
                if size > best[0]:
                    best = size, at - run + 1, place
            elif size > best[0]:
                best = size, at, self.places[key][0]
        return best[0], best[1], self.item_at(best[2])

    def search(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, key) of every occurrence; starts count over all texts, one apart."""
        get = self.number.get
        ids = np.array([n for t in texts for n in (*(get(w, 0) for w in t), 0)] + [0] * self.window, np.uint32)
        if not len(self.length):
            return (np.zeros(0, np.int64),) * 3
        unknown = np.flatnonzero(ids == 0)
        starts = np.flatnonzero(ids)
        run = unknown[np.searchsorted(unknown, starts)] - starts
        fits = run >= self.length.min()
        starts, run = starts[fits], np.minimum(run[fits], self.window)
        suffixes = ids[starts[:, None] + np.arange(self.window)]
        suffixes[np.arange(self.window) >= run[:, None]] = 0
        keys = self._keys(suffixes)
        order = np.argsort(keys, kind="stable")
        keys, starts = keys[order], starts[order]
        left = np.searchsorted(keys, self.low, "left")
        count = np.searchsorted(keys, self.high, "right") - left
        which = np.repeat(np.arange(len(count)), count)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        return starts[left[which] + nth], self.length[which], which


def _merge(spans: np.ndarray) -> list[int]:
    """Flat [start, end, start, end, ...] of the union of (start, end) rows."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.r_[True, spans[1:, 0] > reach[:-1]])
    last = np.r_[first[1:] - 1, len(spans) - 1]
    return np.c_[spans[first, 0], reach[last]].ravel().tolist()


def _slices(raw: pd.Series) -> Iterator[slice]:
    """Consecutive parts of the texts, cut wherever ``_SLICE`` bytes are reached."""
    part = np.cumsum([len(x) for x in raw]) // _SLICE
    ends = np.r_[np.flatnonzero(np.diff(part)) + 1, len(raw)]
    return (slice(a, b) for a, b in zip(np.r_[0, ends[:-1]], ends))


def _search_udf(suffixes: TestSuffixes):
    def found(raw: pd.Series, known: pd.DataFrame) -> Iterator[tuple]:
        texts = [words_of(x) for x in raw]
        sizes = np.array([len(t) for t in texts], np.int64)
        begin = np.cumsum(sizes + 1) - sizes - 1
        start, _, key = suffixes.search(texts)
        doc = np.searchsorted(begin, start, "right") - 1
        order = np.argsort(doc, kind="stable")
        bounds = np.searchsorted(doc[order], np.arange(len(texts) + 1))
        for d, old in enumerate(known.itertuples(index=False)):
            longest, spans, items = (old.longest, old.longest_at, old.longest_item), old.spans, old.items
            rows = order[bounds[d]:bounds[d + 1]]
            if len(rows):
                at, keys = start[rows] - begin[d], key[rows]
                spans = _merge(np.r_[np.reshape(spans, (-1, 2)).astype(np.int64), np.c_[at, at + suffixes.length[keys]]])
                items = sorted({suffixes.item_at(p) for k in set(keys.tolist()) for p in suffixes.places[k]}.union(items))
                longest = max(longest, suffixes.longest(at.tolist(), keys.tolist()), key=lambda m: m[0])
            yield sizes[d], int(np.diff(np.reshape(spans, (-1, 2))).sum()), *longest, spans, items

    @F.pandas_udf(_FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        names = ["n_words", "n_hit", "longest", "longest_at", "longest_item", "spans", "items"]
        for raw, known in batches:
            yield pd.DataFrame([row for s in _slices(raw) for row in found(raw.iloc[s], known.iloc[s])], columns=names)

    return search


def _blocks(benchmark: DataFrame, item: str, item_text: str, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in lists of at most ``block_bytes`` of text, one item at least; one empty list if there are none."""
    block, size = [], 0
    for name, raw in benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), utf8(item_text)).toLocalIterator():
        if size + len(raw) > block_bytes and block:
            yield block
            block, size = [], 0
        block.append((name, bytes(raw)))
        size += len(raw)
    yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                      item_text: str = "text", window: int = 13, block_bytes: int = 32_000_000,
                      out: str = "matches") -> DataFrame:
    """Add the struct ``out``: n_words, n_hit, longest, longest_at, longest_item, spans, items of each document.

    A document word is hit if it lies in an occurrence of ``window`` consecutive
    words of an item, or of a whole item of fewer words. ``spans`` lists the
    hit words as start and end word positions, ``items`` the ids of the items found,
    as sorted text. ``longest`` counts the words of the longest verbatim match with a single
    item, which starts at word ``longest_at`` and is part of ``longest_item``.

    The benchmark is searched in blocks of at most ``block_bytes`` of text (one item at least).
    Only one block is in memory at a time: what it finds is stored before the next is read,
    and each adds to what the earlier found. Null texts have no words; an item without an id is named ''.
    A column called ``out`` is replaced; others, and repeated rows, are kept.
    """
    names = docs.columns
    known = F.struct(*(F.lit(0).cast(t).alias(n) for n, t in (("longest", "long"), ("longest_at", "int"))),
                     F.lit("").alias("longest_item"), F.array().cast("array<int>").alias("spans"),
                     F.array().cast("array<string>").alias("items"))
    rows, searched = packed(docs, utf8(text).alias("_text"), known.alias(out)), False
    for block in _blocks(benchmark, item, item_text, block_bytes):
        rows = stored(rows, "matches") if searched else rows
        rows, searched = rows.withColumn(out, _search_udf(TestSuffixes(block, window))("_text", out)), True
    return unpacked(rows, names, out)


def contaminated(matches: str = "matches"):
    """True where hit words are a twentieth of the document or more."""
    hit, n = F.col(f"{matches}.n_hit"), F.col(f"{matches}.n_words")
    return (hit > 0) & (20 * hit >= n)


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that aren't contaminated, with their own columns.

    Repeated rows are judged alike; null and empty texts stay, as does everything if the benchmark is empty.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"))
    return benchmark_matches(rows, benchmark).where(~contaminated()).select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words, items and verdict of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "matches.n_words", "matches.n_hit",
        F.size("matches.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("matches.items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"), F.col("matches.longest").alias("longest_match"),
        "matches.longest_at", "matches.longest_item", "matches.spans")
