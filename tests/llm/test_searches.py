"""Searches over texts and vectors, against plain comparisons of all rows. All rows are made up for the tests."""
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from changeweave.llm import hard_negatives, lexical_search, overlap_search


def plain_groups(rows, words=4):
    """(key, set size, smallest linked key) by comparing all pairs."""
    sets = []
    for key, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((k for (k, _), h in zip(rows, group) if h == g and k is not None), default=None) for g in group}
    return [(k, len(s), least[g] if s else k) for (k, _), s, g in zip(rows, sets, group)]


def test_overlapping_documents_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(6):  # near copies with a few words changed, some just beyond the limit
        base = rng.choices(words, k=rng.choice([5, 40, 90, 200]))
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "one"), (204, "ONE"), (205, "one two"), (None, rows[0][1]),
             (3, rows[3][1]), (206, "long " * 50_000), (207, "long " * 9)]
    docs = spark.createDataFrame([(k, t, "a", "b", 1) for k, t in rows], "doc_id long, text string, f string, h string, n int")
    got = [tuple(r) for r in overlap_search.overlapping(docs.repartition(3)).collect()]
    assert sorted(got, key=str) == sorted(plain_groups(rows), key=str)
    assert overlap_search.overlapping(docs.limit(0)).collect() == []


def test_texts_are_read_again_without_a_shuffle(spark):
    docs = spark.range(60_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"), F.concat(F.lit("text "), "id").alias("text"))
    chosen = docs.where("id IS NULL OR id % 10 = 3").select("id", "text")
    passed = overlap_search._passed(docs, chosen, "id", "text")
    assert chosen.exceptAll(passed).isEmpty() and passed.count() < 6_001 + 600
    assert overlap_search._passed(docs, chosen.limit(0), "id", "text").isEmpty()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the chosen rows were too many to broadcast
    try:
        plan = overlap_search._passed(docs, chosen, "id", "text")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_values_in_enough_lists_are_found_by_merging_and_probing():
    rng = random.Random(6)
    for _ in range(200):
        lists = [np.array(sorted(rng.sample(range(40), rng.randint(1, 30)))) for _ in range(rng.randint(1, 12))]
        least = rng.randint(1, 12)
        counts = Counter(x for one in lists for x in one.tolist())
        expected = {x: n for x, n in counts.items() if n >= least and x % 5}
        values, found = overlap_search.occurrences(lists, least, np.arange(40) % 5 > 0)
        assert dict(zip(values.tolist(), found.tolist())) == expected
        assert dict(overlap_search.merge_skip([x.tolist() for x in lists], least)) == {x: n for x, n in counts.items() if n >= least}


def plain_ranking(docs, items, k):
    term = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    count = lambda text: Counter(term.findall((text or "").translate(lower)))
    docs = [(key, count(text)) for key, text in docs]
    n, total = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scored = []
        for key, c in docs:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, times in count(text).items() if c[t])
            if score > 0:
                scored.append((-score, key is None, key))
        out += [(item, i + 1, key, -s) for i, (s, _, key) in enumerate(sorted(scored)[:k])]
    return out


def test_best_documents_equal_a_full_ranking(spark):
    rng = random.Random(7)
    words = "the of a Tree river ñandú 42 x-ray STONE été cloud".split()
    docs = [(i, " ".join(rng.choices(words, weights=range(11, 0, -1), k=rng.randint(1, 60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "--- !"), (303, docs[7][1]), (7, docs[7][1]), (None, docs[7][1]), (304, "tree " * 60_000)]
    items = [(1, "the tree, the river"), (2, "Ñandú STONE été"), (3, None), (4, "unheard"), (None, "cloud 42 ray"), (5, docs[7][1])]
    table = spark.createDataFrame([(k, t, 1, "x") for k, t in docs], "doc_id long, text string, n int, term string").repartition(4)
    asked = spark.createDataFrame([(k, t, "x") for k, t in items + items[:1]], "item_id long, text string, item string")
    got = [tuple(r) for r in lexical_search.search(table, asked).collect()]
    assert sorted(got, key=str) == sorted(plain_ranking(docs, items, 10), key=str)
    assert lexical_search.search(table.limit(0), asked).collect() == []
    assert lexical_search.search(table, asked.limit(0)).collect() == []


def test_inner_products_lie_within_their_intervals():
    rng = np.random.default_rng(8)
    for size in (1, 3, 64, 100):
        v = np.floor(256 * rng.standard_normal((300, size)))
        v[:4] = [[0] * size, [5] * size, [-7] * size, [1] + [0] * (size - 1)]
        turn = hard_negatives.rotation(size)
        lower, upper = hard_negatives.intervals(v[:40], turn, *hard_negatives.encoded(v, turn))
        exact = v[:40] @ v.T
        assert (lower <= exact).all() and (exact <= upper).all()
    aligned = upper - lower
    assert np.median(aligned) < 1.5 * np.median(np.linalg.norm(v[:40], axis=1)) * np.median(np.linalg.norm(v, axis=1))


def test_hard_negatives_equal_those_of_all_scores(spark):
    rng = random.Random(9)
    made = [[rng.choice([-0.5, 0.25, 0.3, 1.0, 0.0]) for _ in range(6)] for _ in range(150)]
    rows = [(i, made[i], i % 3) for i in range(150)] + [(150 + i, made[i], (i + 1) % 3) for i in range(0, 40, 2)]
    odd = [(500, None, 1), (510, [1.0, None], 1), (520, [float("nan")] * 6, 0), (530, [float("inf")] * 6, 0),
           (540, made[0], None), (None, made[0], 1), (550, [], 2), (560, [1.0, 0.5], 2)]
    table = spark.createDataFrame([(i, v, c, "x", 1) for i, v, c in rows + odd],
                                  "vec_id long, embedding array<float>, label int, code string, length int").repartition(3)
    got = sorted(tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect())
    whole = {i: ([math.floor(256 * float(np.float32(x))) for x in v] + [0] * (6 - len(v)), c) for i, v, c in rows + odd[6:]}
    expected = []
    for a in (i for i in whole if i % 10 == 0):
        score = {i: sum(x * y for x, y in zip(v, whole[a][0])) for i, (v, _) in whole.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if whole[i][1] == whole[a][1]][:5]:
            fits = [i for i in ranked if whole[i][1] != whole[a][1] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            expected += [(a, p, r + 1, i, score[p], score[i]) for r, i in enumerate(fits[:10])]
    assert got == sorted(expected) and len(got) > 100
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
