"""The text operators on small tables, against plain-Python versions. All texts are made up for the tests."""
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from changeweave.llm import (contamination, fingerprint, host_reputation, language_model, line_windows, mixing,
                             quality, sharding, simhash, toxicity)

DOCS = "doc_id long, text string, lang string, _row string, score string, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    """Null and empty texts, a null key, repeated rows, ties, a very long text, and clashing column names."""
    rng = random.Random(4)
    text = lambda n: "\n".join(" ".join(rng.choices("red blue tree house river stone cloud ñu été".split(), k=9)) for _ in range(n))
    rows = [(i, text(1 + i % 6), "en" if i % 3 else "fr", "r", "s", "t") for i in range(40)]
    rows += [(40, None, None, None, None, None), (41, "", "en", "", "", ""), (42, " \n ", "fr", "", "", ""),
             (None, text(3), "en", "", "", ""), (3, rows[3][1], "en", "r", "s", "t"), (43, rows[5][1], "en", "", "", ""),
             (44, "long " * 60_000, "en", "", "", ""), (45, rows[5][1] + " extra", "en", "", "", "")]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 4 > 0), int(i % 5 == 0)) for i in range(40)] + [(41, None, None)],
                                 "doc_id long, quality int, toxic int")


def rows_of(df, key="doc_id"):
    return sorted((tuple(r) for r in df.collect()), key=str)


def plain_simhash(text):
    w = (text or "").encode().lower().split()
    s = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    h = [xxhash.xxh64_intdigest(x, 42) for x in s]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_simhash_groups_equal_those_of_all_pairs(spark, docs):
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    hashes = [(r.doc_id, plain_simhash(r.text)) for r in docs.collect()]
    groups = list(range(len(hashes)))
    for i, (_, a) in enumerate(hashes):
        for j, (_, b) in enumerate(hashes):
            if (a ^ b).bit_count() <= 2 and groups[i] != groups[j]:
                groups = [groups[i] if g == groups[j] else g for g in groups]
    first = {}
    for (doc, _), g in zip(hashes, groups):
        first[g] = min(x for x in (first.get(g), doc) if x is not None) if doc is not None or g in first else None
    assert got == {(doc, f"{h:016x}", first[g]) for (doc, h), g in zip(hashes, groups)}


def test_links_connect_a_chain_of_close_fingerprints(spark):
    chain = [0]
    for i in range(12):
        chain.append(chain[-1] ^ (3 << 2 * i))
    chain += [1 << 40 | 1 << 50 | 1 << 60]
    f = spark.createDataFrame([(x,) for x in chain], "f long")
    found = simhash.components(simhash.links(f)).collect()
    assert {(r.u, r.v) for r in found} == {(x, 0) for x in chain[1:-1]}


def test_one_document_of_each_group_stays_with_its_columns(docs):
    kept = simhash.one_per_group(docs)
    assert sorted(kept.columns) == sorted(docs.columns)
    ids = [r.doc_id for r in kept.collect()]
    assert 5 in ids and 43 not in ids and None in ids


def test_contamination_matches_a_plain_search(spark, docs):
    rng = random.Random(8)
    long = docs.where("doc_id = 5").first().text.split()
    items = [("a", " ".join(long[3:30])), ("b", "TREE, house!"), ("c", None), ("d", ""), ("e", " ".join(rng.choices(long, k=20)))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        w = contamination.words_of((text or "").encode())
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(item)
    for block in (1, 10**6):  # one item at a time, and all at once
        for r in contamination.benchmark_matches(docs, bench, block_bytes=block).collect():
            w, hit, found = contamination.words_of((r.text or "").encode()), set(), set()
            for k, names in windows.items():
                for i in range(len(w) - len(k) + 1):
                    if tuple(w[i:i + len(k)]) == k:
                        hit.update(range(i, i + len(k)))
                        found |= names
            assert (r.matches.n_words, r.matches.n_hit, r.matches["items"]) == (len(w), len(hit), sorted(found))


def test_the_longest_match_lies_in_one_item(spark):
    w = lambda c, n: [f"{c}{i}" for i in range(n)]
    a, b = w("a", 20), w("b", 30)
    bench = spark.createDataFrame([("a", " ".join(a)), ("b", " ".join(b)), ("same", "x " * 40), ("short", "red tree")],
                                  "item_id string, text string")
    texts = ["p q " + " ".join(a[2:17] + b[5:23]) + " red tree", "x " * 25, "a red tree", "none", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for block in (1, 10**6):
        got = {r.doc_id: r.matches for r in contamination.benchmark_matches(docs, bench, block_bytes=block).collect()}
        assert [(got[i].longest, got[i].longest_at, got[i].longest_item) for i in range(4)] == [
            (18, 17, "b"), (25, 0, "same"), (2, 1, "short"), (0, 0, "")]
        assert got[0].n_hit == 35 and got[0].spans == [2, 37] and got[4].n_words == 0


def test_working_names_do_not_clash_with_columns(spark, docs):
    names = ["_matches", "matches", "_group", "_lane", "_first", "_nth", "_at", "_s", "_gone", "_kept", "_d", "_key", "_text", "row"]
    more = docs.select("*", *(F.lit(n).alias(n) for n in names))
    bench = spark.createDataFrame([("a", docs.where("doc_id = 5").first().text)], "item_id string, text string")
    clean = contamination.decontaminate(more, bench)
    ids = {r.doc_id for r in clean.collect()}
    assert 5 not in ids and 43 not in ids and {0, 40, 41, None} <= ids
    for result in (clean, sharding.sharded(more), line_windows.without_repeats(more),
                   mixing.mixing_rates(more, {"en": 1.0, "fr": 1.0}), mixing.mixed(more, {"en": 1.0, "fr": 1.0})):
        assert set(more.columns) - {"shard"} <= set(result.columns)
        assert all(r[n] == n for r in result.limit(5).collect() for n in names)


def test_shards_keep_equal_texts_together_and_number_rows(docs):
    got = sharding.sharded(docs, shards=5).collect()
    assert len(got) == docs.count()
    shards = {}
    for r in got:
        assert r.size == len((r.text or "").encode()) + 8
        shards.setdefault(r.shard, []).append(r.slot)
        assert len({s.shard for s in got if (s.text or "") == (r.text or "")}) == 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values()) and set(shards) <= set(range(5))


def test_cuts_have_the_least_possible_maximum():
    rng = random.Random(1)
    for _ in range(200):
        sizes, parts = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))], rng.randint(1, 4)
        best = {(0, 0): 0}
        for k in range(1, parts + 1):
            for j in range(len(sizes) + 1):
                best[j, k] = min((max(best[i, k - 1], sum(sizes[i:j])) for i in range(j + 1) if (i, k - 1) in best))
        cuts = [0, *sharding.minimax_cuts(sizes, parts)]
        assert cuts[-1] == len(sizes) and len(cuts) == parts + 1
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best[len(sizes), parts]


def test_later_copies_of_three_lines_go(docs):
    seen, spans = {}, {}
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None and r.text is not None}
    for doc in sorted(texts):
        lines = texts[doc].split("\n")
        for i in range(len(lines) - 2):
            if any(x.strip() for x in lines[i:i + 3]) and seen.setdefault(tuple(lines[i:i + 3]), (doc, i)) != (doc, i):
                spans.setdefault(doc, set()).update(range(i, i + 3))
    assert spans
    for r in line_windows.without_repeats(docs).collect():
        want = texts.get(r.doc_id, r.text)
        if r.doc_id in spans:
            want = "\n".join(x for i, x in enumerate(want.split("\n")) if i not in spans[r.doc_id])
        assert r.text == want and r.n_removed == len(spans.get(r.doc_id, ()))


def test_later_copies_of_long_passages_go_whatever_their_lines(spark):
    words = lambda c, n: " ".join(f"{c}{i}" for i in range(n))
    short, one, two = "Red house. Blue tree. Old river.", words("a", 60), words("b", 30) + ". " + words("c", 30) + "."
    texts = [short, one, f"Start here.\n{two}\nGo on.", short, one, f"New one. {short}\n{one}\nMiddle part. {two}\nLast one.", "J. R. R. Stone", "J. R. R. Cloud"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in line_windows.without_repeats(rows).collect()}
    assert [got[i][0] for i in (0, 1, 2, 6, 7)] == [texts[i] for i in (0, 1, 2, 6, 7)]
    assert [got[i] for i in (3, 4, 5)] == [("", 1), ("", 1), ("New one. \nMiddle part. \nLast one.", 3)]


def test_the_first_of_overlapping_copies_stays_whole(spark):
    rows = spark.createDataFrame([(0, "Same old line.\n" * 4 + "Same old line."), (1, "Same old line.\n" * 3 + "Another one.")],
                                 "doc_id int, text string")
    got = {r.doc_id: r.text for r in line_windows.without_repeats(rows).collect()}
    assert got == {0: "Same old line.\n" * 2 + "Same old line.", 1: "Another one."}


def test_fingerprints_agree_as_often_as_texts_are_alike(spark, docs):
    a, b = "a a a b b c d e f g", "a b b b c d x y z g"
    pairs = spark.createDataFrame([(0, a), (1, b), (2, a), (3, ""), (4, None)], "k int, t string")
    got = {r.k: r.signature for r in fingerprint.fingerprints(pairs.fillna(""), ["k"], "t", 400).collect()}
    x, y = Counter(a.split()), Counter(b.split())
    true = sum((x & y).values()) / sum((x | y).values())
    assert got[0] == got[2] and got[3] == got[4]
    assert abs(np.mean(np.array(got[0]) == np.array(got[1])) - true) < 0.09


def test_edited_texts_take_the_next_document(docs):
    rows = sorted(((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in docs.collect()), key=lambda r: (-r[0], r[1]))
    got = fingerprint.with_next(docs, "doc_id", "text", 7).where("real").collect()
    want = sorted((k, t, rows[(i + 1) % len(rows)][1]) for i, (k, t) in enumerate(rows))
    assert sorted((r.id if r.id is not None else -1, r.text, r.next) for r in got) == want
    assert fingerprint.compared(docs).count() == len(rows)


def test_rates_meet_the_targets(spark):
    rng = np.random.default_rng(2)
    p = rng.dirichlet([0.3, 0.3, 0.3], 300)
    rows = spark.createDataFrame([(int(n), x.tolist()) for n, x in zip(rng.integers(1, 99, 300), p)], "n_tokens long, posterior array<double>")
    pull, gap = mixing.fit_pull(rows, [0.5, 0.3, 0.2], total=9_000.0)
    got = rows.select("n_tokens", "posterior", mixing._rate(pull, 0.0).alias("r")).toPandas()
    sums = (np.stack(got.posterior) * (got.n_tokens * got.r).to_numpy()[:, None]).sum(0)
    assert np.allclose(sums, [4_500, 2_700, 1_800], rtol=0.01) and got.r.min() >= 0 and gap <= 1e-4
    # With no rate below one, the total rises until the shares fit.
    pull, gap = mixing.fit_pull(rows, [0.5, 0.3, 0.2], least=1.0)
    r = np.maximum(1, 1 + np.stack(got.posterior) @ pull)
    sums = (np.stack(got.posterior) * (got.n_tokens * r).to_numpy()[:, None]).sum(0)
    assert gap <= 1e-4 and np.allclose(sums / sums.sum(), [0.5, 0.3, 0.2], atol=1e-3)


def test_shares_that_no_rates_can_reach_leave_a_gap(spark):
    rows = spark.createDataFrame([(10, [0.5, 0.5])] * 4, "n_tokens long, posterior array<double>")
    _, gap = mixing.fit_pull(rows, [0.9, 0.1], least=1.0)
    assert gap > 0.1


def test_hosts_are_shrunk_and_rules_win(spark):
    outcomes = [("bad.evil.com", 1)] * 60 + [("good.fine.org", 0)] * 60 + [("new.fine.org", 1)] + [("new.fine.org", None)]
    pages = [(1, "http://BAD.evil.com/a?x"), (2, "http://good.fine.org"), (3, "https://new.fine.org/fr/1"), (4, None),
             (5, "no host"), (6, "http://a.net/x#y"), (7, "http://a.net"), (8, "http://www.example.net/en/1")]
    got = {r.page_id: r for r in host_reputation.judged(
        spark.createDataFrame(pages, "page_id int, url string"), spark.createDataFrame(outcomes, "host string, bad int")).collect()}
    assert [got[i].verdict for i in range(1, 9)] == ["block", "allow", "allow", "allow", "allow", "block", "allow", "allow"]
    assert (got[1].host, got[1].path, got[6].path, got[4].host, got[8].rule) == ("bad.evil.com", "/a", "/x", "", "example.net/en/")
    assert 0 < got[3].bad_share < 1


def test_sites_under_a_suffix_of_several_labels_are_apart(spark):
    outcomes = [("a.evil.co.uk", 1)] * 60 + [("a.fine.co.uk", 0)] * 60 + [("new.evil.co.uk", None), ("new.fine.co.uk", None)]
    rows = spark.createDataFrame(outcomes, "host string, bad int")
    got = {r.host: r.bad_share for r in host_reputation.host_reputation(rows).collect()}
    assert got["new.evil.co.uk"] > 0.6 > 0.4 > got["new.fine.co.uk"]
    hosts = spark.createDataFrame([("x.y.b.c.d",), ("c.d",), ("",)], "host string")
    cut = hosts.select(host_reputation.registered(F.col("host"), ["c.d", "b.c.d"]).alias("r")).select("r.*").collect()
    assert [tuple(r) for r in cut] == [("y.b.c.d", "b.c.d"), ("c.d", "c.d"), ("", "")]


def test_classifiers_score_every_row(docs, labels):
    q = docs.select("doc_id", quality.quality_score(quality.trained(docs, labels)).alias("s")).collect()
    t = docs.select("doc_id", toxicity.toxicity_score(toxicity.trained(docs, labels)).alias("s")).collect()
    assert len(q) == len(t) == docs.count() and all(0 <= r.s <= 1 for r in q + t)


def test_quality_is_told_apart_on_held_out_texts(spark):
    rng = random.Random(6)  # made up: good texts are sentences, bad ones strings of digits and signs
    good = lambda: ". ".join(" ".join(rng.choices("the river runs past old stone houses and trees".split(), k=9)).capitalize() for _ in range(6)) + "."
    bad = lambda: " ".join("".join(rng.choices("0123456789#|$%", k=7)) for _ in range(50))
    rows = spark.createDataFrame([(i, good() if i % 2 else bad()) for i in range(300)], "doc_id long, text string")
    marks = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    score = quality.quality_score(quality.trained(rows, marks))
    right = [(r.s >= 0.5) == bool(r.doc_id % 2) for r in rows.where("doc_id >= 200").select("doc_id", score.alias("s")).collect()]
    assert len(right) == 100 and sum(right) >= 95
    kept = quality.good_documents(rows, marks)
    assert kept.columns == rows.columns and {r.doc_id % 2 for r in kept.where("doc_id >= 200").collect()} == {1}


def test_toxicity_tolerates_inserted_characters():
    rng, clean = random.Random(3), "table water green seven light paper north quiet".split()
    text = lambda bad: " ".join([*rng.choices(clean, k=12), *([rng.choice(["blorgface", "snivelwart"])] if bad else [])]).encode()
    toxic = np.arange(200) % 4 == 0
    model = toxicity.fit_toxicity([text(b) for b in toxic], toxic)
    score = lambda t: model.score(model.describe([t]))[0]
    assert score(b"table water blo-rgf.ace green") > 0.3 and score(b"green water blorxgface table") > 0.3
    assert score(b"table water green seven") < 0.3 and score(b"") < 0.3


def test_subsequence_kernel_counts_gaps():
    k = lambda a, b: toxicity.subsequence_kernel(toxicity._letters([a]), b)[0]
    assert k(b"abcd", b"abcd") == 1 and k(b"dcba", b"abcd") == 0
    assert np.isclose(k(b"abxcd", b"abcd"), toxicity.DECAY) and np.isclose(k(b"abxcd", b"abycd"), toxicity.DECAY ** 2)


def test_language_model_is_normalised_and_counts_exactly(docs):
    got = language_model.scored(docs, F.coalesce(F.col("doc_id") % 5 != 2, F.lit(True))).collect()
    learn = Counter()
    for r in docs.collect():
        if r.doc_id is None or r.doc_id % 5 != 2:
            learn.update([*(r.text or "").encode().lower().split(), b""])
    n, v = sum(learn.values()), len(learn)
    texts = {r.doc_id: [*(r.text or "").encode().lower().split(), b""] for r in docs.collect()}
    for r in got:
        w = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(x in learn for x in w), n)
        assert np.isclose(r.base_score, sum(np.log10((learn[x] + 1) / (n + v + 1)) for x in w)) and r.score < 0


def trained_language_model(docs, **sizes):
    words = language_model.vocabulary(language_model.word_counts(docs), **sizes)
    return language_model.fit_language_model(docs, words, group_tokens=20_000)


def test_probabilities_of_all_words_sum_to_one(docs):
    model = trained_language_model(docs, own_class=4, endings=2)
    probability, n = model.scorer(), len(model.words.count)
    assert (np.diff(model.words.start) > 1).any()
    for before in ([], [0], [n - 1, 1], [2, n - 1]):
        last = [10 ** probability(np.array([*before, e], np.int32))[-1] for e in range(n)]
        assert np.isclose(sum(last), 1, atol=1e-4)


def test_the_language_model_does_not_depend_on_partitions(docs):
    a, b = (trained_language_model(docs.repartition(n), known=8, own_class=3).rows for n in (1, 7))
    assert np.allclose(a, b, atol=1e-5)


def test_the_vocabulary_is_bounded_and_keeps_totals(spark):
    rows = spark.createDataFrame([(bytearray(b"w%d" % i), 1 + i % 40) for i in range(500)], "word binary, n long")
    words = language_model.vocabulary(rows, known=50, own_class=5, endings=3)
    assert 0 < len(words.place) <= 51  # the end of a text is always known
    assert words.count.sum() == rows.agg(F.sum("n")).first()[0]
    assert words.types.sum() + (words.count[words.types == 0] > 0).sum() == 500


def test_the_language_model_learns_word_order(spark):
    texts = [(i, " ".join(random.Random(i).choices(["red fox", "blue whale", "green frog"], k=40))) for i in range(300)]
    learnt = spark.createDataFrame(texts + [(1000, "red fox blue whale"), (1001, "fox red whale blue")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.scored(learnt, F.col("doc_id") < 1000).collect()}
    assert score[1000] > score[1001] + 2


def test_isotonic_knots_rise():
    x, y = quality.isotonic(np.arange(6.0), np.array([0, 1, 0, 1, 1, 0.0]), np.ones(6))
    assert (np.diff(x) > 0).all() and (np.diff(y) > 0).all()


def test_empty_tables_give_empty_results(spark, docs, labels):
    none, bench = docs.limit(0), spark.createDataFrame([(1, "one two")], "item_id int, text string")
    results = [simhash.near_duplicates(none), contamination.benchmark_matches(none, bench), sharding.sharded(none),
               line_windows.without_repeats(none), fingerprint.compared(none), mixing.mixing_rates(none, {"en": 1.0, "fr": 1.0}),
               language_model.scored(none, F.lit(True)), none.select(quality.quality_score(quality.trained(none, labels))),
               none.select(toxicity.toxicity_score(toxicity.trained(none, labels)))]
    assert [r.count() for r in results] == [0] * len(results)


def test_the_mix_keeps_every_document_and_its_columns(docs):
    mix = mixing.mixed(docs, {"en": 0.4, "fr": 0.6})
    assert mix.columns == docs.columns
    assert {r.doc_id for r in mix.collect()} == {r.doc_id for r in docs.collect()}
