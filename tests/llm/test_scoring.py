"""Toxicity, language and quality scores, source mixing and vector search, on small made-up rows."""

from __future__ import annotations

import heapq
import random
from collections import Counter

import numpy as np
import pytest
from conftest import data_dir

from courselens.llm import language, mixing, quality, toxicity, vector_search
from courselens.llm.storage import table


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_lexicon_equals_edit_distance():
    # Invented insults; the last is a stem.
    terms = ["grubling$", "snork$", "dunderpates$", "fli$", "mugwum"]
    lexicon = toxicity.Lexicon(terms)
    pick = random.Random(2)
    for _ in range(3000):
        letters = list(pick.choice(terms).rstrip("$"))
        for _ in range(pick.randint(0, 3)):
            at = pick.randrange(len(letters) + 1)
            letters[at : at + pick.randint(0, 1)] = pick.choice(["", "x", "u"])
        word = "".join(letters) + pick.choice(["", "", "s"])
        near = []
        for term in terms:
            ends = [word] if term[-1] == "$" else [word[:n] for n in range(1, len(word) + 1)]
            near += [d for end in ends if (d := distance(end, term.rstrip("$"))) <= toxicity.edits_allowed(term)]
        assert lexicon.match(word) == (min(near) if near and word else None), word


def test_quoted_terms_count_less():
    lexicon = toxicity.Lexicon(["snork$"])
    assert toxicity.features("You snork!", lexicon)[0] > 0
    assert toxicity.features('He shouted "snork" at the wall', lexicon)[:3] == [0, 0, pytest.approx(np.log(2))]
    assert toxicity.features("she said snork", lexicon)[2] > 0


@pytest.mark.parametrize(
    ("text", "quoted"),
    [
        ('"' + "many words " * 30 + "snork " + "and more " * 30 + '"', True),
        ('"Hello there," and then you snork came, with "fine words"', False),
        ("„du snork“ war zu lesen", True),
        ("»fine« snork »words«", False),
        ("« un snork » sur le mur", True),
        ('a 5" snork and "other" things', False),
        ('an open " mark before snork', False),
        ("“one” “two snork” three", True),
    ],
)
def test_quotations_are_followed_through_the_text(text, quoted):
    exact, _, in_quotation, _ = toxicity.features(text, toxicity.Lexicon(["snork$"]))
    assert (in_quotation > 0, exact > 0) == (quoted, not quoted)


def test_toxicity_on_held_out_labels(spark):
    folder = data_dir("sf0.01")
    scores = toxicity.run_toxicity(spark, folder).join(table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    toxic, clean = ([r.predicted for r in scores if r.toxic == label] for label in (1, 0))
    assert np.mean(toxic) >= 0.7 and np.mean(clean) <= 0.03


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6), (None, "fine words", 7)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (None, 1), (2, None), (9, 0)], "doc_id long, toxic int")
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 3
    assert toxicity.without_toxic(docs.limit(0), labels.limit(0)).count() == 0


def test_language_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    found = language.run_language(spark, folder).join(table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out and lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in held_out]) > 0.97


def test_language_of_odd_rows(spark):
    rows = [(1, None, "aa"), (2, "12 _ ²!", "aa"), (3, "lala lala", "aa"), (4, "qxz qxzz", "bb"), (4, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(docs)
    found = [(r.doc_id, r.lang_pred) for r in language.identify(docs, model).orderBy("doc_id").collect()]
    assert found[:4] == [(1, "und"), (2, "und"), (3, "aa"), (4, "bb")]
    nothing = language.learn(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_codewords_correct_a_wrong_bit():
    for n in (2, 4, 9):
        codes = language.codewords(n)
        assert min((codes[i] != codes[j]).sum() for i in range(n) for j in range(i)) >= 3


def chances_by_hand(counts, order):
    """p(last character | those before) of every gram in ``counts``, one context after the other."""
    levels = [counts]
    for _ in range(order - 1):
        shorter = {gram[1:]: 0 for gram in levels[-1]}
        for gram, n in levels[-1].items():
            shorter[gram[1:]] += n > 0
        levels.append(shorter)
    found = {"": 1 / len(levels[-1])}
    for level in reversed(levels):
        n1, n2, n3, n4 = (max(1, list(level.values()).count(i)) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        loss = [0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [0.9, 1.9, 2.9])]
        for gram, n in level.items():
            same = [m for other, m in level.items() if other[:-1] == gram[:-1]]
            lower, saved = found[gram[1:]], sum(loss[min(m, 3)] for m in same)
            found[gram] = (n - loss[min(n, 3)] + saved * lower) / sum(same) if sum(same) else lower
    return {gram: found[gram] for gram in counts}


def grams_by_hand(text):
    padded = " " * (quality.ORDER - 1) + " ".join((text or "").split()) + " "
    return [padded[i : i + quality.ORDER] for i in range(len(padded) - quality.ORDER + 1)] if padded.strip() else []


@pytest.mark.parametrize("at_once", [4_000_000, 7])
def test_grams_are_counted_across_words(spark, monkeypatch, at_once):
    monkeypatch.setattr(quality, "CHARACTERS_AT_ONCE", at_once)
    many = "".join(map(chr, range(0x4E00, 0x4E00 + 7000)))  # too many characters for one number an n-gram
    texts = ["a  cat\nsat on a cat", None, "", " ", "\0 ünder 𝄞", many, "a a a", "a"]
    docs = spark.createDataFrame([(t, i % 3 == 0) for i, t in enumerate(texts)], "text string, trusted boolean")
    every = Counter(gram for text in texts for gram in grams_by_hand(text))
    trusted = Counter(gram for text in texts[::3] for gram in grams_by_hand(text))
    found = quality.count_grams(docs).collect()
    assert {r.gram: (r.n, r.uses) for r in found} == {gram: (trusted[gram], uses) for gram, uses in every.items()}


def test_kneser_ney_equals_brute_force(spark):
    texts = ["the cat sat on the mat", "the dog sat too at the end of that day", "ünder 𝄞 the dog"]
    docs = spark.createDataFrame([(i, t, "en", i < 2) for i, t in enumerate(texts)], "doc_id long, text string, lang string, trusted boolean")
    grams = quality.count_grams(docs)
    expected = chances_by_hand({r.gram: r.n for r in grams.collect()}, quality.ORDER)
    found = {r.gram: r.chance for r in quality.kneser_ney(grams).collect()}
    assert found == pytest.approx(expected) and all(0 < chance < 1 for chance in found.values())
    rated = {r.doc_id: r.perplexity for r in quality.perplexities(docs, quality.gram_logs(grams)).collect()}
    for i, text in enumerate(texts):
        assert rated[i] == pytest.approx(np.exp(-np.mean([np.log(expected[gram]) for gram in grams_by_hand(text)])))


def test_rare_and_frequent_grams_count_alike(spark, monkeypatch):
    texts = ["a b c a", "b  c\n", None, "", "a " * 50, "x" * 3000, "a b c a"]
    docs = spark.createDataFrame([(i // 2, t, "en", i % 2 == 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, trusted boolean")
    logs = quality.gram_logs(quality.count_grams(docs))
    found = []
    for most in (400_000, 2, 0):
        monkeypatch.setattr(quality, "FREQUENT_KEYS", most)
        rows = quality.perplexities(docs, logs).collect()
        found.append(sorted((r.doc_id, r.trusted, -1 if r.perplexity is None else r.perplexity) for r in rows))
    assert len(found[0]) == len(texts) and sum(row[2] == -1 for row in found[0]) == 2
    for other in found[1:]:
        assert np.allclose(np.array(found[0], float), np.array(other, float))


def test_repeated_ordinary_words_are_not_accepted(spark):
    pick = random.Random(5)
    words = "the of a house river walks slowly under green trees and old stones while rain falls on many quiet roads".split()
    # Made-up sentences, in which no word follows itself.
    texts = [" ".join(pick.sample(words, 12)) for _ in range(400)]
    repeated = [f"{word} " * 40 for word in ("the", "house", "and", "rain")]
    docs = spark.createDataFrame(list(enumerate(texts + repeated)), "doc_id long, text string").selectExpr("*", "'en' AS lang")
    accepted = {r.doc_id: r.accepted for r in quality.rate(docs, docs.where("doc_id < 400").select("doc_id")).collect()}
    assert np.mean([accepted[i] for i in range(400)]) > 0.95
    assert not any(accepted[i] for i in range(400, 404))


def test_quality_separates_labelled_documents(spark):
    folder = data_dir("sf0.01")
    rated = quality.run_quality(spark, folder).join(table(spark, folder, "labels"), "doc_id").collect()
    good, bad = ([r.accepted for r in rated if r.quality == label] for label in (1, 0))
    assert np.mean(good) > 0.95 and np.mean(bad) < 0.15


def test_quality_on_held_out_labels(spark):
    folder = data_dir("sf0.01")
    labels = table(spark, folder, "labels")
    held_out = toxicity.fold("doc_id", 3) == 1
    rated = quality.rate(table(spark, folder, "documents"), labels.where(~held_out & (labels.quality == 1)))
    found = rated.join(labels.where(held_out), "doc_id").collect()
    good, bad = ([r.accepted for r in found if r.quality == label] for label in (1, 0))
    assert np.mean(good) > 0.9 and np.mean(bad) < 0.2


def test_only_trusted_ids_are_learned_from(spark):
    rows = [(1, "one"), (2, "two"), (2, "too"), (None, "three"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = spark.createDataFrame([(2,), (4,), (9,), (None,)], "doc_id long")
    found = {(r.text, r.trusted) for r in quality._with_trust(docs, ids).collect()}
    assert found == {("one", False), ("two", True), ("too", True), ("three", False), (None, True)}


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", None), (3, "Some text.", None)], "doc_id long, text string, lang string")
    found = quality.rate(docs, docs.select("doc_id").limit(0)).orderBy("doc_id").collect()
    assert [r.accepted for r in found] == [False, False, True]
    assert quality.rate(docs.limit(0), docs.select("doc_id")).count() == 0


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, passes=2):
    """Targets by sharing again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, wanted = set(), share * sum(sizes.values())
    while True:
        left = wanted - sum(passes * sizes[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and left * weight[s] / total > passes * sizes[s]}
        if not over:
            return {s: passes * sizes[s] if s in full else left * weight[s] / total for s in names}
        full |= over


def test_mixing_meets_its_targets(spark):
    pick = random.Random(3)
    rows = [(i, "w " * pick.randint(0, 400), pick.choice(["a", "a", "a", "b", "B", "ü", None])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "9 AS size", "1 AS taken")
    found = mixing.mix(docs, block=16, shard_words=10_000).collect()
    source = {i: s for i, _, s in rows}
    sizes, taken, target = {}, {}, {}
    for r in found:
        s = source[r.doc_id]
        sizes[s], taken[s], target[s] = sizes.get(s, 0) + r.size, taken.get(s, 0) + r.taken, r.target
        assert 0 <= r.taken <= 2 * r.size
    for s, wanted in expected_targets(sizes).items():
        assert target[s] == pytest.approx(wanted) and taken[s] == pytest.approx(wanted, rel=0.02)
    again = mixing.mix(docs.repartition(7), block=16, shard_words=10_000).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in found}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 900


def plain_quotas(wanted, block):
    """Sainte-Laguë, one block after the other."""
    quotas = [0] * len(wanted)
    queue = [(-w, i) for i, w in enumerate(wanted) if w > 0]
    heapq.heapify(queue)
    for _ in range(round(sum(wanted) / block)):
        _, i = heapq.heappop(queue)
        quotas[i] += 1
        heapq.heappush(queue, (-wanted[i] / (2 * quotas[i] + 1), i))
    return quotas


@pytest.mark.parametrize(
    "wanted",
    [
        [30_000.0] * 5 + [4.0] * 1000,
        [7.0] * 300,
        [3.0] * 40,
        [0.0, 0.0],
        [0.0, 1.0, 55.5, 1e6],
        [float(n * n % 997) for n in range(500)],
    ],
)
def test_quotas_equal_plain_apportionment(spark, wanted):
    rows = [(None if i % 2 and len(wanted) == 4 else "s", i, w) for i, w in enumerate(wanted)]
    shards = spark.createDataFrame(rows, "source string, shard long, wanted double")
    found = {r.shard: r.quota for r in mixing.block_quotas(shards, 10).collect()}
    assert [found[i] for i in range(len(wanted))] == plain_quotas(wanted, 10)


def test_mixing_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None), (3, " x\x0by ", "b")], "doc_id long, text string, source string")
    assert [r.size for r in mixing.mix(docs).orderBy("doc_id").collect()] == [0, 0, 2]
    assert mixing.mix(docs.limit(0)).count() == 0


def share_found(spark, x, **settings):
    """The share of true neighbours that the search finds for every fiftieth row of ``x``; checks every score."""
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), **settings).collect()
    size = np.sqrt((x * x).sum(axis=1))
    hits = 0
    for r in found:
        score = (x * x[r.query_id]).sum(axis=1) / (size * size[r.query_id])
        assert score[r.vec_id] == r.score and r.vec_id != r.query_id
        score[r.query_id] = -2
        hits += r.vec_id == np.lexsort((np.arange(len(x)), -score))[r.rank - 1]
    assert len(found) == len(x) // 10
    return hits / len(found)


@pytest.mark.parametrize("spread", [0.4, 3.0])
def test_vector_search_against_brute_force(spark, monkeypatch, spread):
    # Far more vectors than the tree is fitted on, in tight clusters or nearly without any.
    monkeypatch.setattr(vector_search, "SAMPLE_VECTORS", 600)
    monkeypatch.setattr(vector_search, "LEAF_SAMPLES", 20)
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 250)
    random_numbers = np.random.default_rng(8)
    centres = random_numbers.normal(size=(12, 16))
    x = centres[random_numbers.integers(0, 12, 3000)] + spread * random_numbers.normal(size=(3000, 16))
    x[100:400] = x[100]  # one vector very often
    assert share_found(spark, x) >= 0.9

    def misled(tree, *_):
        tree.visits = 1
        tree.root.centres = -tree.root.centres

    # Only vectors of visited leaves are found, so a tree that leads astray finds few neighbours.
    monkeypatch.setattr(vector_search.Tree, "calibrate", misled)
    assert share_found(spark, x) < 0.3


def test_repeated_vector_ids_are_candidates_each(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, round(r.score, 3)) for r in found] == [(1, 0.707), (1, 0.707), (1, 0.0)]


def test_vector_search_of_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [2.0, 0.0]), (7, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(vectors, vectors).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [(0, 1, 6), (0, 2, 1), (1, 1, 0), (1, 2, 6), (6, 1, 0), (6, 2, 1)]
    assert vector_search.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_rows_without_an_id_stay_in_the_mix(spark):
    rows = [(None, "a b c d " * 40, "x")] * 3 + [(5, "e f g " * 50, "x"), (5, "h " * 20, "x"), (6, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS copies", "2 AS size")
    taken = {(r.doc_id, r.size): r.taken for r in mixing.mix(docs, share=2.0, block=1).collect()}
    mixed = mixing.mixed_documents(docs, share=2.0, block=1)
    assert mixed.columns == docs.columns
    counts = {(i, len((text or "").split())): 0 for i, text, _ in rows}
    for r in mixed.collect():
        counts[r.doc_id, len(r.text.split())] += 1
    # Every source's words are taken twice, so each row comes twice.
    assert counts == {(None, 160): 6, (5, 150): 2, (5, 20): 2, (6, 0): 0}
    assert taken == {(None, 160): 320, (5, 150): 300, (5, 20): 40, (6, 0): 0}
