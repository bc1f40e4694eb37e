"""Exact and near duplicates and repeated passages, against brute force on small made-up texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from conftest import check_against_sql, data_dir

from courselens.llm import exact_dedup, near_dedup, substring_dedup
from courselens.llm.components import connected_components
from courselens.llm.words import ROWS_AT_ONCE

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, first=1):
    """Documents with these made-up texts, numbered from ``first``; an extra column has a clashing name."""
    rows = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts, first)]
    return spark.createDataFrame(rows, DOCS).selectExpr("*", "'x' AS kept", "1 AS id", "2 AS n")


def varied_texts() -> list[str | None]:
    """Random word lists, copies with a few words changed, very short and very long ones, and empty ones."""
    pick = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts: list[str | None] = [None, "", " \n\t", "a", "A", "a b", "a b c", "x " * 30_000]
    for size in (3, 5, 9, 10, 18, 19, 20, 21, 40, 60, 100, 200):
        base = [pick.choice(vocabulary) for _ in range(size)]
        texts.append(" ".join(base))
        for _ in range(8):
            copy = list(base)
            for _ in range(pick.randint(0, max(1, size // 25))):
                at = pick.randrange(len(copy))
                copy[at : at + 1] = pick.choice([[], [pick.choice(vocabulary)], [copy[at], "extra"]])
            texts.append(" ".join(copy))
    # One hub and many copies that differ from it less than from each other.
    hub = [pick.choice(vocabulary) for _ in range(120)]
    for i in range(60):
        copy = list(hub)
        for _ in range(i % 6):
            copy[pick.randrange(120)] = f"own{pick.random()}"
        texts.append(" ".join(copy))
    return texts


def shingles(text: str | None, words: int) -> frozenset:
    found = (text or "").encode().lower().split()
    return frozenset(tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


def brute_components(texts, words, part, whole):
    sets = [shingles(text, words) for text in texts]
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and whole * len(a & b) >= part * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i + 1: (len(sets[i]), root(i) + 1) for i in range(len(sets))}


@pytest.mark.parametrize("words, similarity", [(3, (9, 10)), (5, (4, 5)), (1, (1, 2))])
def test_near_duplicates_equal_brute_force(spark, words, similarity):
    texts = varied_texts()
    found = near_dedup.near_duplicate_groups(frame(spark, texts), words, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(texts, words, *similarity)


def test_near_duplicates_of_odd_rows(spark):
    docs = frame(spark, ["a b c d e f", None, "a b c d e f"])
    odd = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    found = near_dedup.near_duplicate_groups(docs.select("doc_id", "text").union(odd)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (2, 2), (3, 1), (3, 1)]
    assert near_dedup.near_duplicate_groups(docs.limit(0)).count() == 0
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_components_of_a_long_chain(spark):
    order = list(range(1, 80))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (5, 5)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(order, 1), 100: 100, 101: 100}


def test_duplicate_groups_match_sql(spark):
    check_against_sql(
        exact_dedup.run_duplicate_groups(spark, data_dir()), data_dir(), exact_dedup.DUPLICATE_GROUPS_SQL
    )


def test_exact_duplicates_of_odd_rows(spark):
    docs = frame(spark, ["a b", "ab", " a\tb\n", None, "", "  ", "long " * 50_000, "a b"])
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs).collect()}
    assert found == {
        1: (3, 3, False), 2: (3, 3, False), 3: (3, 3, True), 4: (6, 3, False), 5: (6, 3, False), 6: (6, 3, True),
        7: (7, 1, True), 8: (8, 1, True),
    }
    twice = docs.union(docs)
    assert sum(r.kept for r in exact_dedup.duplicate_groups(twice).collect()) == 4
    once = exact_dedup.without_duplicates(twice)
    assert once.columns == docs.columns and sorted(r.doc_id for r in once.collect()) == [3, 6, 7, 8]
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def brute_removal(texts, window):
    first, out = {}, {}
    for i, text in enumerate(texts, 1):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            if first.setdefault(tuple(words[at : at + window]), i) != i:
                gone[at : at + window] = [True] * window
        out[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


def test_repeated_passages_equal_brute_force(spark):
    pick = random.Random(9)
    passages = [" ".join(pick.choice("abcdefgh") * pick.randint(1, 3) for _ in range(n)) for n in (49, 50, 51, 120)]
    texts = [None, "", "word", passages[3], passages[3] + "  ", "z " * 300, "z " * 200]
    for _ in range(60):
        own = [f"u{pick.random()}" for _ in range(pick.randint(0, 80))]
        at = pick.randint(0, len(own))
        texts.append(" ".join([*own[:at], pick.choice(passages), *own[at:], pick.choice(passages)]))
    found = substring_dedup.without_repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == brute_removal(texts, 50)


def test_repeated_passages_of_odd_rows(spark):
    passage = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, passage), (1, passage), (2, passage), (2, passage)], "doc_id long, text string")
    found = substring_dedup.without_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (1, 0), (2, 60), (2, 60)]
    assert substring_dedup.without_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_passages_of_one_id_with_several_texts(spark):
    passage, other = " ".join(map(str, range(60))), " ".join(f"o{i}" for i in range(70))
    rows = [(1, passage), (2, "short"), (2, "a b " + passage), (2, other), (2, other + " end"), (3, other), (3, None), (3, "x " + passage + " y")]
    found = substring_dedup.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found) == sorted(
        [(1, 60, 0, passage), (2, 1, 0, "short"), (2, 62, 60, "a b"), (2, 70, 0, other), (2, 71, 0, other + " end")]
        + [(3, 70, 70, ""), (3, 0, 0, ""), (3, 62, 60, "x y")]
    )


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    base = " ".join(f"w{i}" for i in range(80))
    rows = [(1, base), (5, base + " more"), (7, base + " more"), (7, "a text of its own with quite other words")]
    rows += [(8, base), (8, base), (None, base), (None, None), (9, base + " and more"), (9, "something else for once")]
    docs = spark.createDataFrame([(i, text, "en", "s", 0) for i, text in rows], DOCS)
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    # The near copy of 7 is known by its equal, 5; those of 9 are not told apart, so neither is lost.
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        (i or 0, text or "") for i, text in rows if i not in (5, 8) and (i, text) != (7, base + " more")
    )


def test_texts_pass_the_prefix_scan_in_small_pieces():
    batch = pa.RecordBatch.from_pydict({"text": [f"text {i}" for i in range(3 * ROWS_AT_ONCE + 1)]})
    found = list(exact_dedup._lengths_and_prefixes([batch]))
    assert max(map(len, found)) <= ROWS_AT_ONCE
    assert sum(map(len, found)) == len(batch)


def test_shingle_counts_need_one_python_worker_a_task(spark, monkeypatch):
    docs = spark.createDataFrame([("a b c d",), ("a b c",), ("a b c",), ("",), (None,)], "text string").repartition(3)
    # An RDD made from the rows would put a second worker behind the first.
    monkeypatch.setattr(type(docs), "rdd", property(lambda df: pytest.fail("rows leave the DataFrame")))
    counts, sizes = near_dedup._count_buckets(docs, 3)
    assert sorted(counts[counts > 0]) == [1, 3]
    assert sizes[:4].tolist() == [2, 2, 1, 0]
