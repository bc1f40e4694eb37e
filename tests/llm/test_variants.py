"""Spelling variants, source divergence and fingerprint groups, against plain loops over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from courselens.llm import divergence, simhash, spelling

DOCS = "doc_id long, text string, lang string, source string"


def frame(spark, rows):
    """Documents with extra columns whose names clash with those of results."""
    return spark.createDataFrame(rows, DOCS).selectExpr("*", "1 AS n", "'x' AS word", "2 AS id", "3 AS rank", "4 AS print")


def lowered(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(texts) -> set[tuple]:
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lowered(t or "")) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def variant_texts() -> list[str | None]:
    pick = random.Random(3)
    texts: list[str | None] = [None, "", " 12 ", "short words only"]
    # A chain of forms, a tie between two forms, letters beyond ASCII, one very long word, and a very long text.
    texts += ["Trainings " * 300, "traiings " * 30, "trainingz " * 25, "traiigs " * 3, "PLATFORM " * 40 + "platforn " * 40 + "platforx " * 2]
    texts += ["Größenwahn " * 30 + "größenwahm " * 2 + "GRÖßENWAHN", "a" * 5000 + " " + "a" * 5000 + " " + ("b" + "a" * 4999 + " ") * 2]
    stems = ["".join(pick.choice("abcd") for _ in range(pick.randint(6, 11))) for _ in range(150)]
    for stem in stems:
        for _ in range(4):
            at = pick.randrange(len(stem))
            changed = stem[:at] + pick.choice(["", "a", "b", stem[at] + "c"]) + stem[at + 1 :]
            texts.append(" ".join([changed] * pick.choice([1, 2, 3, 30])))
    return texts


def test_spelling_variants_are_those_of_a_plain_loop(spark):
    texts = variant_texts()
    docs = frame(spark, [(i, text, "en", "s") for i, text in enumerate(texts)])
    got = [tuple(r) for r in spelling.document_variants(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_variants(texts)
    assert ("traiigs", "traiings", "trainings") in {r[:3] for r in got}


def test_near_words_in_many_small_tiles(spark):
    words = spelling.word_counts(frame(spark, [(1, " ".join(filter(None, variant_texts())), None, None)]))
    whole, cut = (Counter(map(tuple, spelling.near_words(words, rows).collect())) for rows in (10_000, 7))
    assert whole == cut and max(whole.values()) == 1


def test_no_documents_have_no_variants(spark):
    assert spelling.document_variants(frame(spark, [])).count() == 0


def expected_fingerprint(text: str | None) -> int:
    words = lowered(text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def expected_components(prints: list[int], ids: list[int]) -> list[int]:
    component = list(ids)
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if component[i] > component[j] and (a ^ b).bit_count() <= 4:
                    component[i], changed = component[j], True
    return component


def test_fingerprint_groups_are_those_of_a_plain_loop(spark):
    pick = random.Random(5)
    texts: list[str | None] = [None, "", "\t\n", "one", "ONE", "one two", "a b c d e", "word " * 70_000]
    for _ in range(12):
        base = [f"w{pick.randrange(500)}" for _ in range(pick.choice([30, 400]))]
        for _ in range(6):
            base[pick.randrange(len(base))] = f"w{pick.randrange(500)}"
            texts.append(" ".join(base))
    ids = list(range(len(texts), 0, -1))
    rows = simhash.similar_groups(frame(spark, [(i, t, "en", "s") for i, t in zip(ids, texts)])).collect()
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows}
    prints = [expected_fingerprint(text) for text in texts]
    assert got == dict(zip(ids, zip(prints, expected_components(prints, ids))))


@pytest.mark.parametrize("tile_rows", [10_000, 5])
def test_similar_fingerprints_are_connected(spark, tile_rows):
    pick = random.Random(6)
    prints = set()
    for _ in range(30):
        value = pick.getrandbits(64)
        for _ in range(8):
            for _ in range(pick.randint(0, 4)):
                value ^= 1 << pick.randrange(64)
            prints.add(value)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in sorted(prints)]
    links = simhash.similar_fingerprints(spark.createDataFrame(signed, "print long"), tile_rows=tile_rows).collect()
    order = [p for (p,) in sorted(signed)]
    root = {p: p for p in order}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links:
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
        root[max(find(a), find(b))] = min(find(a), find(b))
    bits = [p & (1 << 64) - 1 for p in order]
    assert [find(p) for p in order] == expected_components(bits, order)


def test_fingerprints_of_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "a b c d e f", None, None), (7, "a b c d e f", None, None), (7, "quite another text here", None, None)]
    got = simhash.similar_groups(frame(spark, rows)).collect()
    assert sorted((r.doc_id is None, r.component_id) for r in got if r.doc_id is None) == [(True, None)]
    assert [r.component_id for r in got if r.doc_id] == [7, 7]
    assert simhash.similar_groups(frame(spark, [])).count() == 0


def expected_divergence(rows, k) -> set[tuple]:
    counts, having = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lowered(text or ""))
        counts[lang or "", source or ""].update(words)
        having[lang or ""].update(set(words))
    result = set()
    for lang in having.keys() | {key[0] for key in counts}:
        terms = [t for t, n in having[lang].items() if n >= 3]
        sources = [s for of, s in counts if of == lang]

        def shares(c):
            total = sum(c[t] for t in terms)
            return {t: 1 + 1_000_000_000 * (c[t] + 1) // (total + len(terms)) for t in terms}

        of_source = {s: shares(counts[lang, s]) for s in sources}
        of_lang = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s, p in of_source.items():
            others = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in terms), u.encode()) for u, q in of_source.items() if u != s]
            above = [t for t in terms if counts[lang, s][t] and p[t] > of_lang[t]]
            best = sorted((-((p[t] - of_lang[t]) ** 2 // of_lang[t]), t.encode()) for t in above)[:k]
            for part, items in (("pair", sorted(others)), ("term", best)):
                result |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return result


@pytest.mark.parametrize("k", [3, 200])
def test_source_divergence_is_that_of_a_plain_loop(spark, k):
    pick = random.Random(8)
    rows = [(1, None, "en", "a"), (2, "", None, None), (3, "alone", "fr", "a"), (3, "!!", "fr", "b"), (4, "Same same " * 9000, "en", "b")]
    for i in range(150):
        source = pick.choice(["a", "b", "c", None, "A;"])
        words = (f"{pick.choice('äbcdß😀')}{chr(97 + int(pick.expovariate(0.3)) % 26)}" for _ in range(pick.randint(0, 60)))
        rows.append((i, " ".join(words), pick.choice(["en", "de"]), source))
    got = [tuple(r) for r in divergence.source_divergence(frame(spark, rows), k=k).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_divergence(rows, k)


def test_skyband_drops_only_dominated_terms(spark):
    pick = random.Random(9)
    names = [f"t{i:03}" for i in range(300)]
    terms = [("en", "a", name, pick.randint(1, 9), pick.randint(10, 19)) for name in names]
    table = spark.createDataFrame(terms, "lang string, source string, term string, n long, lang_n long").coalesce(1)
    kept = {tuple(r) for r in divergence.skyband(table, 4).collect()}
    dominating = {t: sum(o != t and o[3] >= t[3] and o[4] <= t[4] and o[2] < t[2] for o in terms) for t in terms}
    assert kept == {t for t, n in dominating.items() if n < 4}


def test_large_counts_keep_their_billionths(spark):
    part, whole = 60_000_000_000_001, 90_000_000_000_007
    row = spark.range(1).selectExpr(f"{part}L AS part", f"{whole}L AS whole")
    assert row.select(divergence.billionths(row.part, row.whole)).first()[0] == part * 1_000_000_000 // whole


def test_no_documents_have_no_divergence(spark):
    assert divergence.source_divergence(frame(spark, [])).count() == 0
