"""Property checks of the building blocks against plain-Python versions."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courselens.functions.parsing import parse_double, parse_int
from courselens.functions.rules import score_points
from courselens.operators.ranking import rank_all, top_k_per_group
from courselens.plans.view_loader import merge_views
from courselens.sources.tables import SCHEMAS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

words = st.text(alphabet="abcxyz_0", min_size=1, max_size=4)


@SETTINGS
@given(st.dictionaries(words, st.integers(1, 5), max_size=40))
def test_rank_all_numbers_the_sorted_order(spark, counts):
    df = spark.createDataFrame(list(counts.items()), "word string, count bigint").repartition(5)
    got = sorted((r["rank"], r.word, r["count"]) for r in rank_all(df, [F.desc("count"), F.asc("word")]).collect())
    want = [(i + 1, w, c) for i, (w, c) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0])))]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("ABC"), words, st.integers(0, 9)), max_size=60), st.integers(1, 4))
def test_top_k_per_group_matches_brute_force(spark, rows, k):
    df = spark.createDataFrame(rows, "g string, w string, n int")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.desc("n"), F.asc("w")], k).select("g", "rank", "w", "n").collect())
    want = []
    for g in sorted({r[0] for r in rows}):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        want += [(g, i + 1, r[1], r[2]) for i, r in enumerate(ordered[:k])]
    assert got == sorted(want)


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-. a\n", max_size=6),
    st.integers(-10**6, 10**6).map(str),
)


@SETTINGS
@given(st.lists(texts, max_size=25))
def test_strict_number_parsing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [tuple(r) for r in df.select(parse_int(F.col("t")), parse_double(F.col("t"))).collect()]

    def as_int(v):
        if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
            return None
        n = int(v)
        return n if -(2**31) <= n < 2**31 else None

    def as_double(v):
        if v is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v):
            return None
        return float(v)

    assert got == [(as_int(v), as_double(v)) for v in values]


@SETTINGS
@given(st.lists(st.integers(1, 40).flatmap(lambda n: st.tuples(st.integers(0, n), st.just(n))), min_size=1, max_size=30))
def test_score_points_bands(spark, pairs):
    df = spark.createDataFrame(pairs, "seen int, total int")
    got = [r.p for r in df.select(score_points(F.col("seen") / F.col("total")).alias("p")).collect()]

    def band(share):
        return 10 if share >= 0.9 else 4 if share >= 0.5 else 2 if share >= 0.25 else 0

    assert got == [band(s / t) for s, t in pairs]


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.integers(1, 3), st.integers(0, 2), st.integers(0, 5), st.sampled_from(["s1", "s2", "s3"])),
        min_size=1,
        max_size=40,
    )
)
def test_merge_views_keeps_earliest_arrival(spark, raw):
    import datetime as dt

    base = dt.datetime(2026, 1, 1)
    rows = [(u, c, base + dt.timedelta(hours=v), base + dt.timedelta(days=1, minutes=r), s) for u, c, v, r, s in raw]
    df = spark.createDataFrame(rows, SCHEMAS["chapter_views"]).repartition(3)
    got = sorted(tuple(r) for r in merge_views(df).collect())
    best = {}
    for u, c, v, r, s in rows:
        key = (u, c, v)
        if key not in best or (r, s) < best[key]:
            best[key] = (r, s)
    assert got == sorted(k + v for k, v in best.items())


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(1, 4), st.sampled_from(["2025-09-30", "2025-10-31", "2025-11-30"]), st.one_of(st.none(), st.sampled_from(["DE", "US"]))),
        max_size=30,
        unique_by=lambda r: (r[0], r[1]),
    )
)
def test_latest_per_key_keeps_the_newest_row(spark, rows):
    from courselens.operators.relational import latest_per_key

    df = spark.createDataFrame(rows, "customer_id int, observation_date string, country string")
    got = sorted(tuple(r) for r in latest_per_key(df, "customer_id", "observation_date", ["country"]).collect())
    newest = {}
    for c, d, country in rows:
        if c not in newest or d > newest[c][0]:
            newest[c] = (d, country)
    assert got == sorted((c, v[1]) for c, v in newest.items())


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 1)), max_size=40))
def test_label_rates_match_counting(spark, pairs):
    from courselens.ml.metrics import binary_label_rates

    df = spark.createDataFrame(pairs, "label int, prediction int")
    got = {r.label: (r.tpr, r.fpr, r.recall) for r in binary_label_rates(df).collect()}

    def rate(num, den):
        return None if den == 0 else num / den

    for c in (0, 1):
        pos = sum(1 for y, _ in pairs if y == c)
        neg = len(pairs) - pos
        tp = sum(1 for y, p in pairs if y == c and p == c)
        fp = sum(1 for y, p in pairs if y != c and p == c)
        recall = rate(sum(1 for y, p in pairs if y == 1 and p == 1), sum(1 for y, _ in pairs if y == 1))
        assert got[c] == (rate(tp, pos), rate(fp, neg), recall)
