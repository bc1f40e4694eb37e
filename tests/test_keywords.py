"""Subtitle keyword extraction: cleaning order, rankings and SQL cross-checks."""

from __future__ import annotations

import pytest

from courselens.plans import keywords as K
from courselens.sources.tables import SCHEMAS

from conftest import check_against_sql, data_dir, odd_dir

CASES = [
    (K.run_top_keywords, K.TOP_KEYWORDS_SQL, True),
    (K.run_subtitle_word_counts, K.SUBTITLE_WORD_COUNTS_SQL, False),
    (K.run_subtitle_tokens, K.SUBTITLE_TOKENS_SQL, False),
    (K.run_top_keywords_by_file, K.TOP_KEYWORDS_BY_FILE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, ordered):
    path = odd_dir() if folder == "odd" else data_dir(folder)
    check_against_sql(job(spark, path), path, sql, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_is_complete_and_ordered(spark, folder):
    path = odd_dir() if folder == "odd" else data_dir(folder)
    # Few shuffle partitions would hide ordering mistakes across partitions; use many.
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = [tuple(r) for r in K.run_keyword_ranking_export(spark, path).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    from conftest import sql_rows

    assert got == sql_rows(path, K.KEYWORD_RANKING_EXPORT_SQL)


def test_cleaning_order(spark):
    lines = spark.createDataFrame(
        [
            ("a.srt", 1, "The cat, the CAT! a a, 42 mp3 -- café  "),
            ("a.srt", 2, "1"),
            ("a.srt", 3, "00:00:01,099 --> 00:00:04,263"),
            ("a.srt", 4, ""),
        ],
        SCHEMAS["subtitle_lines"],
    )
    stop = lines.sparkSession.createDataFrame([("the",), ("The ",)], "word string")
    counts = {r.word: r["count"] for r in K.word_counts(lines, stop).collect()}
    assert counts == {"cat": 2, "a": 1, "mp3": 1, "caf": 1}
    tokens = [tuple(r) for r in K.subtitle_tokens(lines).where("line_no = 1").orderBy("position").collect()]
    assert [t[3] for t in tokens] == "The cat, the CAT! a a, 42 mp3 -- café".split(" ")


def test_export_is_one_csv_file(spark):
    import os
    import tempfile

    path = data_dir("sf0.001")
    lines = spark.read.parquet(f"{path}/subtitle_lines.parquet")
    stop = spark.read.parquet(f"{path}/stopwords.parquet")
    out = tempfile.mkdtemp(prefix="export-")
    K.export_keyword_ranking(lines, stop, out)
    parts = [f for f in os.listdir(os.path.join(out, "keyword_ranking")) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, "keyword_ranking", parts[0]), encoding="utf-8") as handle:
        rows = [line.rstrip("\n").split(",") for line in handle][1:]
    assert [int(r[0]) for r in rows] == list(range(1, len(rows) + 1))
