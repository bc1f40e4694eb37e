"""Keywords spoken in the course videos, from subtitle lines.

Cleaning, in order: strip trailing spaces, split at every single space, keep
tokens longer than one character, delete characters outside ASCII
``[A-Za-z0-9_]``, drop empty results, lower-case, drop exact stop-word
matches, drop all-digit tokens.  Length is judged before characters are
deleted, so ``x,`` survives as ``x`` while ``x`` is dropped, and ``Café``
becomes ``caf``.

The stop list meets the words in an anti join, which Spark broadcasts while the
list is small; counting combines on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens.functions.text import clean_token, is_number, space_tokens
from courselens.operators.ranking import rank_all, top_k, top_k_per_group
from courselens.session import job_dir
from courselens.sources.tables import read_table


def _word_order():
    """Count descending, then word ascending (code-point order)."""
    return [F.desc("count"), F.asc("word")]


def subtitle_tokens(lines: DataFrame) -> DataFrame:
    """One row per space-separated token: file_name, line_no, 1-based position, token."""
    return lines.select(
        "file_name", "line_no", F.posexplode(space_tokens(F.col("line"))).alias("pos", "token")
    ).select("file_name", "line_no", (F.col("pos") + 1).cast("int").alias("position"), "token")


def meaningful_words(lines: DataFrame, stopwords: DataFrame, keep=("file_name",)) -> DataFrame:
    """Cleaned words, one row per occurrence, with the ``keep`` columns of their line."""
    tokens = lines.select(*keep, F.explode(space_tokens(F.col("line"))).alias("token"))
    words = (
        tokens.where(F.length("token") > 1)
        .select(*keep, clean_token(F.col("token")).alias("word"))
        .where(F.col("word") != F.lit(""))
    )
    stop = stopwords.select("word").distinct()
    return words.join(stop, "word", "left_anti").where(~is_number(F.col("word")))


def word_counts(lines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Occurrences of every meaningful word over all lines."""
    return (
        meaningful_words(lines, stopwords, keep=())
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_keywords(lines: DataFrame, stopwords: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties by word ascending, ranked 1..k."""
    return top_k(word_counts(lines, stopwords), _word_order(), k).select("rank", "word", "count")


def top_keywords_by_file(lines: DataFrame, stopwords: DataFrame, k: int = 10) -> DataFrame:
    """Per subtitle file, its ``k`` most frequent words."""
    counts = (
        meaningful_words(lines, stopwords, keep=("file_name",))
        .groupBy("file_name", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return top_k_per_group(counts, ["file_name"], _word_order(), k).select(
        "file_name", "rank", "word", "count"
    )


def keyword_ranking(lines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Every word ranked 1, 2, 3, ... by count descending, then word."""
    return rank_all(word_counts(lines, stopwords), _word_order()).select("rank", "word", "count")


def export_keyword_ranking(lines: DataFrame, stopwords: DataFrame, out_dir: str) -> DataFrame:
    """Write the whole ranking as one CSV file in rank order; return it as read back.

    Ranks are computed in parallel; only the final single-file write runs in
    one task, streaming the already-sorted partitions in order.
    """
    path = f"{out_dir}/keyword_ranking"
    ranked = keyword_ranking(lines, stopwords)
    ranked.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
    return lines.sparkSession.read.schema("rank bigint, word string, count bigint").option(
        "header", True
    ).csv(path)


def write_top_keywords(lines: DataFrame, stopwords: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """Write the top-``k`` ranking under ``out_dir`` and return it as read back."""
    path = f"{out_dir}/top_keywords"
    top_keywords(lines, stopwords, k).coalesce(1).write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.parquet(path)


# --------------------------------------------------------------------------
# Jobs over a data folder


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "subtitle_lines"), read_table(spark, data_dir, "stopwords")


def run_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_top_keywords(*_inputs(spark, data_dir), job_dir(spark, "top_keywords"))


def run_subtitle_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts(*_inputs(spark, data_dir))


def run_subtitle_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return subtitle_tokens(read_table(spark, data_dir, "subtitle_lines"))


def run_keyword_ranking_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_keyword_ranking(*_inputs(spark, data_dir), job_dir(spark, "keyword_ranking"))


def run_top_keywords_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_keywords_by_file(*_inputs(spark, data_dir))


# --------------------------------------------------------------------------
# The same reports in plain SQL over the exported tables.

_WORDS_SQL = """
WITH lines AS (SELECT file_name, rtrim(line, ' ') AS line FROM subtitle_lines),
tokens AS (
  SELECT file_name, unnest(string_split(line, ' ')) AS token FROM lines WHERE line <> ''),
words AS (
  SELECT file_name, lower(regexp_replace(token, '[^A-Za-z0-9_]', '', 'g')) AS word
  FROM tokens WHERE length(token) > 1),
kept AS (
  SELECT file_name, word FROM words
  WHERE word <> '' AND word NOT IN (SELECT word FROM stopwords)
    AND NOT regexp_full_match(word, '[0-9]+'))
"""

SUBTITLE_WORD_COUNTS_SQL = _WORDS_SQL + "SELECT word, count(*) AS count FROM kept GROUP BY word"

TOP_KEYWORDS_SQL = _WORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank, word,
       count(*) AS count
FROM kept GROUP BY word ORDER BY count DESC, word LIMIT 10
"""

KEYWORD_RANKING_EXPORT_SQL = _WORDS_SQL + """
SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS rank, word, count(*) AS count
FROM kept GROUP BY word ORDER BY rank
"""

TOP_KEYWORDS_BY_FILE_SQL = _WORDS_SQL + """,
counts AS (SELECT file_name, word, count(*) AS count FROM kept GROUP BY file_name, word)
SELECT file_name, rank, word, count FROM (
  SELECT file_name, word, count,
         CAST(row_number() OVER (PARTITION BY file_name ORDER BY count DESC, word) AS INTEGER) AS rank
  FROM counts)
WHERE rank <= 10
"""

SUBTITLE_TOKENS_SQL = """
SELECT file_name, line_no, CAST(generate_subscripts(parts, 1) AS INTEGER) AS position,
       unnest(parts) AS token
FROM (SELECT file_name, line_no, string_split(rtrim(line, ' '), ' ') AS parts
      FROM subtitle_lines WHERE rtrim(line, ' ') <> '')
"""
