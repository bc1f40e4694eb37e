"""How the sources of each language differ from it and from each other, and in which terms.

The measure of a term is the squared difference of its two shares over the
second share, in whole billionths, so that results are exact.  It grows with
the count in the source and falls with that in the language.  So the highest
terms of a source are found without scoring all: a term that ``k`` others
dominate, with as many or more occurrences in the source, as few or fewer in
the language, and an earlier place in byte order, cannot be among the first
``k``.  Each partition keeps the terms that fewer dominate (its skyband), and
only these are ranked.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselens.llm.storage import stored, table
from courselens.operators.ranking import top_k_per_group

# Letters: all characters but those of ASCII that are none.
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
DOCUMENTS = 3
TOP_TERMS = 200
TERMS_AT_ONCE = 200_000
GROUP = ["lang", "source"]


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term in each group, and how many documents have it."""

    names, types = [*GROUP, "term", "n", "docs"], [pa.string()] * 3 + [pa.int64()] * 2

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = defaultdict(Counter)
        having: dict = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in found.items():
                columns = [[lang] * len(counts), [source] * len(counts), list(counts), list(counts.values())]
                columns.append([having[lang, source][term] for term in counts])
                yield pa.RecordBatch.from_arrays([pa.array(*c) for c in zip(columns, types)], names=names)
            found.clear()
            having.clear()

        for batch in batches:
            terms = 0
            for text, *group in zip(batch["text"], batch["lang"].to_pylist(), batch["source"].to_pylist()):
                group, words = tuple(group), TERM.findall(text.as_py().encode().lower().decode())
                terms += len(words)
                found[group].update(words)
                having[group].update(set(words))
                if terms > TERMS_AT_ONCE and sum(map(len, found.values())) > TERMS_AT_ONCE:
                    yield from rows()
                    terms = 0
        yield from rows()

    counted = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def billionths(part: Column, whole: Column) -> Column:
    """``part`` of ``whole`` in billionths, rounded down; three digits at a time, so that large counts don't overflow."""
    result, rest = F.lit(0), part
    for _ in range(3):
        digits = rest * 1000
        result = result * 1000 + F.call_function("div", digits, whole)
        rest = digits % whole
    return result


def share(n: Column, total: Column, terms: Column) -> Column:
    """Share of a term with ``n`` occurrences, of ``terms`` with ``total`` in all, when each has one more; never 0."""
    return 1 + billionths(n + 1, F.greatest(total + terms, F.lit(1)))


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def skyband(terms: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """``terms`` (lang, source, term, n, lang_n) without those that ``k`` others of their group and partition dominate."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, names, rarity = None, [], array("q")
        for batch in batches:
            kept = []
            columns = (batch[c].to_pylist() for c in (*GROUP, "term", "lang_n"))
            for row, (lang, source, term, lang_n) in enumerate(zip(*columns)):
                if current != (lang, source):
                    current, names, rarity = (lang, source), [], array("q")
                # Terms with more occurrences in the group came first; these have an earlier name too.
                earlier = bisect(names, term)
                if earlier >= k and np.count_nonzero(np.frombuffer(rarity, np.int64, earlier) <= lang_n) >= k:
                    continue
                names.insert(earlier, term)
                rarity.insert(earlier, lang_n)
                kept.append(row)
            yield batch.take(pa.array(kept, pa.int64()))

    return terms.sortWithinPartitions(*GROUP, F.desc("n"), "lang_n", "term").mapInArrow(run, terms.schema)


def _between_sources(scored: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the difference of each source from every other of its language, over all terms.

    Most terms are missing from most sources, where all have the same share.
    So all terms are first taken as missing from the other source, or from
    both, by how many have which share; then terms that both have are put right.
    """
    groups = groups.select(*GROUP, "terms", "lang_terms", "missing")
    other = groups.select("lang", *(F.col(c).alias(f"other_{c}") for c in ("source", "terms", "missing")))
    pairs = groups.join(other, "lang").where("source <> other_source")
    keys = ["lang", "source", F.col("other_source").alias("item")]
    p, q, p0, q0 = (F.col(c) for c in ("p", "other_p", "missing", "other_missing"))

    neither = F.col("lang_terms") - F.col("terms") - F.col("other_terms")
    parts = [pairs.select(*keys, (neither * difference(p0, q0)).alias("value"))]
    shares = stored(scored.groupBy(*GROUP, "p").agg(F.count("*").alias("n")), "term_shares")
    parts.append(pairs.join(shares, GROUP).select(*keys, (F.col("n") * difference(p, q0)).alias("value")))
    theirs = shares.select("lang", F.col("source").alias("other_source"), F.col("p").alias("other_p"), "n")
    parts.append(pairs.join(theirs, ["lang", "other_source"]).select(*keys, (F.col("n") * difference(p0, q)).alias("value")))
    own = scored.select(*GROUP, "term", "p", "missing")
    theirs = own.select("lang", "term", *(F.col(c).alias(f"other_{c}") for c in ("source", "p", "missing")))
    both = difference(p, q) - difference(p, q0) - difference(p0, q) + difference(p0, q0)
    parts.append(own.join(theirs, ["lang", "term"]).where("source <> other_source").select(*keys, both.alias("value")))
    # Each part is added up by itself, so that no row is held for a term.
    sums = [part.groupBy(*GROUP, "item").agg(F.sum("value").alias("value")) for part in parts]
    return reduce(DataFrame.union, sums).groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, documents: int = DOCUMENTS, k: int = TOP_TERMS) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every language and source in ``docs`` (text, lang, source).

    Nulls count as empty.  A language keeps the terms that at least
    ``documents`` of its documents have.  In part ``pair``, ``item`` is another
    source of the language and ``value`` the difference from it over all kept
    terms: 0 if there are none.  In part ``term``, ``item`` is one of the ``k``
    kept terms by which the source exceeds its language the most.  Ranks go by
    falling value, then by ``item`` in byte order.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", *GROUP)))
    counts = stored(term_counts(docs), "term_counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = stored(
        counts.drop("docs").join(terms.where(F.col("docs") >= documents).drop("docs"), ["lang", "term"]), "kept_terms"
    )
    sizes = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"), F.count("*").alias("terms"))
    of_lang = kept.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(
        F.sum("lang_n").alias("lang_total"), F.count("*").alias("lang_terms")
    )
    groups = docs.select(*GROUP).distinct().join(sizes, GROUP, "left").join(of_lang, "lang", "left").na.fill(0)
    groups = groups.withColumn("missing", share(F.lit(0), F.col("total"), F.col("lang_terms")))
    groups = stored(groups, "source_groups")
    scored = kept.join(groups, GROUP).withColumns(
        {
            "p": share(F.col("n"), F.col("total"), F.col("lang_terms")),
            "q": share(F.col("lang_n"), F.col("lang_total"), F.col("lang_terms")),
        }
    )
    columns = [*GROUP, "part", "item", "value", "rank"]
    by_value = [F.desc("value"), F.asc("item")]
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(*by_value))
    pairs = _between_sources(scored, groups).withColumns({"part": F.lit("pair"), "rank": rank})

    above = scored.where("p > q").select(*GROUP, "term", "n", "lang_n", "p", "q")
    candidates = skyband(above, k).select(
        *GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value")
    )
    return pairs.select(columns).union(top_k_per_group(candidates, GROUP, by_value, k).select(columns))


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of all documents."""
    return source_divergence(table(spark, data_dir, "documents"))
