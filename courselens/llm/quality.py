"""Text quality by the perplexity of an interpolated modified Kneser-Ney model.

The model predicts each character of a text from the four before it, across
words, and is trained on trusted text only.  Documents that it finds much less,
or much more, predictable than trusted ones of the same language are of low
quality: fragments, shouting, symbol noise, and words that do not follow each
other in trusted text, as in most endless repetition.  A repeated word that may
well follow itself can pass: the model does not remember what it has read.

Counts are tables that grow with the corpus.  Each task adds up the n-grams of
its texts before they are joined by key.  Frequent n-grams, of which there is a
bounded number, are looked up in the tasks that read the texts; so only rare
ones are joined, and no key brings a large share of all rows to one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courselens.llm.sieve import SIEVE_BITS, passes, sieve
from courselens.llm.storage import stored, table

ORDER = 5
# Shares of the trusted documents of a language that lie below and above the accepted range.
TAILS = (0.005, 0.005)
# One trusted document in this many is not learned from: it shows how unseen text of good quality scores.
UNSEEN_SHARE = 5
# Frequent n-grams that are looked up without a join, at most.
FREQUENT_KEYS = 400_000
# Distinct n-grams that a task counts before it hands them on.
GRAMS_AT_ONCE = 500_000
# Characters that are numbered together; a longer text is taken alone.
CHARACTERS_AT_ONCE = 1_000_000
_COUNTS = pa.schema([("gram", pa.string()), ("n", pa.int64()), ("uses", pa.int64())])


def _numbered(keys: np.ndarray) -> np.ndarray:
    """Equal keys get equal numbers, from 0 on without gaps."""
    return pa.array(keys).dictionary_encode().indices.to_numpy()


def grams(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different n-grams of the texts, which of them ends at each character, and the characters of each text.

    Words are set apart by one blank, which also follows the last; the first
    has blanks before it, which are no characters of the text.  Texts without
    words have no characters.
    """
    before = ORDER - 1
    padded = [" " * before + " ".join(words) + " " if (words := (text or "").split()) else "" for text in texts]
    sizes = np.array([len(text) for text in padded], np.int64)
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    if not len(codes):
        return [], np.zeros(0, np.int64), sizes
    used = np.zeros(int(codes.max()) + 1, np.int64)
    used[codes] = 1
    alphabet, letters = int(used.sum()), (np.cumsum(used) - 1)[codes]
    count = len(codes) - before
    keys, size = letters[:count], alphabet
    for at in range(1, ORDER):
        if size * alphabet >= 2**63:
            keys = _numbered(keys).astype(np.int64)
            size = int(keys.max()) + 1
        keys, size = keys * alphabet + letters[at : at + count], size * alphabet
    # An n-gram that ends in the blanks before a text belongs to no text.
    inside = np.ones(len(codes), bool)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    inside[(starts[:, None] + np.arange(before)).ravel()] = False
    begins = np.flatnonzero(inside) - before
    places = _numbered(keys[begins])
    example = np.zeros(int(places.max()) + 1, np.int64)
    example[places] = begins
    joined = codes[example[:, None] + np.arange(ORDER)].tobytes().decode("utf-32-le")
    return [joined[i : i + ORDER] for i in range(0, len(joined), ORDER)], places, np.maximum(sizes - before, 0)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of at most ``CHARACTERS_AT_ONCE`` characters of text, or one row."""
    for batch in batches:
        begin, characters = 0, 0
        for row, text in enumerate(batch["text"]):
            size = len(text.as_py() or "")
            if row > begin and characters + size > CHARACTERS_AT_ONCE:
                yield batch.slice(begin, row - begin)
                begin, characters = row, 0
            characters += size
        if batch.num_rows:
            yield batch.slice(begin)


def count_grams(docs: DataFrame) -> DataFrame:
    """gram, ``n`` (its occurrences in trusted documents) and ``uses`` (those in all) for rows (text, trusted)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, trusted = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            columns = [list(every), [trusted[gram] for gram in every], list(every.values())]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _COUNTS)], schema=_COUNTS)

        for part in _parts(batches):
            found, places, characters = grams(part["text"].to_pylist())
            trust = np.repeat(part["trusted"].to_numpy(zero_copy_only=False).astype(bool), characters)
            for gram, uses in zip(found, np.bincount(places, minlength=len(found)).tolist()):
                every[gram] += uses
            for gram, n in zip(found, np.bincount(places[trust], minlength=len(found)).tolist()):
                if n:
                    trusted[gram] += n
            if len(every) > GRAMS_AT_ONCE:
                yield counted()
                every.clear()
                trusted.clear()
        yield counted()

    counts = docs.select("text", "trusted").mapInArrow(run, "gram string, n long, uses long")
    return counts.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def kneser_ney(grams: DataFrame) -> DataFrame:
    """gram, uses and ``chance``, p(last character | those before), for rows (gram, n, uses); n may be 0.

    Each order discounts counts of one, two and more by amounts estimated from
    how many grams have them, and gives what it saves to the next lower order.
    Lower orders count in how many different contexts a gram occurs.
    """
    levels = [grams]
    for size in range(ORDER - 1, 0, -1):
        shorter = F.substring("gram", 2, size).alias("gram")
        counts = levels[-1].groupBy(shorter).agg(F.count_if(F.col("n") > 0).alias("n"), F.sum("uses").alias("uses"))
        levels.append(stored(counts, "gram_counts"))
    chances = None
    for size, level in enumerate(reversed(levels), 1):
        n = F.col("n")
        *ones, more, total, letters = level.agg(
            *(F.count_if(n == i) for i in (1, 2, 3, 4)), F.count_if(n > 2), F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
        ).first()
        steps = _discounts(*ones)
        discount = F.when(n == 0, 0.0).when(n == 1, steps[0]).when(n == 2, steps[1]).otherwise(steps[2])
        if chances is None:
            # One context; below it, all characters are equally likely.
            saved = ones[0] * steps[0] + ones[1] * steps[1] + more * steps[2]
            chance = _interpolated(n - discount, F.lit(saved), F.lit(total), F.lit(1 / max(1, letters)))
            chances = level.select("gram", "uses", chance.alias("chance"))
            continue
        context = Window.partitionBy(F.substring("gram", 1, size - 1))
        summed = level.select(
            "gram",
            "uses",
            (n - discount).alias("kept"),
            F.sum(discount).over(context).alias("saved"),
            F.sum(n).over(context).alias("total"),
        )
        lower = chances.select(F.col("gram").alias("shorter"), F.col("chance").alias("lower"))
        chance = _interpolated(F.col("kept"), F.col("saved"), F.col("total"), F.col("lower"))
        joined = summed.join(lower, F.substring("gram", 2, size - 1) == F.col("shorter"))
        chances = joined.select("gram", "uses", chance.alias("chance"))
    return chances


def _discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What counts of one, two and more lose, given how many grams have a count of 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(1, n) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    wanted = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return [min(max(step, 0.1), i - 0.1) for i, step in enumerate(wanted, 1)]


def _interpolated(kept: Column, saved: Column, total: Column, lower: Column) -> Column:
    """Contexts that were never seen leave it to the lower order."""
    return F.when(total > 0, (kept + saved * lower) / total).otherwise(lower)


def gram_logs(counts: DataFrame) -> DataFrame:
    """gram, uses and ``log``, the natural log of its chance, for the rows of :func:`count_grams`."""
    return kneser_ney(counts).select("gram", "uses", F.log("chance").alias("log"))


def _frequent(logs: DataFrame) -> dict[str, float]:
    """The logs of the n-grams with the most uses, ``FREQUENT_KEYS`` at most."""
    level = F.floor(4 * F.log2("uses"))
    least, taken = None, 0
    for row in sorted(logs.groupBy(level.alias("level")).count().collect(), reverse=True):  # 256 rows at most
        taken += row["count"]
        if taken > FREQUENT_KEYS:
            break
        least = row.level
    if least is None:
        return {}
    found = logs.where(level >= least).select("gram", "log").toPandas()
    return dict(zip(found.gram, found.log))


def perplexities(docs: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per input row: its columns but for ``text``, and ``perplexity`` a character, null for texts without words.

    ``logs`` has the columns gram, uses and log, and a row for every n-gram of ``docs``.
    """
    others = [column for column in docs.columns if column != "text"]
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(logs))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for part in _parts(batches):
            found, places, characters = grams(part["text"].to_pylist())
            values = np.array([known.get(gram, np.nan) for gram in found], np.float64)[places]
            rare = np.flatnonzero(np.isnan(values))
            values[rare] = 0
            sums = np.bincount(np.repeat(np.arange(len(part)), characters), values, len(part))
            offsets = np.searchsorted(rare, np.append(0, np.cumsum(characters)))
            keys = pa.array(found, pa.string()).take(pa.array(places[rare]))
            columns = [pa.array(sums, pa.float64()), pa.array(characters), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), keys)]
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in others), *columns], names=[*others, "log", "characters", "rare"]
            )

    schema = T.StructType([docs.schema[c] for c in others])
    schema = schema.add("log", "double").add("characters", "long").add("rare", T.ArrayType(T.StringType()))
    read = docs.select("text", *others).mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())
    read = stored(read, "rare_grams")
    rare = read.select("row", F.explode("rare").alias("gram")).join(logs.select("gram", F.col("log").alias("more")), "gram")
    # Only rows with rare n-grams need the join.
    columns = [*others, "log", "characters"]
    joined = read.where(F.size("rare") > 0).drop("rare").join(rare.groupBy("row").agg(F.sum("more").alias("more")), "row")
    complete = joined.withColumn("log", F.col("log") + F.col("more")).select(columns)
    found = read.where(F.size("rare") == 0).select(columns).unionByName(complete)
    mean = F.try_divide(F.col("log"), F.col("characters"))
    return found.select(*others, F.exp(-mean).alias("perplexity"))


def _with_trust(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(text, trusted) of all rows; ``ids`` holds each trusted doc_id once.

    Only texts that pass a bitmap of the trusted ids are joined with them, so
    the others are never shuffled.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SIEVE_BITS)).alias("slot")
    bitmap = docs.sparkSession.sparkContext.broadcast(sieve(ids.select(slot)))
    rows = docs.select("doc_id", "text", slot)

    def those(passing: bool) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                wanted = passes(bitmap.value, batch["slot"].to_numpy()) == passing
                yield batch.filter(pa.array(wanted)).select(["doc_id", "text"])

        return rows.mapInArrow(run, rows.drop("slot").schema)

    joined = those(True).join(ids.withColumn("trusted", F.lit(True)), "doc_id", "left")
    possible = joined.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    return possible.union(those(False).select("text", F.lit(False)))


def rate(docs: DataFrame, trusted_ids: DataFrame, tails: tuple[float, float] = TAILS) -> DataFrame:
    """One row per input row: doc_id, ``perplexity`` and ``accepted``.

    ``trusted_ids`` (doc_id) names documents of good quality.  A language's
    range runs from a low quantile of these to a high one of those that the
    model did not learn from; null is a language of its own.  Languages without
    trusted documents are accepted, and texts without words are not.
    """
    unseen = F.pmod(F.xxhash64("doc_id", F.lit("unseen")), F.lit(UNSEEN_SHARE)) == 0
    ids = stored(trusted_ids.select("doc_id").distinct().withColumn("unseen", unseen), "trusted_ids")
    marked = _with_trust(docs, ids.where("not unseen").select("doc_id"))
    logs = stored(gram_logs(stored(count_grams(marked), "gram_counts")), "gram_logs")
    rated = stored(perplexities(docs.select("doc_id", "text", "lang"), logs), "perplexities")
    # The model knows what it learned from, so only unseen documents tell how surprising a good one may be.
    surprising = F.when(F.col("unseen"), F.col("perplexity"))
    ranges = (
        rated.join(ids, "doc_id")
        .groupBy("lang")
        .agg(
            F.percentile_approx("perplexity", tails[0], 10_000).alias("low"),
            F.coalesce(*(F.percentile_approx(x, 1 - tails[1], 10_000) for x in (surprising, "perplexity"))).alias("high"),
        )
    )
    inside = F.coalesce(F.col("perplexity").between(F.col("low"), F.col("high")), F.col("perplexity").isNotNull())
    joined = rated.alias("r").join(ranges.alias("l"), F.col("r.lang").eqNullSafe(F.col("l.lang")), "left")
    return joined.select("doc_id", "perplexity", inside.alias("accepted"))


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every document by a model of those labelled as good."""
    good = table(spark, data_dir, "labels").where("quality = 1")
    return rate(table(spark, data_dir, "documents"), good)
