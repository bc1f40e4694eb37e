"""Removes passages that an earlier document already has, by level-wise doubling of windows.

A passage is a window of consecutive words.  Looking up every window of a
corpus would shuffle it many times over, so short windows are tried first: only
the window with the smallest hash of each neighbourhood, of which every full
window holds one at the same place.  Those that occur in several documents are
extended to twice the length, and only what is then still repeated is examined
at full length.  Each level only drops windows that cannot be part of a longer
repeated one, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens.llm.sieve import SIEVE_BITS, passes, sieve
from courselens.llm.storage import stored, table
from courselens.llm.words import mixed, sequence_hashes, text_groups, word_hashes

WINDOW_WORDS = 50


def anchors(windows: np.ndarray, frame: int) -> np.ndarray:
    """Places of the smallest hash of every ``frame`` consecutive windows, the first one if equal."""
    if len(windows) < frame:
        return np.zeros(0, np.int64)
    frames = np.lib.stride_tricks.sliding_window_view(windows, frame)
    return np.unique(frames.argmin(axis=1) + np.arange(len(frames)))


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs in several documents, with the smallest id as ``first``.

    The repeated keys are written first.  So Spark knows their size when it
    joins them, and can split a very common key over several tasks; it could
    not while the join shared the partitions of the aggregation.
    """
    keys = rows.groupBy(key).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return rows.join(stored(keys.drop("last"), "repeated_keys"), key)


def _slot(column: str):
    return F.pmod(F.xxhash64(column), F.lit(SIEVE_BITS))


def _starts(texts: DataFrame, window: int) -> DataFrame:
    """(id, version, starts): places where a window starts that a document with a smaller id has too.

    ``starts`` is null for texts that such a document has whole.
    """
    quarter, half = window // 4, window // 2
    frame = window - quarter + 1

    def signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"n": pa.int64(), "print": pa.int64(), **{c: pa.list_(pa.int64()) for c in ("place", "key", "after", "before")}}
        for batch in batches:
            rows = {c: [] for c in kinds}
            for _, group in text_groups(batch["text"]):
                words, bounds = word_hashes(group)
                short, longer = sequence_hashes(words, quarter), sequence_hashes(words, half)
                for begin, end in zip(bounds[:-1], bounds[1:]):
                    n = end - begin
                    at = anchors(short[begin : end - quarter + 1], frame) if n >= window else np.zeros(0, np.int64)
                    rows["n"].append(n)
                    rows["print"].append(int(mixed(words[begin:end] * (2 * np.arange(n, dtype=np.uint64) + np.uint64(1))).sum().astype(np.int64)) if n else 0)
                    rows["place"].append(at)
                    rows["key"].append(short[begin + at].view(np.int64))
                    # Twice the length: from the anchor on, and up to its end; 0 where the text is too short.
                    after, before = np.zeros((2, len(at)), np.uint64)
                    fits = at + half <= n
                    after[fits] = longer[begin + at[fits]]
                    fits = at + quarter >= half
                    before[fits] = longer[begin + at[fits] + quarter - half]
                    rows["after"].append(after.view(np.int64))
                    rows["before"].append(before.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["version"], *(pa.array(rows[c], kind) for c, kind in kinds.items())],
                names=["id", "version", *kinds],
            )

    schema = "id long, version long, n long, print long, place array<long>, key array<long>, after array<long>, before array<long>"
    signed = stored(texts.mapInArrow(signatures, schema), "passage_signatures")
    # Equal word sequences are searched once, for the smallest id; the others repeat it whole.
    firsts = signed.groupBy("n", "print").agg(F.min("id").alias("id"))
    copies = signed.select("id", "version", "n", "print").join(firsts.withColumnRenamed("id", "first"), ["n", "print"])
    copies = copies.where(f"id > first and n >= {window}").select("id", "version", F.lit(None).cast("array<int>").alias("starts"))
    copies = copies.dropDuplicates(["id", "version"])

    unique = signed.join(firsts, ["id", "n", "print"], "left_semi")
    short = unique.select("id", "version", F.explode(F.arrays_zip("place", "key", "after", "before")).alias("a")).select("id", "version", "a.*")
    twice = (
        _repeated(short, "key")
        .select("id", "version", "place", F.posexplode(F.array("after", "before")).alias("back", "longer"))
        .where("longer <> 0")
    )
    # Full windows that hold the anchor together with its repeated extension.
    ranges = _repeated(twice, "longer").select(
        "id",
        "version",
        F.when(F.col("back") == 0, F.col("place") - (window - half)).otherwise(F.col("place") + quarter - window).alias("low"),
        F.when(F.col("back") == 0, F.col("place")).otherwise(F.col("place") + quarter - half).alias("high"),
    )
    ranges = stored(ranges.groupBy("id", "version").agg(F.collect_set(F.struct("low", "high")).alias("ranges")), "passage_candidates")

    def full(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch["ranges"].to_pylist()
            for first, group in text_groups(batch["text"]):
                words, bounds = word_hashes(group)
                windows = sequence_hashes(words, window)
                for i, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                    count = max(0, end - begin - window + 1)
                    steps = np.zeros(count + 1, np.int64)
                    for span in near[first + i]:
                        if span["low"] < count and span["high"] >= 0:
                            steps[max(0, span["low"])] += 1
                            steps[min(count, span["high"] + 1)] -= 1
                    at = np.flatnonzero(np.cumsum(steps)[:count])
                    yield pa.RecordBatch.from_pydict(
                        {
                            "id": np.full(len(at), batch["id"][first + i].as_py(), np.int64),
                            "version": np.full(len(at), batch["version"][first + i].as_py(), np.int64),
                            "place": at.astype(np.int32),
                            "window": windows[begin + at].view(np.int64),
                        }
                    )

    windows = _with_text(texts, ranges).mapInArrow(full, "id long, version long, place int, window long")
    later = _repeated(stored(windows, "passage_windows"), "window").where("first < id")
    return later.groupBy("id", "version").agg(F.collect_set("place").alias("starts")).union(copies)


def _texts_of(texts: DataFrame, wanted) -> DataFrame:
    """(id, version, text) of the documents that pass the broadcast bitmap ``wanted``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(wanted.value, batch["slot"].to_numpy()))).select(["id", "version", "text"])

    rows = texts.where("id is not null").select("id", "version", "text", _slot("id").alias("slot"))
    return rows.mapInArrow(run, "id long, version long, text string")


def _with_text(texts: DataFrame, some: DataFrame) -> DataFrame:
    """``some`` (by id and version) with the text; the texts of most other documents are not shuffled."""
    wanted = sieve(some.select(_slot("id").alias("slot")))
    return _texts_of(texts, texts.sparkSession.sparkContext.broadcast(wanted)).join(some, ["id", "version"])


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per input row (doc_id, text): ``n_words``, ``n_removed`` and ``kept``, the words left, joined by spaces.

    A word goes if it lies in a window of ``window`` words that also starts in
    a document with a smaller doc_id.  Windows are judged on the input.  Null
    texts have no words; rows without a doc_id neither lose nor cause anything.
    Rows that repeat a doc_id are judged each by its own text, and take nothing
    from one another.
    """
    # The version tells apart different texts with the same id.
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version"), "text")
    starts = stored(_starts(texts.where("id is not null"), window), "passage_starts")
    touched = docs.sparkSession.sparkContext.broadcast(sieve(starts.select(_slot("id").alias("slot"))))

    def remaining(text: str | None, places: list[int] | None, copy: bool) -> tuple[int, int, str]:
        words = (text or "").encode().split()
        if copy:
            return len(words), len(words), ""
        if not places:
            return len(words), 0, b" ".join(words).decode()
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, np.array(places), 1)
        np.add.at(steps, np.array(places) + window, -1)
        keep = np.cumsum(steps)[:-1] == 0
        return len(words), int((~keep).sum()), b" ".join(w for w, k in zip(words, keep) if k).decode()

    def cut(batch: pa.RecordBatch, places: list, copies: list) -> pa.RecordBatch:
        found = list(map(remaining, batch["text"].to_pylist(), places, copies))
        columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
        return pa.RecordBatch.from_arrays([batch["id"], *columns], names=["doc_id", "n_words", "n_removed", "kept"])

    def untouched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(~passes(touched.value, batch["slot"].to_numpy()) | batch["id"].is_null().to_numpy(zero_copy_only=False)))
            yield cut(batch, [None] * len(batch), [False] * len(batch))

    def others(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield cut(batch, batch["starts"].to_pylist(), batch["copy"].to_pylist())

    schema = "doc_id long, n_words long, n_removed long, kept string"
    marked = starts.withColumn("copy", F.col("starts").isNull())
    rest = _texts_of(texts, touched).join(marked, ["id", "version"], "left").withColumn("copy", F.coalesce("copy", F.lit(False)))
    slots = texts.withColumn("slot", F.coalesce(_slot("id"), F.lit(0)))
    return slots.mapInArrow(untouched, schema).union(rest.mapInArrow(others, schema))


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words that an earlier document has; counts and a digest of what is left."""
    cut = without_repeated_passages(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
