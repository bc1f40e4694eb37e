"""Language identification by error-correcting output codes.

Every language has a codeword.  One binary classifier per bit, naive Bayes
over hashed letter trigrams, tells the languages with a 1 there from those with
a 0.  The language whose codeword loses least against all bits' margins wins,
so a few wrong bits are corrected; if the runner-up loses nearly as little, the
text is marked ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens.llm.storage import table
from courselens.llm.toxicity import fold

BUCKETS = 4096
UNKNOWN = "und"
# Gap in the loss per bit under which two languages are too close to call.
AMBIGUOUS_GAP = 0.1
LETTER = re.compile(r"[^\W\d_]")
NOT_LETTERS = np.zeros(256, bool)
NOT_LETTERS[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
_CODE = np.random.Generator(np.random.PCG64(11)).integers(0, 2**32, 256, np.uint32)


def has_letter(text: str | None) -> bool:
    return any(match.group().isalpha() for match in LETTER.finditer(text or ""))


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the text's byte trigrams by hash, A to Z in lower case and other ASCII as a blank."""
    data = np.frombuffer(b" " + text.encode().lower() + b" ", np.uint8)
    data = np.where(NOT_LETTERS[data], 32, data)
    code = _CODE[data]
    mixed = (code[:-2] * np.uint32(0x9E3779B1) ^ code[1:-1]) * np.uint32(0x85EBCA77) ^ code[2:]
    return np.bincount(mixed >> np.uint32(20), minlength=BUCKETS)


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """A row of -1 and 1 for each language: far apart, and no column alike for all."""
    bits = max(7, 4 * int(np.ceil(np.log2(max(2, languages)))))
    random = np.random.Generator(np.random.PCG64(seed))
    best, distance = None, -1
    for _ in range(500):
        code = random.choice([-1, 1], (languages, bits))
        if languages > 1 and (np.abs(code.sum(axis=0)) == languages).any():
            continue
        apart = min(((code[i] != code[j]).sum() for i in range(languages) for j in range(i)), default=bits)
        if apart > distance:
            best, distance = code, apart
    return best if best is not None else np.ones((languages, bits), int)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  # buckets x bits: log odds of a trigram for a 1 at each bit

    def losses(self, text: str) -> np.ndarray:
        """Mean logistic loss of each codeword against the bits' margins."""
        counts = trigram_counts(text)
        margins = np.clip(8 * (counts @ self.weights) / max(1, counts.sum()), -8, 8)
        return np.log1p(np.exp(-self.codes * margins)).mean(axis=1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether another one is nearly as near."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, False
        losses = self.losses(text)
        best = int(losses.argmin())
        chances = np.exp(-(losses - losses[best]) * self.codes.shape[1])
        others = np.delete(losses, best)
        return self.languages[best], float(1 / chances.sum()), bool(len(others) and others.min() - losses[best] < AMBIGUOUS_GAP)


def learn(docs: DataFrame) -> LanguageModel:
    """Codewords and classifiers from all rows (text, lang) with a language.

    Null and empty texts teach nothing.  What is gathered is one count for
    each language and trigram bucket.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                if has_letter(text):
                    # Every document weighs the same, however long it is.
                    counts = trigram_counts(text)
                    totals[lang] = totals.get(lang, 0) + counts / counts.sum()
        for lang, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "bucket": at.astype(np.int32), "n": counts[at]})

    counted = docs.where("lang is not null").select("text", "lang").mapInArrow(count, "lang string, bucket int, n double")
    rows = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect()
    languages = sorted({row.lang for row in rows})
    counts = np.zeros((len(languages), BUCKETS))
    for row in rows:
        counts[languages.index(row.lang), row.bucket] = row.n
    shares = (counts + 1e-3) / (counts + 1e-3).sum(axis=1, keepdims=True) if languages else counts
    codes = codewords(len(languages))
    weights = np.zeros((BUCKETS, codes.shape[1]))
    for bit in range(codes.shape[1]):
        ones, zeros = shares[codes[:, bit] == 1], shares[codes[:, bit] == -1]
        if len(ones) and len(zeros):
            weights[:, bit] = np.log(ones.mean(axis=0)) - np.log(zeros.mean(axis=0))
    return LanguageModel(languages, codes, weights)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per input row (doc_id, text): ``lang_pred``, ``score`` and ``ambiguous``.

    Texts that are null or have no letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch["text"].to_pylist()]
            columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "lang_pred", "score", "ambiguous"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def run_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the ids."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return identify(docs, learn(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )
