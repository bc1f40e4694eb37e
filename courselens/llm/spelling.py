"""Spelling variants: rare words one letter away from a much more frequent one.

Words with at most one inserted, deleted or replaced letter between them have
the first or the last half in common, so only words that share a half are
compared.  They are compared all at once: for each position and letter a bitset
tells which words have that letter there.  Reading a word letter by letter
combines these sets, so that 64 words a step are followed along four tracks:
no error so far, a replaced letter, and, at shifted positions, a letter more or
less.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.llm.storage import stored
from courselens.llm.tiles import TILE_ROWS, in_tiles, over_tiles

# Shorter words have too many neighbours that are other words.
LETTERS = 7
OCCURRENCES = 2
# A form is this many times as frequent as its variant.
RATIO = 10
WORDS_AT_ONCE = 200_000


def word_counts(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """(word, n) of the words of ``letters`` letters or more that occur at least ``occurrences`` times.

    Words are runs of the letters A to Z and of those from U+00C0 to U+00FF; only
    A to Z become lower case.  Null texts have none.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{letters},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
            )

        for batch in batches:
            for text in batch["text"]:
                counts.update(run.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > WORDS_AT_ONCE:
                    yield rows()
                    counts.clear()
        yield rows()

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


def _packed(chosen: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit sets."""
    return np.packbits(np.pad(chosen, ((0, 0), (0, -chosen.shape[1] % 64))), axis=1, bitorder="little").view(np.uint64)


def _members(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, member) for every member of the 64-bit sets."""
    row, block = np.nonzero(sets)
    found, bit = np.nonzero(np.unpackbits(sets[row, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[found], block[found] * 64 + bit


class PositionIndex:
    """For each position and letter, which words have the letter there.

    ``letters`` has a row for each word, with zeros after its end.
    """

    def __init__(self, letters: np.ndarray):
        self.alphabet = np.unique(letters)
        self.sets = [_packed(at == self.alphabet[:, None]) for at in letters.T]
        lengths = np.count_nonzero(letters, axis=1)
        self.of_length = {n: _packed((lengths == n)[None, :]) for n in range(lengths.min() - 1, lengths.max() + 2)}

    def having(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each of the ``letters``, the set of words that have it at ``position``."""
        if not 0 <= position < len(self.sets):
            return np.zeros((len(letters), self.sets[0].shape[1]), np.uint64)
        return self.sets[position][np.searchsorted(self.alphabet, letters)]

    def one_error(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sets of the words that differ from each of ``words``, all of one length, by one letter.

        They have a letter replaced, a letter more, and a letter less.
        """
        right = np.full((len(words), self.sets[0].shape[1]), ~np.uint64(0))
        replaced, more, less = (np.zeros_like(right) for _ in range(3))
        for at, letters in enumerate(words.T):
            here, after, before = (self.having(at + shift, letters) for shift in (0, 1, -1))
            less = less & before | right
            more = (more | right) & after
            replaced = replaced & here | right & ~here
            right = right & here
        length = words.shape[1]
        none = np.zeros_like(right[:1])
        same, longer, shorter = (self.of_length.get(length + change, none) for change in (0, 1, -1))
        return replaced & same, (more | right) & longer, less & shorter


def _near_in_tiles(table: pa.Table) -> pa.RecordBatch:
    """Pairs of near words that share a tile, both ways round."""
    columns = [table[c].to_numpy() for c in ("tile", "side", "size", "tail", "n")]
    _, place, rows = np.unique(columns[0], return_inverse=True, return_counts=True)
    shared = np.flatnonzero(rows[place] > 1)
    words = table["word"].take(pa.array(shared))
    tile, side, size, tail, n = (c[shared] for c in columns)
    found = [np.zeros((2, 0), np.int64)]
    for length in np.unique(size):
        at = np.flatnonzero(size == length)
        # Words of this length and of one letter more.
        letters = np.array(words.take(pa.array(at)).to_pylist(), f"U{length + 1}").view(np.uint32).reshape(len(at), -1)
        index, is_longer = PositionIndex(letters), letters[:, length] > 0
        for longer in (False, True):
            asked = np.flatnonzero(is_longer == longer)
            if not len(asked):
                continue
            replaced, more, less = index.one_error(letters[asked, : length + longer])
            a, b = _members(less if longer else replaced | more)
            a = asked[a]
            x, y = at[a], at[b]
            # Each pair counts once: in its one tile, and by the first half if it shares both.
            once = (tile[x] == tile[y]) & ((side[x] == 0) | (side[x] != side[y]))
            once &= ~tail[x] | (letters[a, : length // 2] != letters[b, : length // 2]).any(axis=1)
            found.append(np.stack([x[once], y[once]]))
    x, y = np.concatenate(found, axis=1)
    word, near = (words.take(pa.array(end)).combine_chunks() for end in (x, y))
    return pa.RecordBatch.from_arrays([word, near, pa.array(n[y])], names=["word", "near", "near_n"])


def near_words(words: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(word, near, near_n) for every two of the distinct ``words`` (word, n) that are one letter apart, both ways round."""

    def halves(size: Column) -> list[Column]:
        """The halves in which a word can agree with words of ``size`` letters or one more."""
        first = F.floor(size / 2).cast("int")
        last = size - first
        return [
            F.struct(size.alias("size"), F.lit(False).alias("tail"), F.substring("word", F.lit(1), first).alias("half")),
            F.struct(size.alias("size"), F.lit(True).alias("tail"), F.substring("word", length - last + 1, last).alias("half")),
        ]

    length = F.length("word")
    shared = words.select("word", "n", F.explode(F.array(*halves(length), *halves(length - 1))).alias("part"))
    keyed = shared.select(F.xxhash64("part").alias("key"), "word", "n", "part.size", "part.tail")
    return over_tiles(in_tiles(keyed, "key", "word", tile_rows), _near_in_tiles, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): where a chain of forms ends.  Each round doubles the steps taken."""
    steps, moved = stored(forms.select("word", F.col("form").alias("root")), "form_steps"), True
    while moved:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(steps.join(further, "root", "left").select("word", "root", "next"), "form_steps")
        moved = not longer.where("next is not null").isEmpty()
        steps = longer.select("word", F.coalesce("next", "root").alias("root"))
    return steps


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """One row per word of ``words`` (word, n), which are distinct and not null.

    ``n_near`` counts the words that are one inserted, deleted or replaced
    letter away.  ``form`` is the most frequent of them (of equals the first in
    code-point order) if it occurs at least ``ratio`` times as often, and
    ``form_n`` says how often; else both are null.  ``root`` is where following
    the forms ends, the word itself if it has none.
    """
    words = stored(words.select("word", "n"), "words")
    nearest = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best")
    )
    is_form = -F.col("best.rarity") >= ratio * F.col("n")
    judged = stored(
        words.join(nearest, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.rarity")).alias("form_n"),
        ),
        "spelling_forms",
    )
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of ``docs`` (text)."""
    return spelling_variants(word_counts(docs))
