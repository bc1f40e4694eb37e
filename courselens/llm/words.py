"""Vectorised 64-bit hashes of words and word sequences.

Words are runs of UTF-8 bytes other than ASCII white space.  All words of a
batch of texts are hashed together with numpy, a few operations per byte, and
hashes of longer sequences are combined from those of shorter ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(WHITE_SPACE)] = False
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RANDOM.integers(0, 2**64, 256, np.uint64)
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_FACTOR = np.uint64(0x9E3779B97F4A7C15 | 3)
BYTES_AT_ONCE = 1 << 19
ROWS_AT_ONCE = 500


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_groups(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in UTF-8 (null: empty), in groups of about ``BYTES_AT_ONCE``, with each group's first index."""
    group, size, first = [], 0, 0
    for i in range(len(texts)):
        group.append((texts[i].as_py() or "").encode())
        size += len(group[-1])
        if size >= BYTES_AT_ONCE:
            yield first, group
            group, size, first = [], 0, i + 1
    if group:
        yield first, group


def pieces(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, so that what is made of a part is sent on before the next."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words start among them (one more entry: the end).

    ``lower`` hashes A to Z as a to z.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    in_word = _IS_WORD[data]
    at = np.flatnonzero(in_word)
    starts_word = np.ones(len(at), bool)
    starts_word[1:] = np.diff(at) > 1
    first = np.flatnonzero(starts_word)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    lengths = np.diff(first, append=len(at))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    powers = np.multiply.accumulate(np.full(lengths.max(), _FACTOR, np.uint64))
    values = (_LOWER_BYTE if lower else _BYTE)[data[at]] * powers[place]
    hashes = mixed(np.add.reduceat(values, first) + lengths.astype(np.uint64))
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.concatenate([[0], np.searchsorted(at[first], text_ends)])


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on; one entry for each full window."""
    if length == 1:
        return words
    half = length // 2
    left, right = sequence_hashes(words, length - half), sequence_hashes(words, half)
    n = max(0, len(words) - length + 1)
    return mixed(left[:n] * np.uint64(2 * length + 1) + right[length - half : length - half + n])
