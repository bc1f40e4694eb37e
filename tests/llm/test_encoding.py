"""BPE encoding, token files and their round trips, on small made-up texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from courselens.llm import bpe, token_files

TEXTS = [
    None,
    "",
    " ",
    "Hello  world,\n\n it's   fine  now \n'twas",
    "snake_case 12345 ÄÖÜ ñandú 日本語テキスト \U0001f600\U0001f600 <|endoftext|> end ",
    "word" * 700,
    "a b  c\td \n e" * 90,
    " \n" * 400 + "x",
    "The quick brown fox doesn't jump. " * 60,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS ids", "'y' AS id", "0 AS row")


@pytest.mark.parametrize("chunk, overlap", [(50_000, 1_000), (200, 50), (64, 16)])
def test_bpe_equals_the_library_and_decodes(docs, chunk, overlap):
    ranks = bpe.read_ranks()
    whole = bpe._encoding(ranks, bpe.SPLIT_PATTERN)
    found = bpe.decode(bpe.encode(docs, ranks, chunk=chunk, overlap=overlap), ranks).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == whole.encode_ordinary(text)
        assert bytes(row.bytes).decode() == text


def test_bpe_of_no_and_repeated_rows(docs):
    ranks = bpe.read_ranks()
    assert bpe.encode(docs.limit(0), ranks).count() == 0
    assert bpe.encode(docs.union(docs), ranks, chunk=200, overlap=50).count() == 2 * len(TEXTS)


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        index = token_files.write_token_files(docs, file.read(), str(tmp_path), length=16)
    found = {r.doc_id: r for r in token_files.read_documents(index, str(tmp_path)).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert zlib.crc32(found[i].ids) == zlib.crc32(ids.tobytes())
        start += len(ids)
    files = [token_files.open_tokens(str(tmp_path), name) for name in os.listdir(tmp_path) if name[0] != "."]
    assert sum(batch["attention_mask"].values.to_numpy().sum() for batches in files for batch in batches) == start


def test_sequences_of_many_batches_are_views(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        docs = spark.createDataFrame([(1, "one two three " * 1000), (2, "four")], "doc_id long, text string").coalesce(1)
        index = token_files.write_token_files(docs, file.read(), str(tmp_path), length=16).orderBy("doc_id").collect()
    batches = token_files.open_tokens(str(tmp_path), index[0].file)
    assert len(batches) > 2
    every = np.concatenate([batch["input_ids"].values.to_numpy() for batch in batches])
    for number in (0, 63, 64, len(every) // 16 - 1):
        ids, mask = token_files.sequence(batches, number)
        stored = batches[number // 64]
        assert np.shares_memory(ids, stored["input_ids"].values.to_numpy())
        assert np.shares_memory(mask, stored["attention_mask"].values.to_numpy())
        assert ids.tolist() == every[16 * number : 16 * number + 16].tolist()
    for begin, count in ((0, 1), (1000, 24), (1000, 25), (1024, 1024), (5, 2500)):
        assert token_files.span(batches, begin, count).tolist() == every[begin : begin + count].tolist()


def test_token_files_of_no_rows(docs, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        index = token_files.write_token_files(docs.limit(0), file.read(), str(tmp_path))
    assert token_files.read_documents(index, str(tmp_path)).count() == 0


def test_files_follow_the_order_of_ids(spark, tmp_path):
    # Ids out of order, repeated and missing, over several files.
    ids = [None, *(i * 7919 % 1000 for i in range(1000)), 5, 5, None, -3, 2**60]
    docs = spark.createDataFrame([(i, f"text {i}" if i != 9 else None) for i in ids], "doc_id long, text string").repartition(4)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        index = token_files.write_token_files(docs, file.read(), str(tmp_path), length=16)
    rows = sorted(token_files.read_documents(index, str(tmp_path)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(ids, key=lambda i: (i is not None, i))
    assert index.select("file").distinct().count() > 1
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))


def test_new_pieces_are_found_without_going_through_the_known_ones():
    class Known(dict):
        def keys(self):
            pytest.fail("all known pieces are listed")

    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    encoder.known = Known()
    first = encoder.encode(["one two", "two  three"])
    assert encoder.encode(["one two", "two  three"]) == first
    assert set(encoder.known) >= {"one", " two"}
