"""Token ids in Arrow stream files of equal-length sequences.

A file holds record batches of two fixed-size lists: ``input_ids`` and
``attention_mask``.  The documents' ids follow each other without gaps, and only
the last sequence of a file is padded, so the token at any place is found by
division alone and a memory-mapped file is read without copying.  An index
tells where each document lies.  The files are numbered in the order of the
document ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselens.llm.storage import stored, table
from courselens.llm.words import pieces
from courselens.session import job_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 64
END_ID = 0
KNOWN_PIECES = 1_000_000


def file_schema(length: int) -> pa.Schema:
    return pa.schema(
        [("input_ids", pa.list_(pa.uint16(), length)), ("attention_mask", pa.list_(pa.uint8(), length))]
    )


class Encoder:
    """Whole texts to ids by a byte-level tokenizer, keeping the ids of frequent pieces.

    Such a tokenizer never joins text across a single space between two other
    characters.  So a text is encoded by its pieces between spaces, most of
    which are known already; texts with other white space beside a space are
    encoded as a whole.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes | None] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u2").tobytes() for x in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 16-bit integers."""
        pieces = [text.replace(" ", "\0 ").split("\0") for text in texts]
        new = {x for x in set().union(*pieces) if x not in self.known}
        if len(self.known) + len(new) > KNOWN_PIECES:
            self.known.clear()
            new = set().union(*pieces)
        plain = [piece for piece in new if piece.strip() == piece.removeprefix(" ") != ""]
        self.known.update(dict.fromkeys(new))
        self.known.update(zip(plain, self._encoded(plain)))
        ids = []
        for text, parts in zip(texts, pieces):
            known = [self.known[piece] for piece in parts]
            ids += self._encoded([text]) if None in known or "\0" in text else [b"".join(known)]
        return ids


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """One for all tasks of a worker, which thus know each other's pieces."""
    return Encoder(tokenizer)


def _encoded(docs: DataFrame, tokenizer: str, partitions: int, end_id: int) -> DataFrame:
    """doc_id, ``ids`` (``end_id`` last) and ``part``: of ``partitions`` ranges of doc_id, each with about as many rows."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Where each range ends; texts are not read for this.
    ranges = docs.select("doc_id").where("doc_id is not null").repartitionByRange(partitions, "doc_id")
    ends = ranges.groupBy(F.spark_partition_id()).agg(F.max("doc_id").alias("end")).orderBy("end").collect()
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, np.array([row.end for row in ends[:-1]], np.int64)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(shared.value[0]), np.array([end_id], "<u2").tobytes()
        for part in pieces(batches):
            ids = [x + end for x in encoder.encode([text or "" for text in part["text"].to_pylist()])]
            # Rows without a doc_id come first.
            known = part["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            place = np.searchsorted(shared.value[1], part["doc_id"].fill_null(0).to_numpy()) * known
            columns = [part["doc_id"], pa.array(ids, pa.binary()), pa.array(place.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "part"])

    return docs.mapInArrow(run, "doc_id long, ids binary, part int")


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Write the ids of all texts to ``folder`` and return the index: doc_id, file, begin, n_tokens.

    ``tokenizer`` is the JSON of a byte-level tokenizer with at most 65,536
    ids.  ``end_id`` follows every document, so null and empty texts have one
    token.  Rows without a doc_id come first; rows that repeat one are all
    written.  ``begin`` counts from the start of the file.
    """
    schema = file_schema(length)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():06d}.arrow"
        store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(path)
        # An attempt writes under its own name; the finished file then takes its place.
        attempt = f"{path}/.{name}-{task.taskAttemptId()}"
        rest, begin, size = np.zeros(0, np.uint16), 0, length * BATCH_SEQUENCES

        def batch_of(ids: np.ndarray) -> pa.RecordBatch:
            padded = np.zeros(-(-len(ids) // length) * length, np.uint16)
            padded[: len(ids)] = ids
            mask = pa.array((np.arange(len(padded)) < len(ids)).astype(np.uint8))
            return pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(padded), length), pa.FixedSizeListArray.from_arrays(mask, length)],
                schema=schema,
            )

        with store.open_output_stream(attempt) as out, pa.ipc.new_stream(out, schema) as writer:
            for part in pieces(batches):
                ids = part["ids"].to_pylist()
                counts = np.array([len(x) // 2 for x in ids], np.int64)
                rest = np.concatenate([rest, np.frombuffer(b"".join(ids), "<u2")])
                while len(rest) >= size:
                    writer.write_batch(batch_of(rest[:size]))
                    rest = rest[size:]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([name] * len(part)), pa.array(begin + np.cumsum(counts) - counts), pa.array(counts)],
                    names=["doc_id", "file", "begin", "n_tokens"],
                )
                begin += int(counts.sum())
            if len(rest):
                writer.write_batch(batch_of(rest))
        store.move(attempt, f"{path}/{name}")

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ids take fewer bytes to shuffle than texts.
    ordered = _encoded(docs, tokenizer, partitions, end_id).repartitionById(partitions, "part")
    ordered = ordered.select("doc_id", "ids").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "doc_id long, file string, begin long, n_tokens long"), "token_index")


def open_tokens(folder: str, file: str) -> list[pa.RecordBatch]:
    """The record batches of a file, ``BATCH_SEQUENCES`` sequences each but for the last; local files are mapped, not copied."""
    if "://" in folder or folder.startswith("file:"):
        store, path = fs.FileSystem.from_uri(folder)
    else:
        store, path = fs.LocalFileSystem(use_mmap=True), folder
    if isinstance(store, fs.LocalFileSystem):
        source = pa.memory_map(f"{path}/{file}")
    else:
        source = store.open_input_file(f"{path}/{file}")
    return list(pa.ipc.open_stream(source))


def sequence(batches: list[pa.RecordBatch], number: int) -> tuple[np.ndarray, np.ndarray]:
    """Views of a sequence's ids, padding included, and of its mask, 1 where there is an id of a document."""
    batch, row = batches[number // BATCH_SEQUENCES], number % BATCH_SEQUENCES
    return batch["input_ids"][row].values.to_numpy(), batch["attention_mask"][row].values.to_numpy()


def span(batches: list[pa.RecordBatch], begin: int, count: int) -> np.ndarray:
    """``count`` ids from place ``begin`` of the file on, one at least; a view unless they lie in several batches."""
    size = BATCH_SEQUENCES * batches[0].schema.field("input_ids").type.list_size
    parts = []
    for number in range(begin // size, (begin + count - 1) // size + 1):
        first = number * size
        parts.append(batches[number]["input_ids"].values.to_numpy()[max(0, begin - first) : begin + count - first])
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def read_documents(index: DataFrame, folder: str) -> DataFrame:
    """The indexed documents read back: doc_id, ``start`` (ids of all documents before), n_tokens and ``ids``."""

    def read(part: pa.Table) -> pa.Table:
        batches = open_tokens(folder, part["file"][0].as_py())
        spans = zip(part["begin"].to_pylist(), part["n_tokens"].to_pylist())
        found = pa.array([span(batches, begin, n).astype("<u4").tobytes() for begin, n in spans], pa.binary())
        return part.select(["doc_id", "start", "n_tokens"]).append_column("ids", found)

    # One row a file.
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy().orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    placed = index.join(starts, "file").withColumn("start", F.col("before") + F.col("begin"))
    return placed.groupBy("file").applyInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to files, read them back, and return a checksum of each document's ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = job_dir(spark, "token_files")
    index = write_token_files(table(spark, data_dir, "documents"), tokenizer, folder)
    return read_documents(index, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
