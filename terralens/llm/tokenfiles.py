"""Token ids of a corpus in compact binary files that can be read from any position.

A file holds the ids of many documents one after the other, in blocks of
``BLOCK`` ids. Each block is transposed into planes: the first bytes of all its
ids, then the second ones, and so on (or the same by bits). Bytes of equal
weight are alike, so every plane is compressed on its own. The file ends with
an index of its documents and blocks::

    planes of block 0, planes of block 1, ...
    id and length of every document        int64 pairs
    compressed size of every plane         int64, by block
    documents, planes a block, ids, "PLANES01"

Numbers are little-endian. A table beside the files lists those that belong to
the corpus, so files that a lost task left behind are never read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terralens.llm.blocks import BLOCK_BYTES, IS_SPACE, stretch_hashes, text_blocks
from terralens.llm.staging import numbered_texts

BLOCK = 1 << 16
READ_IDS = 1 << 21
MAGIC = b"PLANES01"
LISTING = "listing.parquet"
LISTED = "file string, first_id long, documents long, ids long"

# Last byte but one of characters that may be white space outside ASCII.
MAYBE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
KEPT_IDS = 1 << 23
# Values of the bytes for two independent hashes.
PLAIN, MIXED = np.arange(256, dtype=np.uint8), np.random.default_rng(0).permutation(256).astype(np.uint8)


class Encoder:
    """Encodes texts with a tokenizer, each stretch of text once.

    A stretch is white space and what follows it up to the next white space. No
    token spans two stretches. About ``KEPT_IDS`` ids of stretches are kept and
    found again by the stretches' hashes.
    """

    def __init__(self, tokenizer: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.tokenizer, self.end_id = Tokenizer.from_str(tokenizer), end_id
        self._forget()

    def _forget(self) -> None:
        """Start anew, with the end id as number 0."""
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.sizes, self.checks = np.array([self.end_id], np.uint32), np.ones(1, np.int32), np.zeros(1, np.uint64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the UTF-8 texts between ``offsets``, each followed by the end id, and how many every text has."""
        if len(self.ids) > KEPT_IDS:
            self._forget()
        bounds = np.append(stretch_starts(data, offsets), len(data))
        parts, first = [np.zeros(0, np.int32)], 0
        while first < len(bounds) - 1:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1)
            parts.append(self._known(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]))
            first = last
        ends = np.searchsorted(bounds[:-1], offsets[1:])
        found = np.insert(np.concatenate(parts), ends, 0)
        sizes = self.sizes[found]
        after = np.cumsum(sizes, dtype=np.int64)
        starts = (np.cumsum(self.sizes) - self.sizes)[found]
        ids = self.ids[np.arange(sizes.sum()) + np.repeat(starts - after + sizes, sizes)]
        return ids, np.diff(after[ends + np.arange(len(ends))], prepend=0)

    def _known(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The number of every stretch between ``bounds``; new ones are encoded first."""
        hashes, checks = (stretch_hashes(values[data], bounds[:-1], bounds[1:]) for values in (PLAIN, MIXED))
        unique, example, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, unique)
        new = np.append(self.hashes, 0)[at] != unique
        new[at == len(self.hashes)] = True
        numbers = self._add(data, bounds, checks, example[new])
        self.hashes = np.insert(self.hashes, at[new], unique[new])
        self.numbers = np.insert(self.numbers, at[new], numbers)
        found = self.numbers[np.searchsorted(self.hashes, unique)][back]
        clash = np.flatnonzero(self.checks[found] != checks)  # equal hashes of different stretches
        if len(clash):
            found[clash] = self._add(data, bounds, checks, clash)
        return found

    def _add(self, data: np.ndarray, bounds: np.ndarray, checks: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Encode some stretches and return their new numbers."""
        texts = [data[a:b].tobytes().decode() for a, b in zip(bounds[which], bounds[which + 1])]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        numbers = np.arange(len(self.sizes), len(self.sizes) + len(which), dtype=np.int32)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32))
        self.sizes = np.append(self.sizes, np.fromiter(map(len, encoded), np.int32))
        self.checks = np.append(self.checks, checks[which])
        return numbers


def stretch_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts begin, and where ASCII white space follows a character that is certainly none."""
    start = np.zeros(len(data) + 1, bool)
    space = IS_SPACE[data]
    start[1:-1] = space[1:] & ~space[:-1]
    start[2:-1] &= (data[1:-1] < 0x80) | ~MAYBE_SPACE[data[:-2]]
    start[offsets[:-1]] = True
    return np.flatnonzero(start[:-1])


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Four byte planes of 32-bit ids, or 32 bit planes; the least significant comes first."""
    raw = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        raw = np.packbits(np.unpackbits(raw, axis=1, bitorder="little"), axis=0)
    return [plane.tobytes() for plane in raw.T]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ``count`` ids whose planes these are."""
    raw = np.array([np.frombuffer(p, np.uint8) for p in planes]).T
    if len(planes) == 32:
        raw = np.packbits(np.unpackbits(raw, axis=0, count=count), axis=1, bitorder="little")
    return np.ascontiguousarray(raw).view("<u4").ravel()


class TokenFileWriter:
    """Appends documents to an open binary stream; ``close`` writes the index."""

    def __init__(self, stream, bits: bool = False):
        self.stream, self.bits = stream, bits
        self.pack = zstandard.ZstdCompressor(level=3).compress
        self.held, self.ids = np.zeros(0, np.uint32), 0
        self.documents: list[np.ndarray] = []
        self.sizes: list[int] = []

    def append(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.documents.append(np.column_stack([doc_ids, lengths]).astype("<i8"))
        self.held = np.concatenate([self.held, ids])
        whole = len(self.held) // BLOCK * BLOCK
        for at in range(0, whole, BLOCK):
            self._block(self.held[at:at + BLOCK])
        self.held = self.held[whole:]

    def _block(self, ids: np.ndarray) -> None:
        for plane in map(self.pack, to_planes(ids, self.bits)):
            self.stream.write(plane)
            self.sizes.append(len(plane))
        self.ids += len(ids)

    def close(self) -> int:
        """Write what is left and the index; returns the number of documents."""
        if len(self.held):
            self._block(self.held)
        documents = np.concatenate([np.zeros((0, 2), "<i8"), *self.documents])
        self.stream.write(documents.tobytes() + np.array(self.sizes, "<i8").tobytes())
        self.stream.write(np.array([len(documents), 32 if self.bits else 4, self.ids], "<i8").tobytes() + MAGIC)
        return len(documents)


class TokenFile:
    """One file of token ids: ``doc_ids``, ``lengths``, and any stretch of ids by ``read``."""

    def __init__(self, stream):
        """``stream`` is an open binary file that can seek."""
        self.stream = stream
        end = stream.seek(0, os.SEEK_END)
        tail = self._bytes(max(end - 32, 0), 32)
        if tail[24:] != MAGIC:
            raise ValueError("not a complete file of token ids")
        documents, self.planes, self.ids = (int(n) for n in np.frombuffer(tail[:24], "<i8"))
        blocks = -(-self.ids // BLOCK)
        index = np.frombuffer(self._bytes(end - 32 - 8 * (2 * documents + blocks * self.planes),
                                          8 * (2 * documents + blocks * self.planes)), "<i8")
        self.doc_ids, self.lengths = index[:2 * documents].reshape(-1, 2).T
        self.sizes = index[2 * documents:].reshape(blocks, self.planes)
        self.offsets = np.append(0, np.cumsum(self.sizes.sum(axis=1)))

    def _bytes(self, at: int, size: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(size)

    def read(self, first: int, count: int) -> np.ndarray:
        """Ids ``first`` to ``first + count``; only the blocks that hold them are read."""
        unpack = zstandard.ZstdDecompressor().decompress
        parts = [np.zeros(0, np.uint32)]
        for block in range(first // BLOCK, -(-min(first + count, self.ids) // BLOCK)):
            data = self._bytes(int(self.offsets[block]), int(self.offsets[block + 1] - self.offsets[block]))
            cuts = np.append(0, np.cumsum(self.sizes[block]))
            planes = [unpack(data[a:b]) for a, b in zip(cuts, cuts[1:])]
            parts.append(from_planes(planes, min(BLOCK, self.ids - block * BLOCK)))
        skip = first % BLOCK
        return np.concatenate(parts)[skip:skip + count]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, bits: bool = False,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id``, and write all ids in ascending id order to new files in ``path``.

    ``tokenizer_file`` is a byte-level tokenizer of the ``tokenizers`` library;
    no special tokens are added. ``bits`` chooses bit planes instead of byte
    planes. A null text counts as empty; rows without an id are left out;
    repeated ids are written each time, ordered by their texts. Other columns
    are ignored. Texts are dealt to tasks by ranges of ids, and every task
    writes one file as it goes.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast([file.read()])
    store, root = fs.FileSystem.from_uri(path)
    store.create_dir(root)
    ordered = numbered_texts(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_write(tokenizer, path, end_id, bits), LISTED).write.parquet(f"{path}/{LISTING}")


def _write(tokenizer: Broadcast, path: str, end_id: int, bits: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = text_blocks(batches)
        block = next(blocks, None)
        if block is None:
            return
        if len(tokenizer.value) == 1:  # a worker's later tasks go on with the same encoder
            tokenizer.value.append(Encoder(tokenizer.value[0], end_id))
        encoder, name = tokenizer.value[1], f"{uuid.uuid4().hex}.ids"
        first = block.rows.column("doc_id")[0].as_py()
        store, root = fs.FileSystem.from_uri(path)
        with store.open_output_stream(f"{root}/{name}") as stream:
            writer = TokenFileWriter(stream, bits)
            while block is not None:
                ids, lengths = encoder.encode(block.data, block.offsets)
                writer.append(block.rows.column("doc_id").to_numpy(), lengths, ids)
                block = next(blocks, None)
            documents = writer.close()
        yield pa.record_batch([[name], [first], [documents], [writer.ids]], names=["file", "first_id", "documents", "ids"])

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of ``write_token_files`` from its files.

    Columns: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id) and ``ids``, little-endian unsigned 32-bit
    integers as binary. One task reads one file at a time, in stretches of
    about ``READ_IDS`` ids or one document.
    """
    files = spark.read.schema(LISTED).parquet(f"{path}/{LISTING}")
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("start"))
    return files.repartition(max(1, files.count())).mapInArrow(
        _read(path), "doc_id long, start long, n_tokens long, ids binary")


def _read(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{root}/{row['file']}") as stream:
                tokens = TokenFile(stream)
                ends = np.append(0, np.cumsum(tokens.lengths))
                first = 0
                while first < len(tokens.doc_ids):
                    last = max(first + 1, int(np.searchsorted(ends, ends[first] + READ_IDS, "right")) - 1)
                    ids = tokens.read(int(ends[first]), int(ends[last] - ends[first]))
                    offsets = (4 * (ends[first:last + 1] - ends[first])).astype(np.int32)
                    yield pa.record_batch([
                        pa.array(tokens.doc_ids[first:last]), pa.array(row["start"] + ends[first:last]),
                        pa.array(tokens.lengths[first:last]),
                        pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                    ], names=["doc_id", "start", "n_tokens", "ids"])
                    first = last

    return run
