"""Finding benchmark items inside documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralens.llm.blocks import Words, mix, stretch_hashes, text_blocks, words_of
from terralens.llm.staging import Shared, numbered_texts, without

BITS = 64


class ItemIndex(NamedTuple):
    """Benchmark items of one length: their shingles, SimHash fingerprints and lookup tables of fingerprint blocks."""

    ids: list[int]
    shingles: list[Counter]
    prints: np.ndarray
    blocks: list[dict[int, list[int]]]


class Benchmark(NamedTuple):
    """Items by length in words, all their shingle hashes (sorted), and the parameters they were indexed with.

    Items of fewer words than a shingle has are indexed apart, by their own number of words.
    """

    by_length: dict[int, ItemIndex]
    known: np.ndarray
    shingle: int
    similarity: float
    radius: int


def find_benchmark_items(docs: DataFrame, items: DataFrame, shingle: int = 5, similarity: float = 0.8,
                         radius: int = 20, max_index_bytes: int = 32 << 20, id_col: str = "doc_id",
                         text_col: str = "text", item_id_col: str = "item_id") -> DataFrame:
    """Documents that hold a benchmark item, whole or nearly so.

    Returns one row per document and item: ``doc_id``, ``item_id``,
    ``first_word`` and ``n_words`` of the most similar window (the first, if
    several tie) and its ``similarity``. Rows without an id are left out; null
    and empty texts hold nothing, and an item without words is never found. An
    item of fewer words than ``shingle`` is one shingle, so it is found where
    all its words follow each other. Items are compared with windows of exactly their number of
    words. A window's SimHash fingerprint must lie within ``radius`` bits of the
    item's; lookup tables of fingerprint blocks find all that do. The weighted
    similarity of the two sets of word shingles, each weighted by its number of
    occurrences, then decides. Windows that share too few shingles with the
    benchmark to reach ``similarity`` are not fingerprinted.

    The index sent to the workers holds at most about ``max_index_bytes`` of
    item text; a larger benchmark is searched in several passes.
    """
    texts = numbered_texts(docs, id_col, text_col)
    found = [texts.mapInArrow(_matches(index), "doc_id long, item_id long, first_word int, n_words int, "
                                               "similarity double")
             for index in _indexes(items, shingle, similarity, radius, max_index_bytes, item_id_col, text_col)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle: int = 5, similarity: float = 0.8,
                      radius: int = 20, max_index_bytes: int = 32 << 20, text_col: str = "text",
                      item_id_col: str = "item_id") -> DataFrame:
    """The documents in which ``find_benchmark_items`` finds nothing, with all their columns, in one pass over them."""
    out = docs.select(*without(docs), F.coalesce(docs[text_col], F.lit("")).alias("__searched"))
    for index in _indexes(items, shingle, similarity, radius, max_index_bytes, item_id_col, text_col):
        out = out.mapInArrow(_clean(index), out.schema)
    return out.drop("__searched")


def _indexes(items: DataFrame, shingle: int, similarity: float, radius: int, max_bytes: int, item_id_col: str,
             text_col: str) -> list[Shared]:
    """Broadcast indexes that together hold all items; each is read from its own slice of the table."""
    texts = numbered_texts(items, item_id_col, text_col)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = -(-size // max_bytes) or 1
    out = []
    for part in range(slices):
        rows = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(slices)) == part).toArrow()
        out.append(Shared(items.sparkSession, build_index(rows, shingle, similarity, radius)))
    return out


def build_index(items: pa.Table, shingle: int, similarity: float, radius: int) -> list[Benchmark]:
    """Index items given as ``doc_id`` and ``text``: those that have a whole shingle, then shorter ones by length."""
    kinds = [_build(items, size, size if size < shingle else 1 << 62, similarity, radius) for size in range(shingle, 0, -1)]
    return [kinds[0], *(kind for kind in kinds[1:] if kind.by_length)]


def _build(items: pa.Table, shingle: int, longest: int, similarity: float, radius: int) -> Benchmark:
    by_length, known = {}, [np.zeros(0, np.uint64)]
    for block in text_blocks(items.combine_chunks().to_batches()):
        words = words_of(block)
        grams = _shingles(words.hashes, shingle)
        for item, a, b in zip(block.rows.column("doc_id").to_pylist(), words.offsets, words.offsets[1:]):
            if not shingle <= b - a <= longest:
                continue
            own = grams[a:b - shingle + 1]
            known.append(own)
            index = by_length.setdefault(int(b - a), ([], [], []))
            for column, value in zip(index, (item, Counter(own.tolist()), fingerprints(own, len(own))[0])):
                column.append(value)
    return Benchmark({n: ItemIndex(ids, sets, np.array(prints, np.uint64), _block_tables(prints, radius))
                      for n, (ids, sets, prints) in by_length.items()},
                     np.unique(np.concatenate(known)), shingle, similarity, radius)


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on (of what is left, near the end)."""
    starts = np.arange(len(words))
    return stretch_hashes(words, starts, np.minimum(starts + size, len(words)))


def fingerprints(shingles: np.ndarray, window: int) -> np.ndarray:
    """SimHash of every run of ``window`` shingles; a repeated shingle weighs as often as it occurs."""
    bits = np.unpackbits(np.ascontiguousarray(mix(shingles)).view(np.uint8), bitorder="little").reshape(-1, BITS)
    sums = np.zeros((len(bits) + 1, BITS), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    ones = sums[window:] - sums[:-window]
    return np.packbits(2 * ones > window, axis=1, bitorder="little").view(np.uint64).ravel()


def _cuts(radius: int) -> tuple[list[tuple[int, int]], int]:
    """Blocks of a fingerprint, and the bits that may differ in one of them.

    Of ``radius`` differences spread over n blocks, some block has at most
    ``radius // n``; n is the smallest number that makes this two or less.
    """
    n = radius // 3 + 1
    edges = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])], radius // n


def _near(value: int, width: int, flips: int) -> set[int]:
    """All values of ``width`` bits within ``flips`` bits of ``value``."""
    out = {value}
    for _ in range(flips):
        out |= {v ^ (1 << b) for v in out for b in range(width)}
    return out


def _block_tables(prints: list[int], radius: int) -> list[dict[int, list[int]]]:
    cuts, flips = _cuts(radius)
    tables = []
    for at, width in cuts:
        table: dict[int, list[int]] = {}
        for i, value in enumerate(prints):
            for near in _near(int(value) >> at & ((1 << width) - 1), width, flips):
                table.setdefault(near, []).append(i)
        tables.append(table)
    return tables


def _best_windows(shingles: np.ndarray, hits: np.ndarray, benchmark: Benchmark) -> dict[int, tuple[float, int, int]]:
    """For one document: each item found, with similarity, first word and length of its best window."""
    best: dict[int, tuple[float, int, int]] = {}
    sums = np.concatenate([[0], np.cumsum(hits)])
    cuts, _ = _cuts(benchmark.radius)
    for length, index in benchmark.by_length.items():
        window = length - benchmark.shingle + 1
        if window > len(shingles):
            continue
        # Two sets of n shingles with c in common have similarity c / (2n - c).
        needed = 2 * window * benchmark.similarity / (1 + benchmark.similarity) - 1e-9
        places = np.flatnonzero(sums[window:] - sums[:-window] >= needed)
        if not len(places):
            continue
        for run in np.split(places, np.flatnonzero(np.diff(places) > window) + 1):
            prints = fingerprints(shingles[run[0]:run[-1] + window], window)
            for at in run.tolist():
                value = int(prints[at - run[0]])
                near = {i for (shift, width), table in zip(cuts, index.blocks)
                        for i in table.get(value >> shift & ((1 << width) - 1), ())}
                near = [i for i in near if (value ^ int(index.prints[i])).bit_count() <= benchmark.radius]
                held = Counter(shingles[at:at + window].tolist()) if near else None
                for i in near:
                    common = (held & index.shingles[i]).total()
                    alike = common / (2 * window - common)
                    item = index.ids[i]
                    if alike >= benchmark.similarity and alike > best.get(item, (0,))[0]:
                        best[item] = (alike, at, length)
    return best


def _search(batches: Iterator[pa.RecordBatch], benchmarks: list[Benchmark], column: str) -> Iterator[tuple]:
    """Each block with what its documents hold, by row."""
    # Most words belong to no benchmark shingle; a bit table rules them out before the sorted search.
    tables = [np.zeros(1 << 20, bool) for _ in benchmarks]
    for maybe, benchmark in zip(tables, benchmarks):
        maybe[(benchmark.known >> np.uint64(44)).astype(np.int64)] = True
    for block in text_blocks(batches, column):
        words, found = words_of(block), {}
        for maybe, benchmark in zip(tables, benchmarks):
            for row, best in _held_items(words, benchmark, maybe):
                found.setdefault(row, {}).update(best)
        yield block, found


def _held_items(words: Words, benchmark: Benchmark, maybe: np.ndarray) -> Iterator[tuple[int, dict]]:
    """Rows that hold items of ``benchmark``, with the best window of each."""
    least = min((2 * (n - benchmark.shingle + 1) * benchmark.similarity / (1 + benchmark.similarity)
                 for n in benchmark.by_length), default=1e18)
    shingles = _shingles(words.hashes, benchmark.shingle)
    hits = maybe[(shingles >> np.uint64(44)).astype(np.int64)]
    some = np.flatnonzero(hits)
    hits[some] = np.isin(shingles[some], benchmark.known)
    sums = np.concatenate([[0], np.cumsum(hits)])
    for row in np.flatnonzero(sums[words.offsets[1:]] - sums[words.offsets[:-1]] >= least - 1e-9).tolist():
        a, b = words.offsets[row], words.offsets[row + 1] - benchmark.shingle + 1
        if b > a and (best := _best_windows(shingles[a:b], hits[a:b], benchmark)):
            yield row, best


def _matches(index: Shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for block, found in _search(batches, index.value, "text"):
            ids = block.rows.column("doc_id")
            rows = [(ids[row].as_py(), item, at, length, alike) for row, best in found.items()
                    for item, (alike, at, length) in sorted(best.items())]
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  names=["doc_id", "item_id", "first_word", "n_words", "similarity"])

    return run


def _clean(index: Shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for block, found in _search(batches, index.value, "__searched"):
            yield block.rows.take(pa.array([i for i in range(block.rows.num_rows) if i not in found], pa.int64()))

    return run
