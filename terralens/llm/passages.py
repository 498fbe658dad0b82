"""Removing long passages and whole lines that occurred before, in the same or another document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralens.llm.blocks import Block, Words, mix, stretch_hashes, text_blocks, words_of
from terralens.llm.ngrams import count_filters, stored_levels
from terralens.llm.staging import Shared, extended, numbered_texts, staged, without

# Anchors are stored at two levels of the filter, which lets one other anchor in about 250 pass.
LEVELS = 2


def remove_repeated_passages(docs: DataFrame, min_words: int = 25, max_filter_bytes: int = 64 << 20,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut passages of ``min_words`` or more words that an earlier text holds; one row per document that loses text.

    A passage may stand anywhere, also inside a line or across lines. Every
    stretch of ``min_words`` words goes, to the word, if it occurred before in
    order of id and position without overlapping; so does every shorter line
    that occurred before as a whole line. First occurrences stay.

    Each stretch has an anchor, the shorter stretch in it with the smallest
    hash, so equal stretches have equal anchors. Anchors are few and are counted
    first; only stretches whose anchor repeats are then compared. Workers find
    these with a filter, of which they hold at most ``max_filter_bytes`` at a
    time; a larger one takes one pass over the texts for each slice.

    Returns all columns of ``docs`` with the text shortened, plus ``removed``:
    the begin and end of each cut in code points of the original text, from
    which the original positions of all that is left follow. A column of that
    name is replaced. Documents that keep their whole text, null texts and rows
    without an id are not listed. Repeated rows of one id lose the same text.
    """
    texts = numbered_texts(docs, id_col, text_col)
    anchors = texts.mapInArrow(_anchor_rows(min_words), "hash long").groupBy("hash").agg(F.count("*").alias("n"))
    anchors = staged(anchors.filter("n > 1").select("hash", F.lit(LEVELS).alias("n")), "repeated-anchors")
    stretches = None
    for part in count_filters(anchors, 2.0, max_filter_bytes):
        shared = Shared(docs.sparkSession, part)
        found = staged(texts.mapInArrow(_stretch_rows(shared, min_words),
                                        "hash long, doc_id long, place int, words int, again boolean"), "stretches")
        stretches = found if stretches is None else stretches.union(found)
        shared.unpersist()
    known = stretches.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")) \
        .filter("n > 1").select("hash", "first_id")
    known = staged(known, "repeated-stretches")  # so that rows of a very common stretch can be split in the join
    repeats = stretches.join(known, "hash").filter("again OR doc_id > first_id") \
        .groupBy(F.col("doc_id").alias("__holder")).agg(F.collect_list(F.struct("place", "words")).alias("__stretches"))
    kept = docs.select(*without(docs, "removed", text_col), F.coalesce(docs[text_col], F.lit("")).alias(text_col))
    return kept.join(repeats.hint("shuffle_hash"), kept[id_col].cast("long") == repeats["__holder"]).drop("__holder") \
        .mapInArrow(_cut(text_col), extended(kept.schema, "removed array<struct<begin:int,end:int>>"))


def anchors_of(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all stretches of ``min_words`` words within a document, their anchors' first words and hashes."""
    size = (min_words + 1) // 2
    n = len(words.hashes)
    stretches = max(0, n - min_words + 1)
    places = np.arange(max(0, n - size + 1))
    hashes = stretch_hashes(words.hashes, places, places + size)
    least, anchors = hashes[:stretches].copy(), np.arange(stretches)
    for i in range(1, min_words - size + 1):
        less = np.flatnonzero(hashes[i:i + stretches] < least)
        least[less], anchors[less] = hashes[less + i], less + i
    owner = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    whole = np.flatnonzero(owner[:stretches] == owner[n - stretches:])
    return whole, anchors[whole], least[whole]


def short_lines(block: Block, words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of all lines that have fewer than ``min_words`` words, but some."""
    breaks = np.searchsorted(words.starts, np.flatnonzero(block.data == 10))
    bounds = np.unique(np.concatenate([words.offsets, breaks]))
    short = np.flatnonzero(np.diff(bounds) < min_words)
    return bounds[short], np.diff(bounds)[short]


def _anchor_rows(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The hashes of all anchors and short lines."""

    def run(batches):
        for block in text_blocks(batches):
            words = words_of(block)
            _, anchors, hashes = anchors_of(words, min_words)
            lines, sizes = short_lines(block, words, min_words)
            hashes = np.concatenate([hashes[np.unique(anchors, return_index=True)[1]],
                                     stretch_hashes(words.hashes, lines, lines + sizes)])
            yield pa.record_batch({"hash": hashes.view(np.int64)})

    return run


def _stretch_rows(shared: Shared, min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stretches whose anchor may repeat and short lines that may: whether the document has them before, too."""

    def run(batches):
        for block in text_blocks(batches):
            words = words_of(block)
            places, anchors, hashes = anchors_of(words, min_words)
            _, one, which = np.unique(anchors, return_index=True, return_inverse=True)
            places = places[(stored_levels(shared.value, hashes[one]) == LEVELS)[which]]
            lines, sizes = short_lines(block, words, min_words)
            repeated = stored_levels(shared.value, stretch_hashes(words.hashes, lines, lines + sizes)) == LEVELS
            sizes = np.concatenate([np.full(len(places), min_words), sizes[repeated]])
            places = np.concatenate([places, lines[repeated]])
            hashes = stretch_hashes(words.hashes, places, places + sizes)
            owner = np.searchsorted(words.offsets, places, "right") - 1
            _, first, which = np.unique(mix(hashes + owner.astype(np.uint64)), return_index=True, return_inverse=True)
            yield pa.record_batch({"hash": hashes.view(np.int64),
                                   "doc_id": block.rows.column("doc_id").to_numpy()[owner],
                                   "place": (places - words.offsets[owner]).astype(np.int32),
                                   "words": sizes.astype(np.int32), "again": places >= places[first][which] + sizes})

    return run


def _cut(text_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for block in text_blocks(batches, text_col):
            words = words_of(block)
            kind = block.rows.column(text_col).type
            texts, cuts, rows = [], [], []
            for i, repeated in enumerate(block.rows.column("__stretches")):
                base, end = block.offsets[i], block.offsets[i + 1]
                text = block.data[base:end].tobytes()
                first, n = words.offsets[i], words.offsets[i + 1] - words.offsets[i]
                places, sizes = (c.to_numpy() for c in repeated.values.flatten())
                # Rows of one id can have texts of different lengths.
                depth = np.bincount(np.minimum(places, n), minlength=n + 1) \
                    - np.bincount(np.minimum(places + sizes, n), minlength=n + 1)
                edges = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
                spans = [(words.starts[first + a] - base, words.ends[first + b - 1] - base)
                         for a, b in zip(edges[::2], edges[1::2])]
                if not spans:
                    continue
                points = np.concatenate([[0], np.cumsum(block.data[base:end] & 0xC0 != 0x80)])
                cuts.append([{"begin": int(points[a]), "end": int(points[b])} for a, b in spans])
                edges = [0, *(int(x) for span in spans for x in span), len(text)]
                texts.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])).decode(errors="replace"))
                rows.append(i)
            kept = block.rows.take(pa.array(rows, pa.int64()))
            out = {n: kept.column(n) for n in kept.schema.names if n != "__stretches"}
            out[text_col] = pa.array(texts, kind)
            spans = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch(out | {"removed": pa.array(cuts, spans)})

    return run
