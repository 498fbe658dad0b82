"""Removing lines that several documents share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralens.llm.blocks import SPACES
from terralens.llm.staging import extended, numbered_texts, staged, without


def deduplicate_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Drop each line that ``min_docs`` or more documents hold, except from the smallest id holding it.

    Texts are split at ``\\n``. Lines are compared with white space stripped at
    both ends and A-Z lower-cased; shorter ones than ``min_chars`` code points
    stay. The smallest document keeps all its copies of the line. Returns all
    columns of ``docs`` with the text shortened, plus ``n_lines`` (before) and
    ``n_dropped``; columns of these names are replaced.

    A null text is one empty line and comes back empty. A document without an
    id keeps its text and counts for nothing. Repeated rows of one id lose the
    same lines. Line hashes are aggregated before they are shuffled, and the
    shared ones are written down, so that a line which a third of all documents
    hold is an ordinary skewed join key whose rows adaptive execution splits.
    """
    lines = numbered_texts(docs, id_col, text_col).mapInArrow(
        _line_keys(min_chars), "h1 long, h2 long, doc_id long, pos int, first int")
    shared = lines.groupBy("h1", "h2").agg(F.min("doc_id").alias("keeper"), F.sum("first").alias("n_docs")) \
        .filter(F.col("n_docs") >= min_docs).select("h1", "h2", "keeper")
    shared = staged(shared, "shared-lines")
    dropped = lines.select("h1", "h2", "doc_id", "pos").join(shared, ["h1", "h2"]).filter("doc_id <> keeper") \
        .groupBy(F.col("doc_id").alias("__holder")).agg(F.collect_set("pos").alias("__dropped"))
    kept = docs.select(*without(docs, "n_lines", "n_dropped", text_col),
                       F.coalesce(docs[text_col], F.lit("")).alias(text_col))
    joined = kept.join(dropped.hint("shuffle_hash"), kept[id_col].cast("long") == dropped["__holder"], "left").drop("__holder")
    schema = extended(kept.schema, "n_lines long, n_dropped long")
    return joined.mapInArrow(_reassemble(text_col), schema)


def _line_keys(min_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per line of enough characters: its 128-bit hash, place, and whether it is the document's first copy."""

    def run(batches):
        for batch in batches:
            ids, counts, places, first, digests = batch.column("doc_id").to_numpy(), [], [], [], []
            for text in batch.column("text").cast(_binary(batch.column("text").type)):
                seen = set()
                before = len(digests)
                for pos, line in enumerate(text.as_py().lower().split(b"\n")):
                    key = line.strip(SPACES)
                    size = len(key)
                    if size < min_chars or size < 4 * min_chars and len(key.decode(errors="replace")) < min_chars:
                        continue
                    digest = xxhash.xxh3_128_digest(key)
                    digests.append(digest)
                    places.append(pos)
                    first.append(digest not in seen)
                    seen.add(digest)
                counts.append(len(digests) - before)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.record_batch({"h1": np.ascontiguousarray(halves[:, 0]), "h2": np.ascontiguousarray(halves[:, 1]),
                                   "doc_id": np.repeat(ids, counts), "pos": np.array(places, np.int32),
                                   "first": np.array(first, np.int32)})

    return run


def _reassemble(text_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join the lines that stay, in their old order."""

    def run(batches):
        for batch in batches:
            texts, totals, losses = [], [], []
            column = batch.column(text_col)
            for text, dropped in zip(column.cast(_binary(column.type)), batch.column("__dropped")):
                text, gone = text.as_py(), dropped.as_py()
                totals.append(text.count(b"\n") + 1)
                if gone:
                    gone = set(gone)
                    text = b"\n".join(x for i, x in enumerate(text.split(b"\n")) if i not in gone)
                losses.append(len(gone or ()))
                texts.append(text)
            out = {n: batch.column(n) for n in batch.schema.names if n != "__dropped"}
            out[text_col] = pa.array(texts, _binary(column.type)).cast(column.type)
            yield pa.record_batch(out | {"n_lines": pa.array(totals, pa.int64()),
                                         "n_dropped": pa.array(losses, pa.int64())})

    return run


def _binary(kind: pa.DataType) -> pa.DataType:
    return pa.large_binary() if pa.types.is_large_string(kind) else pa.binary()
