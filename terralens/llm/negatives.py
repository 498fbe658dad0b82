"""Hard negatives for contrastive training, found by exact integer inner products.

Vectors are scored by packed multiplication: the components of several
candidates, made non-negative by a common bias, stand in separate fields of one
wide integer, so one multiplication with an anchor's component serves them all.
The sums never run from one field into the next, and taking the biases out
again leaves every candidate's exact score. The wide integers are held as
doubles, which are exact up to 2**53 and which matrix products are fastest on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terralens.llm.staging import staged

EXACT_BITS = 53
# Rows that one task scores against as many anchors, and scores it holds at once.
BLOCK = 1 << 14
TILE = 1 << 21
NONE = np.iinfo(np.int64).min


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, scale: int = 256, id_col: str = "vec_id",
                        label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels that are not too close.

    Every component x becomes ``floor(scale * x)``, and a row's score is its
    inner product with the anchor. ``anchor`` is a condition on ``vectors`` that
    picks the anchors. An anchor's positives are its ``positives`` best other
    rows of the same label. A negative's score lies between ``low`` and ``high``
    percent of the positive's, both included. Higher scores come first, then
    smaller ids. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; where fewer rows
    qualify, there are fewer.

    Rows without an id, label or vector take no part, nor do those with a null
    or non-finite component or one so large that scores could exceed 64 bits.
    Vectors of different lengths never meet. A repeated id counts once, with its
    smallest label. Other columns are ignored.

    All anchors meet all rows, so work grows with their product. Both sides are
    cut in blocks by a hash of the id, and a task returns only its best few rows
    per anchor; anchors meet the rows of their own label first.
    """
    chosen = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                            F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    usable = chosen.filter("vec_id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL")
    whole = usable.mapInArrow(_whole_numbers(scale), "vec_id long, label long, size int, anchor boolean, v binary")
    rows = staged(whole.groupBy("vec_id").agg(F.min(F.struct("label", "size", "anchor", "v")).alias("row"))
                  .select("vec_id", "row.*"), "scored-vectors")
    n, anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    parts = max(-(-n // BLOCK), rows.sparkSession.sparkContext.defaultParallelism)
    groups = max(1, -(-anchors // BLOCK))
    numbered = rows.withColumns({"part": F.pmod(F.xxhash64("vec_id"), F.lit(parts)),
                                 "group": F.pmod(F.xxhash64("vec_id"), F.lit(groups))})

    def every(count: int) -> Column:
        # The type of part and group: values of another type are dealt out differently and would miss their counterparts.
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    asked = numbered.filter("anchor").select("vec_id", "label", "size", "group", "v") \
        .toDF("anchor_id", "label", "size", "group", "v")  # new columns, as both sides stem from one table

    def best(questions: DataFrame, keys: list[str], k: int, same: bool) -> DataFrame:
        left = questions.withColumn("part", every(parts))
        right = numbered.drop("group").withColumn("group", every(groups))
        found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
            _best_rows(k, low, high, same),
            "anchor_id long, positive_id long, positive_score long, found_id long, found_score long")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("found_score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    nothing = F.array().cast("array<long>")
    keys = ["size", "group", "part"]
    near = best(asked.withColumns({"ids": nothing, "scores": nothing}), ["label", *keys], positives, same=True)
    near = near.groupBy("anchor_id").agg(F.collect_list("found_id").alias("ids"), F.collect_list("found_score").alias("scores"))
    return best(asked.join(staged(near, "positives"), "anchor_id"), keys, negatives, same=False).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("found_score").alias("negative_score"))


def _whole_numbers(scale: int) -> Callable:
    """Scaled components as 32-bit integers; rows with unusable ones are dropped."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("v")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            x = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False))
            owner = np.repeat(np.arange(len(sizes)), sizes)
            limits = np.array([math.isqrt((1 << 63) // (100 * max(1, int(s)))) for s in sizes], float)
            bad = np.bincount(owner, ~(np.abs(x) <= np.minimum(limits, 2 ** 31 - 1)[owner]), len(sizes)) > 0
            values = np.where(bad[owner], 0, x).astype("<i4")
            offsets = np.append(0, np.cumsum(4 * sizes)).astype(np.int32)
            binary = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "label": batch.column("label"),
                                   "size": pa.array(sizes, pa.int32()), "anchor": batch.column("anchor"), "v": binary}
                                  ).filter(pa.array(~bad))

    return run


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors with all rows, both integers, one vector a line."""
    if not rows.size or not anchors.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    a_bias, r_bias = anchors.min(), rows.min()
    a, r = anchors - a_bias, rows - r_bias
    width = max(1, (int(a.max()) * int(r.max()) * rows.shape[1]).bit_length())
    if width > EXACT_BITS:  # too wide for one field: multiply the upper and lower halves of the rows' bits
        half = int(r.max()).bit_length() // 2
        scores = (packed_products(a, r >> half) << half) + packed_products(a, r & ((1 << half) - 1))
    else:
        fields = EXACT_BITS // width
        padded = np.zeros((-(-len(r) // fields) * fields, r.shape[1]), np.int64)
        padded[:len(r)] = r
        wide = (padded.reshape(-1, fields, r.shape[1]) << (width * np.arange(fields))[:, None]).sum(axis=1)
        sums = (a.astype(float) @ wide.T.astype(float)).astype(np.int64)
        unpacked = (sums[:, :, None] >> (width * np.arange(fields))) & ((1 << width) - 1)
        scores = unpacked.reshape(len(a), -1)[:, :len(r)]
    # (a + bias)(r + bias), summed over the components
    return scores + r_bias * a.sum(axis=1)[:, None] + a_bias * rows.sum(axis=1)


def _best_rows(k: int, low: int, high: int, same: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The first ``k`` rows for every anchor (``same`` label) or for every one of its positives (other labels)."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)] * 5]
        if len(anchors) and len(rows):
            rows = rows.sort_by("vec_id")  # among equal scores, the first is the smallest id
            ids, labels, candidates = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows)
            tile = max(1, TILE // len(rows))
            for at in range(0, len(anchors), tile):
                part = anchors.slice(at, tile)
                own, label = part["anchor_id"].to_numpy(), part["label"].to_numpy()
                scores = packed_products(_matrix(part), candidates)
                scores[ids == own[:, None] if same else labels == label[:, None]] = NONE
                for who, positive_ids, positive_scores in [(np.arange(len(own)), own, own)] if same else _positives(part):
                    fits = scores[who]
                    if not same:
                        least, most = -(-low * positive_scores // 100), high * positive_scores // 100
                        fits[(fits < least[:, None]) | (fits > most[:, None])] = NONE
                    for _ in range(min(k, len(ids))):
                        first = fits.argmax(axis=1)[:, None]
                        best = np.take_along_axis(fits, first, 1).ravel()
                        hit = best != NONE
                        out.append([c[hit] for c in (own[who], positive_ids, positive_scores, ids[first.ravel()], best)])
                        np.put_along_axis(fits, first, NONE, 1)
        names = ["anchor_id", "positive_id", "positive_score", "found_id", "found_score"]
        return pa.table([np.concatenate(c) for c in zip(*out)], names=names)

    return run


def _matrix(table: pa.Table) -> np.ndarray:
    """The vectors of a table, which all have one size."""
    values = np.frombuffer(b"".join(table["v"].to_pylist()), "<i4").astype(np.int64)
    return values.reshape(len(table), table["size"][0].as_py())


def _positives(anchors: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """One positive of every anchor, then another: the anchors that have one, its id and its score."""
    ids, scores = anchors["ids"].to_pylist(), anchors["scores"].to_pylist()
    for place in range(max(map(len, ids))):
        who = [i for i, found in enumerate(ids) if len(found) > place]
        yield np.array(who), np.array([ids[i][place] for i in who]), np.array([scores[i][place] for i in who])
