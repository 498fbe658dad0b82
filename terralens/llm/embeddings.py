"""Near-duplicate vectors by randomly rotated binary codes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralens.llm.graph import connected_components
from terralens.llm.staging import Shared, staged

# Members of a bucket that one task compares with each other or with as many more.
BLOCK = 1024


class Coder(NamedTuple):
    """Random rotations of a space, and how their sign bits make bucket keys.

    ``rotations`` is dimension x (dimension * number of rotations). Table t of
    a vector is keyed by bits ``t * width`` to ``(t + 1) * width`` of its code.
    """

    rotations: np.ndarray
    width: int
    tables: int


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.95, recall: float | None = None,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``min_cosine``.

    Returns for every row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (whether it is that smallest id). Vectors that are
    null, empty, zero or hold a null or non-finite component link with nothing;
    neither do vectors of different lengths. Rows without an id are left out.
    Repeated rows of an id count once and come back as often as they occur; if
    an id has several vectors, the links of all of them count for each.

    Equal vectors are compared once. A vector's code is the signs of its random
    rotations. Vectors meet in a bucket if a stretch of their codes agrees;
    there are as many buckets per vector as make a pair at exactly
    ``min_cosine`` meet with probability ``recall`` (closer pairs meet more
    surely), and codes grow with the table so that buckets stay small. By
    default the chance to miss such a pair is 0.01 divided by the number of
    vectors, so that no link is expected to be lost in the whole table. Where
    they meet, codes and stored correction factors give an unbiased estimate of
    the cosine, and only pairs whose confidence bound reaches ``min_cosine`` are
    computed exactly; no other pair links. Members of a large bucket are
    compared in blocks by many tasks, which return sums and not pairs.
    """
    kind = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    rows = vectors.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast(kind).alias("v"))
    usable = F.size("v").cast("boolean") & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) \
        & F.exists("v", lambda x: x != 0)
    rows = rows.withColumns({"h1": F.when(usable, F.xxhash64("v")), "h2": F.when(usable, F.xxhash64(F.lit(1), "v"))})
    keyed = rows.drop("v")
    classes = keyed.filter("h1 IS NOT NULL").distinct().groupBy("h1", "h2").agg(F.min("vec_id").alias("first_id"),
                                                                               F.count("*").alias("copies"))
    classes = staged(classes, "vector-classes")
    first = classes.withColumnRenamed("first_id", "vec_id")
    unique = staged(rows.join(first, ["vec_id", "h1", "h2"]).dropDuplicates(["vec_id", "h1", "h2"]).drop("h1", "h2"),
                    "unique-vectors")
    found = [_linked(unique.filter(F.size("v") == r["dim"]), r["dim"], r["n"], min_cosine, recall)
             for r in unique.groupBy(F.size("v").alias("dim")).agg(F.count("*").alias("n")).orderBy("dim").collect()]
    named = classes.select("h1", "h2", "first_id", "copies")
    if found:
        links = found[0]
        for more in found[1:]:
            links = links.union(more)
        links = staged(links, "vector-links")
        counts = links.groupBy("first_id").agg(F.sum("links").alias("links"))
        parts = connected_components(links.select(F.col("first_id").alias("a"), F.col("root").alias("b")))
        named = named.join(counts, "first_id", "left").join(parts.withColumnRenamed("id", "first_id"), "first_id", "left")
    else:
        named = named.withColumns({"links": F.lit(0), "component_id": F.lit(None).cast("long")})
    named = named.select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component_id", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return keyed.join(named, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def make_coder(dim: int, n: int, min_cosine: float, recall: float | None = None) -> Coder:
    """Bits per key from the number of vectors, then tables from the recall; the rotations are always the same."""
    width = min(40, max(8, math.ceil(math.log2(max(n, 1) / 64 + 1))))
    meet = (1 - math.acos(min_cosine) / math.pi) ** width
    missed = 0.01 / max(n, 1) if recall is None else 1 - recall
    tables = math.ceil(math.log(missed) / math.log1p(-meet))
    random = np.random.default_rng(dim)
    parts = [np.linalg.qr(random.standard_normal((dim, dim)))[0] for _ in range(-(-width * tables // dim))]
    return Coder(np.hstack(parts), width, tables)


def encode(coder: Coder, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits of unit vectors, and for each rotation the inner product of a vector with its own code."""
    turned = unit @ coder.rotations
    dim = unit.shape[1]
    factors = np.abs(turned).reshape(len(unit), -1, dim).sum(axis=2) / math.sqrt(dim)
    return turned > 0, factors


def table_keys(coder: Coder, bits: np.ndarray) -> np.ndarray:
    """The bucket key of every vector in every table."""
    used = bits[:, :coder.width * coder.tables].reshape(len(bits), coder.tables, coder.width)
    return used @ (1 << np.arange(coder.width, dtype=np.int64))


def estimates(bits: np.ndarray, factors: np.ndarray, others: np.ndarray, coder: Coder) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased cosine estimates of coded vectors with whole ones, and five standard errors of each coded vector.

    For one rotation, code . other / (code . vector) estimates vector . other
    with an error of sqrt((1 - f^2) / f^2 / (dim - 1)), f being the stored
    factor; the estimates of all rotations are averaged.
    """
    dim = others.shape[1]
    repeats = factors.shape[1]
    signs = np.where(bits, 1.0, -1.0).reshape(len(bits), repeats, dim) / (factors[:, :, None] * math.sqrt(dim) * repeats)
    error = np.sqrt(((1 - np.minimum(factors, 1) ** 2) / factors ** 2).sum(axis=1) / max(dim - 1, 1)) / repeats
    return signs.reshape(len(bits), -1) @ (others @ coder.rotations).T, 5 * error


def _linked(unique: DataFrame, dim: int, n: int, min_cosine: float, recall: float | None) -> DataFrame:
    """For each vector and bucket: ``links`` found there and ``root``, the smallest id connected there."""
    coder = Shared(unique.sparkSession, make_coder(dim, n, min_cosine, recall))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                found = table_keys(coder.value, encode(coder.value, _units(part.column("v"), dim))[0])
                tables = found.shape[1]
                yield pa.record_batch({"first_id": np.repeat(part.column("first_id").to_numpy(), tables),
                                       "table": np.tile(np.arange(tables, dtype=np.int32), len(found)),
                                       "key": found.ravel()})

    vectors = unique.withColumnRenamed("vec_id", "first_id")
    met = vectors.select("first_id", "v").mapInArrow(keys, "first_id long, table int, key long")
    blocks = met.groupBy("table", "key").agg(F.count("*").alias("n")).filter("n > 1").select(
        "table", "key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    met = met.join(blocks, ["table", "key"]).withColumn("own", own)
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("first_id", "table", F.xxhash64("table", "key", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("meeting"), (F.col("own") <= F.col("other")).alias("left"),
                     (F.col("own") >= F.col("other")).alias("right"))
    together = met.join(vectors, "first_id")
    parts = max(1, n * 20 // 50_000)
    return together.repartition(parts, "meeting").sortWithinPartitions("meeting", "first_id") \
        .mapInArrow(_compare(coder, dim, min_cosine), "first_id long, links long, root long")


def _units(column: pa.Array, dim: int) -> np.ndarray:
    """Vectors of an Arrow list column scaled to length one, without overflow."""
    v = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _compare(coder, dim: int, min_cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within each meeting; a meeting's rows arrive together, possibly over several batches."""

    def meetings(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            names = held.column("meeting").to_numpy()
            cuts = np.flatnonzero(names[1:] != names[:-1]) + 1
            if len(cuts):
                yield held.slice(0, cuts[-1]).combine_chunks(), np.concatenate([[0], cuts])
                held = held.slice(cuts[-1])
        if held is not None and held.num_rows:
            yield held.combine_chunks(), np.array([0, held.num_rows])

    def run(batches):
        for rows, cuts in meetings(batches):
            batch = rows.to_batches()[0]
            ids, copies, table, left, right = (batch.column(c).to_numpy(zero_copy_only=False)
                                               for c in ("first_id", "copies", "table", "left", "right"))
            units = _units(batch.column("v"), dim)
            out = []
            for a, b in zip(cuts, cuts[1:]):
                out += _meeting(coder.value, units[a:b], ids[a:b], copies[a:b], int(table[a]), left[a:b], right[a:b],
                                min_cosine)
            columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
            yield pa.record_batch(columns, names=["first_id", "links", "root"])

    return run


def _meeting(coder: Coder, units: np.ndarray, ids: np.ndarray, copies: np.ndarray, table: int, left: np.ndarray,
             right: np.ndarray, min_cosine: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Compare the left members of a meeting with its right ones (all with all, if both are the same block)."""
    bits, factors = encode(coder, units)
    guess, error = estimates(bits, factors, units, coder)
    pairs = left[:, None] & right[None, :] & (guess + error[:, None] >= min_cosine)
    np.fill_diagonal(pairs, False)
    if left.all() and right.all():
        pairs = np.triu(pairs | pairs.T)
    one, two = np.nonzero(pairs)
    exact = np.concatenate([np.einsum("ij,ij->i", units[one[i:i + 65536]], units[two[i:i + 65536]])
                            for i in range(0, len(one), 65536)] or [np.zeros(0)])
    one, two = one[exact >= min_cosine], two[exact >= min_cosine]
    # A pair that meets in several tables counts in the first.
    keys = table_keys(coder, bits)
    new = np.concatenate([(keys[one[i:i + 65536]] == keys[two[i:i + 65536]]).argmax(axis=1) == table
                          for i in range(0, len(one), 65536)] or [np.zeros(0, bool)])
    one, two = one[new], two[new]
    if not len(one):
        return []
    n = len(ids)
    links = np.bincount(one, copies[two], n) + np.bincount(two, copies[one], n)
    root = np.arange(n)
    while True:
        least = np.minimum(root[one], root[two])
        after = root.copy()
        np.minimum.at(after, one, least)
        np.minimum.at(after, two, least)
        after = after[after]
        if (after == root).all():
            break
        root = after
    some = np.flatnonzero(links)
    return [(ids[some], links[some].astype(np.int64), ids[root[some]])]
