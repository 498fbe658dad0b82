"""Dealing documents into shards of nearly equal bytes by differencing."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terralens.llm.staging import staged

# Groups that one run of differencing divides, and partial partitions that one merge combines.
CHUNK_GROUPS = 8192
MERGE_CHUNKS = 512
# Documents of a shard that one task numbers.
SLOT_ROWS = 50_000


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16, carry: Sequence[str] = ("doc_id",),
                    text_col: str = "text") -> DataFrame:
    """Assign every row to one of ``shards`` shards so that the shards' bytes are as equal as possible.

    Rows of equal text are one group and stay together, which can leave one
    shard larger when a group alone exceeds the mean. A row counts its UTF-8
    bytes plus ``overhead``; a null text has none and is grouped with the empty
    text. Returns the columns named in ``carry`` (the text itself is better
    joined later) plus ``size``, ``shard`` and ``slot``, a gapless number from 0
    within the shard. Carried columns of these names are replaced, and nulls in
    carried columns do no harm.

    Karmarkar-Karp differencing runs on chunks of groups: the two partial
    partitions with the largest spread are combined in opposite order until one
    is left. The chunks' partitions, a few sums each, are then combined by the
    same rule, level by level, so no task ever sees all groups.
    """
    digest = [F.xxhash64(F.coalesce(text_col, F.lit(""))), F.xxhash64(F.lit(1), F.coalesce(text_col, F.lit("")))]
    size = (F.coalesce(F.octet_length(text_col), F.lit(0)) + overhead).cast("long")
    carried = [docs[f"`{c}`"] for c in carry if c.lower() not in ("size", "shard", "slot")]
    rows = docs.select(*carried, size.alias("size"), digest[0].alias("__h1"),
                       digest[1].alias("__h2"))
    groups = rows.groupBy("__h1", "__h2").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    placed = staged(groups.mapInArrow(_difference(shards), "__h1 long, __h2 long, bytes long, n long, chunk long, "
                                                           "part int"), "shard-chunks")
    final = _combine(placed, shards)
    assigned = placed.join(final, ["chunk", "part"]).select("__h1", "__h2", "shard")
    return _with_slots(rows.join(assigned, ["__h1", "__h2"]).drop("__h1", "__h2"), placed, shards)


def differencing(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (one per row, a sum for each part) into one.

    Returns for each row the final part of each of its parts, and the final
    sums. Of the two partitions with the largest spread, one is added to the
    other with its largest part on the smallest.
    """
    n, parts = sums.shape
    order = np.argsort(-sums, axis=1, kind="stable")
    values = [row for row in np.take_along_axis(sums, order, 1)]
    queue = [(-int(v[0] - v[-1]), i) for i, v in enumerate(values)]
    heapq.heapify(queue)
    merges = []
    while len(queue) > 1:
        _, a = heapq.heappop(queue)
        spread, b = queue[0]
        total = values[a] + values[b][::-1]
        turn = np.argsort(-total, kind="stable")
        merges.append((a, b, turn))
        values.append(total[turn])
        heapq.heapreplace(queue, (-int(total[turn[0]] - total[turn[-1]]), len(values) - 1))
    # From the last merge back: where each (sorted) part of a partition ends up.
    places: list = [None] * len(values)
    places[-1] = np.arange(parts)
    for i in range(len(merges) - 1, -1, -1):
        a, b, turn = merges[i]
        into = np.empty(parts, np.int64)
        into[turn] = places[n + i]
        places[a], places[b], places[n + i] = into, into[::-1], None
    final = np.empty((n, parts), np.int64)
    np.put_along_axis(final, order, np.array(places[:n]).reshape(n, parts), 1)
    return final, values[-1]


def _difference(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Divide each run of groups on its own; a chunk is named after its first group."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_GROUPS):
                part = batch.slice(at, CHUNK_GROUPS)
                sums = np.zeros((part.num_rows, shards), np.int64)
                sums[:, 0] = part.column("bytes").to_numpy()
                places, _ = differencing(sums)
                yield pa.record_batch([*part.columns, pa.repeat(part.column("__h1")[0], part.num_rows),
                                       pa.array(places[:, 0].astype(np.int32))],
                                      names=[*part.schema.names, "chunk", "part"])

    return run


def _combine(placed: DataFrame, shards: int) -> DataFrame:
    """The shard of every part of every chunk: ``chunk``, ``part``, ``shard``."""
    level = placed.groupBy("chunk", "part").agg(F.sum("bytes").alias("bytes")).groupBy("chunk").agg(
        F.collect_list(F.struct("part", "bytes")).alias("parts"))
    level = staged(level, "shard-sums")
    steps = []
    left = level.count()
    while left:
        merged = -(-left // MERGE_CHUNKS)
        out = staged(level.withColumn("into", F.pmod(F.xxhash64("chunk"), F.lit(merged)))
                     .groupBy("into").applyInArrow(_merge(shards), "chunk long, into long, places array<int>, "
                                                                   "parts array<struct<part:int,bytes:long>>"),
                     "shard-merges")
        steps.append(out.select("chunk", "into", "places"))
        if merged == 1:
            break
        level = out.filter("parts IS NOT NULL").select(F.col("into").alias("chunk"), "parts")
        left = level.count()
    if not steps:
        return placed.select("chunk", "part", F.col("part").alias("shard"))
    final = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("chunk").alias("into"), F.col("into").alias("next"), F.col("places").alias("then"))
        final = final.join(later, "into").select(
            "chunk", F.col("next").alias("into"), F.transform("places", lambda p: F.get("then", p)).alias("places"))
    return final.select("chunk", F.posexplode("places").alias("part", "shard"))


def _merge(shards: int) -> Callable[[pa.Table], pa.Table]:
    """Combine some chunks; the first row also carries the sums of the result."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        sums = np.zeros((table.num_rows, shards), np.int64)
        for row, parts in zip(sums, table.column("parts").to_pylist()):
            for part in parts:
                row[part["part"]] = part["bytes"]
        places, total = differencing(sums)
        carried = [[{"part": i, "bytes": int(x)} for i, x in enumerate(total)]] + [None] * (len(places) - 1)
        return pa.table({"chunk": table.column("chunk"), "into": table.column("into").cast(pa.int64()),
                         "places": pa.array(places.tolist(), pa.list_(pa.int32())),
                         "parts": pa.array(carried, pa.list_(pa.struct([("part", pa.int32()),
                                                                        ("bytes", pa.int64())])))})

    return run


def _with_slots(rows: DataFrame, placed: DataFrame, shards: int) -> DataFrame:
    """Number the rows of each shard from 0: by sections small enough for one task, after all earlier sections."""
    total = placed.agg(F.sum("n")).first()[0] or 0
    sections = total // (shards * SLOT_ROWS) + 1
    carried = [c for c in rows.columns if c not in ("shard", "size")]
    section = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in carried)), F.lit(sections)).cast("int")
    rows = staged(rows.withColumn("__section", section), "shard-rows")
    counts = rows.groupBy("shard", "__section").agg(F.count("*").alias("__n"))
    before = Window.partitionBy("shard").orderBy("__section").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "__section", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy("shard", "__section").orderBy(*(F.col(f"`{c}`") for c in carried))
    return rows.withColumn("__at", F.row_number().over(within)).join(offsets, ["shard", "__section"]) \
        .withColumn("slot", F.col("__before") + F.col("__at") - 1).drop("__section", "__at", "__before")
