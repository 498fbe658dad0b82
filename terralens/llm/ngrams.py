"""Language-model scores from n-gram counts held in a log-frequency Bloom filter."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralens.llm.blocks import Block, mix, text_blocks, words_of
from terralens.llm.staging import Shared, numbered_texts, staged

# Probes for each stored level, and filter bits for each: together they leave one false level in about 16.
PROBES = 4
BITS_PER_ENTRY = 5.8
# The filter is built in segments, each by one task; an n-gram has all its bits in one of them.
SEGMENT_BITS = 1 << 20
# Segments that one task holds when n-grams are sent to the filter: 4 MB, and as many tasks as the filter needs.
SLICE_SEGMENTS = 32
PAIR = np.uint64(0x9FB21C651E98DF25)
LEVEL = 0xA0761D6478BD642F
END = np.uint64(0x452821E638D01377)
# Tokens whose hashes are counted together before they leave a task.
COUNTED_TOGETHER = 1 << 21


class CountFilter(NamedTuple):
    """Quantised counts: an n-gram counted c times is stored at levels 1 to ``1 + floor(log(c) / log(base))``.

    ``bits`` is one slice of the filter, from segment ``first`` on (none, if it
    is looked up elsewhere); the whole filter has ``segments``.
    """

    bits: np.ndarray
    base: float
    levels: int
    first: int
    segments: int

    @property
    def end(self) -> int:
        """The segment after this slice."""
        return self.first + len(self.bits) * 8 // SEGMENT_BITS


class Model(NamedTuple):
    """What workers need to score: the filter, the frequent tokens' exact counts, and corpus totals."""

    filter: CountFilter
    frequent: np.ndarray
    frequent_counts: np.ndarray
    tokens: int
    types: int


def score_texts(docs: DataFrame, training: DataFrame, pair_weight: float = 0.3, smoothing: float = 0.1, base: float = 1.5,
                max_filter_bytes: int = 64 << 20, max_frequent: int = 1 << 20, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probability of every document under a model of word pairs counted in ``training``.

    Tokens are the words, with A-Z lower-cased, and one end per document; a
    null or empty text is one end. Returns ``doc_id``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` and ``score``.
    Rows without an id are left out; repeated rows are scored each time.

    ``base_score`` adds log10((c + smoothing) / (N + smoothing (V + 1))) over
    tokens with exact counts: frequent tokens' counts are sent to the workers,
    at most ``max_frequent`` of them, and the others are joined by key.

    ``score`` reads all counts from a log-frequency Bloom filter. A token after
    another has probability w * c(pair) / c(first) + (1 - w) * p(token), where w
    is ``pair_weight`` and p the smoothed single-token probability; after a
    token that training lacks, w is 0. All single tokens and all pairs are
    stored, so the filter grows with the corpus. A filter of at most
    ``max_filter_bytes`` is sent to the workers. A larger one stays where it was
    filled, in small slices, and the texts' distinct n-grams are sent to it
    instead. Either way the texts are read once, and the scores are the same.
    """
    counts = staged(_counts(numbered_texts(training, id_col, text_col)), "ngram-counts")
    single = counts.filter("size = 1")
    tokens, types = single.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known, known_counts, rarest = _frequent(single, max_frequent)
    rows = numbered_texts(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    table = _layout(counts, base)
    if table.segments * SEGMENT_BITS <= max_filter_bytes * 8:
        table = _gathered(counts, table, 0, table.segments)
    else:
        rows = _with_levels(rows, counts, table, min(SLICE_SEGMENTS, max(1, max_filter_bytes * 8 // SEGMENT_BITS)))
    shared = Shared(docs.sparkSession, Model(table, known, known_counts, tokens, types))
    scored = staged(rows.mapInArrow(_scores(shared, pair_weight, smoothing),
                                    "doc_id long, row long, n_tokens long, n_known long, base_score double, "
                                    "score double, rare array<struct<hash:long,times:int>>"), "scores")
    shared.unpersist()
    unseen = tokens + smoothing * (types + 1)
    rare = scored.select("row", F.explode("rare").alias("t")).select("row", "t.hash", "t.times")
    rare = rare.join(single.filter(F.col("n") < rarest).select("hash", "n"), "hash", "left")
    sums = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + smoothing) / unseen)).alias("more"))
    return scored.drop("rare").join(sums, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")


def tokens_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each document's words, and each document's range of tokens."""
    words = words_of(block)
    return np.insert(words.hashes, words.offsets[1:], END), words.offsets + np.arange(len(words.offsets))


def pairs_of(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before; a document's first token follows an end."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[offsets[:-1]] = END
    return mix(before * PAIR + tokens)


def _counts(texts: DataFrame) -> DataFrame:
    """Occurrences of every token and every pair: ``hash``, ``size`` (1 or 2), ``n``."""
    partial = texts.mapInArrow(_count_hashes, "hash long, size int, n long")
    return partial.groupBy("hash", "size").agg(F.sum("n").alias("n"))


def _count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: tuple[list, list] = ([], [])

    def drained():
        for size, parts in enumerate(held, 1):
            if parts:
                hashes, n = np.unique(np.concatenate(parts), return_counts=True)
                parts.clear()
                yield pa.record_batch({"hash": hashes.view(np.int64), "size": np.full(len(n), size, np.int32), "n": n})

    for block in text_blocks(batches):
        tokens, offsets = tokens_of(block)
        held[0].append(tokens)
        held[1].append(pairs_of(tokens, offsets))
        if sum(map(len, held[0])) >= COUNTED_TOGETHER:
            yield from drained()
    yield from drained()


def _levels(n, base: float):
    """The highest level of a count, as a column or an array."""
    if isinstance(n, np.ndarray):
        return 1 + np.floor(np.log(n) / np.log(base) + 1e-9).astype(np.int64)
    return (F.floor(F.log(n) / F.lit(float(np.log(base))) + F.lit(1e-9)) + 1).cast("int")


def _frequent(single: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes (sorted) and counts of all tokens from some count on, at most ``most`` of them, and that count."""
    steps = single.groupBy(F.floor(F.log2("n") * 16).alias("step")).agg(F.count("*").alias("types"),
                                                                        F.min("n").alias("least"))
    total, rarest = 0, 1 << 62
    for row in steps.orderBy(F.desc("step")).toLocalIterator():
        total += row["types"]
        if total > most:
            break
        rarest = row["least"]
    table = single.filter(F.col("n") >= rarest).select("hash", "n").toArrow()
    hashes, n = table.column("hash").to_numpy().view(np.uint64), table.column("n").to_numpy()
    order = np.argsort(hashes)
    return hashes[order], n[order], rarest


def _layout(counts: DataFrame, base: float) -> CountFilter:
    """The filter for these counts, still without any bits."""
    level = _levels(F.col("n"), base)
    entries, levels = counts.agg(F.coalesce(F.sum(level.cast("long")), F.lit(0)), F.coalesce(F.max(level), F.lit(0))).first()
    return CountFilter(np.zeros(0, np.uint8), base, levels, 0, int(entries * BITS_PER_ENTRY) // SEGMENT_BITS + 1)


def _filled(counts: DataFrame, table: CountFilter, first: int, end: int) -> DataFrame:
    """The bits of the segments from ``first`` to before ``end`` that hold anything, each filled by one task."""
    rows = counts.select("hash", _levels(F.col("n"), table.base).alias("level"),
                         F.pmod("hash", F.lit(table.segments)).cast("int").alias("segment"))
    return rows.filter(F.col("segment").between(first, end - 1)).repartition(max(1, (end - first) // 8), "segment") \
        .mapInArrow(_fill, "segment int, bits binary")


def count_filters(counts: DataFrame, base: float, max_bytes: int) -> Iterator[CountFilter]:
    """Store each n-gram at all levels up to its own, and give the filter in slices of at most ``max_bytes``.

    A slice holds one segment at least.
    """
    table = _layout(counts, base)
    size = max(1, max_bytes * 8 // SEGMENT_BITS)
    for first in range(0, table.segments, size):
        yield _gathered(counts, table, first, min(first + size, table.segments))


def _gathered(counts: DataFrame, table: CountFilter, first: int, end: int) -> CountFilter:
    """The slice of the filter from segment ``first`` to before ``end``, brought to the driver."""
    bits = np.zeros((end - first, SEGMENT_BITS // 8), np.uint8)
    for row in _filled(counts, table, first, end).toLocalIterator():
        bits[row["segment"] - first] |= np.frombuffer(row["bits"], np.uint8)
    return table._replace(bits=bits.ravel(), first=first)


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, np.ndarray] = {}
    for batch in batches:
        hashes = batch.column("hash").to_numpy().view(np.uint64)
        level, segment = batch.column("level").to_numpy(), batch.column("segment").to_numpy()
        for number in np.unique(segment).tolist():
            bits = held.setdefault(number, np.zeros(SEGMENT_BITS, bool))
            own, top = hashes[segment == number], level[segment == number]
            for at in range(1, top.max() + 1):
                own, top = own[top >= at], top[top >= at]
                for place in _places(own, at):
                    bits[place] = True
    yield pa.record_batch({"segment": pa.array(list(held), pa.int32()),
                           "bits": pa.array([np.packbits(b, bitorder="little").tobytes() for b in held.values()],
                                            pa.binary())})


def _places(hashes: np.ndarray, level: int) -> Iterator[np.ndarray]:
    """Bits within the segment that mark the n-grams at a level."""
    h = mix(hashes + np.uint64(level * LEVEL % (1 << 64)))
    step = (h >> np.uint64(40)) | np.uint64(1)
    for i in range(PROBES):
        yield ((h + np.uint64(i) * step) & np.uint64(SEGMENT_BITS - 1)).astype(np.int64)


def stored_levels(table: CountFilter, hashes: np.ndarray) -> np.ndarray:
    """Levels of n-grams: probe level after level until one is missing. Those of other slices have level 0."""
    segment = np.mod(hashes.view(np.int64), table.segments)
    level = np.zeros(len(hashes), np.uint8)
    active = np.flatnonzero((segment >= table.first) & (segment < table.end))
    starts = (segment - table.first) * SEGMENT_BITS
    for at in range(1, table.levels + 1):
        held = np.ones(len(active), bool)
        for place in _places(hashes[active], at):
            place += starts[active]
            held &= (table.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
        active = active[held]
        if not len(active):
            break
        level[active] = at
    return level


def expected_counts(table: CountFilter) -> np.ndarray:
    """For each level from 0 on, the middle of the counts it stands for."""
    low = np.ceil(table.base ** np.arange(table.levels + 1) - 1e-9)
    return np.concatenate([[0], (low[:-1] + np.maximum(low[:-1], low[1:] - 1)) / 2])


def _known_levels(table: CountFilter, block: Block, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Levels of every token and of its pair with the one before, unless the rows bring them along."""
    if "levels" in block.rows.schema.names:
        return np.frombuffer(b"".join(block.rows.column("levels").to_pylist()), np.uint8).reshape(-1, 2)
    levels = np.empty((len(tokens), 2), np.uint8)
    for column, grams in enumerate((tokens, pairs_of(tokens, offsets))):
        kinds, which = np.unique(grams, return_inverse=True)
        levels[:, column] = stored_levels(table, kinds)[which]
    return levels


def _with_levels(texts: DataFrame, counts: DataFrame, table: CountFilter, size: int) -> DataFrame:
    """Add to every text the ``levels`` of its tokens and pairs, two bytes a token, from a filter too large to send.

    Texts are taken in blocks. A block's distinct n-grams go to the tasks that
    hold the filter, ``size`` segments at a time, and one byte comes back for each.
    """
    blocks = staged(texts.mapInArrow(_packed, "block long, docs array<struct<doc_id:long,text:string,row:long>>"), "text-blocks")
    held = _filled(counts, table, 0, table.segments).select(
        F.floor(F.col("segment") / size).cast("int").alias("slice"), F.lit(False).alias("asks"),
        F.col("segment").cast("long").alias("place"), F.col("bits").alias("data"))
    questions = blocks.mapInArrow(_questions(table.segments, size), "slice int, asks boolean, place long, data binary")
    told = held.union(questions).repartition(-(-table.segments // size), "slice").sortWithinPartitions("slice", "asks") \
        .mapInArrow(_answers(table, size), "block long, slice int, levels binary") \
        .groupBy("block").agg(F.collect_list(F.struct("slice", "levels")).alias("told"))
    return blocks.join(told, "block").mapInArrow(_noted(table.segments, size), "doc_id long, text string, row long, levels binary")


def _distinct_grams(block: Block, segments: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct n-grams by slice of the filter, where each slice's begin, the slices, and each token's two n-grams."""
    tokens, offsets = tokens_of(block)
    grams, which = np.unique(np.column_stack([tokens, pairs_of(tokens, offsets)]), return_inverse=True)
    owner = np.mod(grams.view(np.int64), segments) // size
    order = np.argsort(owner, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    slices, starts = np.unique(owner[order], return_index=True)
    return grams[order], starts, slices, place[which.reshape(-1, 2)]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the documents of each block, named by its first row."""
    for block in text_blocks(batches):
        docs = block.rows.select(["doc_id", "text", "row"]).to_struct_array()
        yield pa.record_batch({"block": block.rows.column("row").slice(0, 1),
                               "docs": pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs)})


def _unpacked(batch: pa.RecordBatch, at: int) -> Block:
    """A block again as it was packed, with the texts together however long they are."""
    docs = pa.RecordBatch.from_struct_array(batch.column("docs").slice(at, 1).flatten())
    return next(text_blocks([docs], size=1 << 62))


def _questions(segments: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each block, one row of distinct n-grams for every slice of the filter that they fall into."""

    def run(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                grams, starts, slices, _ = _distinct_grams(_unpacked(batch, at), segments, size)
                yield pa.record_batch({"slice": slices.astype(np.int32), "asks": np.ones(len(slices), bool),
                                       "place": np.full(len(slices), batch.column("block")[at].as_py()),
                                       "data": pa.array([part.tobytes() for part in np.split(grams, starts[1:])], pa.binary())})

    return run


def _answers(table: CountFilter, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Levels of the n-grams asked for; the segments of a slice arrive before the questions to it."""

    def run(batches):
        part, held = None, table
        for batch in batches:
            out, sent = [], batch.column("data")
            for at, (number, asks, place) in enumerate(zip(*(column.to_pylist() for column in batch.columns[:3]))):
                data = sent[at].as_buffer()  # where it arrived: a batch of questions is large
                if number != part:
                    part, bits = number, np.zeros((size, SEGMENT_BITS // 8), np.uint8)
                    held = table._replace(bits=bits.reshape(-1), first=number * size)
                if asks:
                    out.append((place, number, stored_levels(held, np.frombuffer(data, np.uint64)).tobytes()))
                else:
                    bits[place - held.first] = np.frombuffer(data, np.uint8)
            columns = list(zip(*out)) or [()] * 3
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.binary()))],
                                  names=["block", "slice", "levels"])

    return run


def _noted(segments: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The documents of each block with the levels that came back for it."""

    def run(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                block = _unpacked(batch, at)
                told = sorted(batch.column("told")[at].as_py(), key=lambda part: part["slice"])
                known = np.frombuffer(b"".join(part["levels"] for part in told), np.uint8)
                levels = known[_distinct_grams(block, segments, size)[3]]
                _, offsets = tokens_of(block)
                noted = [levels[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
                yield block.rows.append_column("levels", pa.array(noted, pa.binary()))

    return run


def _scores(shared: Shared, pair_weight: float,
            smoothing: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        model = shared.value
        total = model.tokens + smoothing * (model.types + 1)
        middle = expected_counts(model.filter)
        for block in text_blocks(batches):
            tokens, offsets = tokens_of(block)
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            held, together = middle[_known_levels(model.filter, block, tokens, offsets)].T
            # A document's first token follows an end, which is also its last token.
            before = np.empty_like(held)
            before[1:] = held[:-1]
            before[offsets[:-1]] = held[offsets[1:] - 1]
            weight = np.where(before > 0, pair_weight, 0)
            score = np.log10(weight * np.minimum(together, before) / np.maximum(before, 1)
                             + (1 - weight) * (held + smoothing) / total)

            kinds, which = np.unique(tokens, return_inverse=True)
            at = np.minimum(np.searchsorted(model.frequent, kinds), max(0, len(model.frequent) - 1))
            frequent = model.frequent[at] == kinds if len(model.frequent) else np.zeros(len(kinds), bool)
            exact = np.where(frequent, model.frequent_counts[at] if len(model.frequent) else 0, 0)
            base = np.where(frequent, np.log10((exact + smoothing) / total), 0.0)
            n = len(offsets) - 1
            sums = [np.bincount(owner, w, n) for w in (frequent[which], base[which], score)]
            yield pa.record_batch({
                "doc_id": block.rows.column("doc_id"), "row": block.rows.column("row"),
                "n_tokens": np.diff(offsets), "n_known": sums[0].astype(np.int64), "base_score": sums[1],
                "score": sums[2], "rare": _rare(kinds, which, frequent, owner, n)})

    return run


def _rare(kinds: np.ndarray, which: np.ndarray, frequent: np.ndarray, owner: np.ndarray, docs: int) -> pa.Array:
    """For each document, its tokens that are not frequent and how often it has them."""
    rare = np.flatnonzero(~frequent[which])
    keys, times = np.unique(owner[rare] * len(kinds) + which[rare], return_counts=True)
    ends = np.concatenate([[0], np.cumsum(np.bincount(keys // max(1, len(kinds)), minlength=docs))])
    values = pa.StructArray.from_arrays([pa.array(kinds[keys % max(1, len(kinds))].view(np.int64)),
                                         pa.array(times.astype(np.int32))], ["hash", "times"])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
