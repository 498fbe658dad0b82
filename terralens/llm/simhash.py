"""Near-duplicate documents by SimHash fingerprints and chained segments."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terralens.llm.blocks import text_blocks
from terralens.llm.graph import connected_components
from terralens.llm.staging import numbered_texts, staged

BITS = 64
# Fingerprints per bucket up to which members are compared pair by pair.
BUCKET_LIMIT = 256


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4, bucket_limit: int = BUCKET_LIMIT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints link at ``max_distance`` or fewer differing bits.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest id reachable over links, itself included. A null, empty or blank
    text has fingerprint zero and links like any other; a text of fewer words
    than ``shingle`` is one shingle. Rows without an id are left out; repeated
    rows come back as often as they occur.

    Equal fingerprints are one node of the link graph, so exact copies never
    form pairs, however many there are.
    """
    prints = staged(numbered_texts(docs, id_col, text_col).mapInArrow(
        _fingerprints(shingle), "doc_id long, fingerprint long"), "fingerprints")
    classes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    parts = connected_components(linked_classes(classes, max_distance, bucket_limit))
    named = classes.join(parts, classes["first_id"] == parts["id"], "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_hex(fingerprint: Column) -> Column:
    """The 16 lower-case hexadecimal digits of a fingerprint."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _fingerprints(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A bit is set if it is set in more than half of the XXH64 hashes (seed 42) of all shingles."""

    def run(batches):
        hashed = xxhash.xxh64_intdigest
        for block in text_blocks(batches):
            raw, out = block.data.tobytes().lower(), []
            for begin, end in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
                words = raw[begin:end].split()
                if not words:
                    out.append(0)
                    continue
                text = b" ".join(words)
                gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
                starts = [0, *(gaps + 1).tolist()]
                ends = [*gaps.tolist(), len(text)][shingle - 1:] or [len(text)]
                hashes = np.array([hashed(text[a:b], 42) for a, b in zip(starts, ends)], "<u8")
                ones = _bit_counts(hashes)
                out.append(int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0]))
            yield pa.record_batch({"doc_id": block.rows.column("doc_id"), "fingerprint": pa.array(out, pa.int64())})

    return run


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes set each bit, lowest bit first. Runs of 255 rows are added in single bytes."""
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
    whole = len(bits) // 255 * 255
    ones = bits[whole:].sum(axis=0, dtype=np.int64)
    if whole:
        ones += np.add.reduce(bits[:whole].reshape(-1, 255, BITS), axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return ones


def linked_classes(classes: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT,
                   key_segments: int | None = None) -> DataFrame:
    """Links between distinct fingerprints at most ``max_distance`` bits apart: columns ``a`` and ``b`` of first ids.

    The bits form a ring of ``max_distance + 1`` segments. Of two fingerprints
    within the distance, some segment starts a chain in which, for every
    length, the differences so far stay within that length's share of the
    distance: none in the first segment, at most one in the first two, and so
    on. The join key is the first ``key_segments`` segments of a chain, looked
    up with all differences that their shares allow; the longer chains are
    checked on the joined rows before the whole distance. Two segments serve up
    to some 10^9 fingerprints; by default a larger table has keys of three,
    so that unrelated fingerprints rarely share one.

    A key with more than ``bucket_limit`` fingerprints is therefore a large
    group of near copies. It is not compared pair by pair: ``_links_by_midpoint``
    links all fingerprints that meet in it. Every group stays connected exactly;
    only links inside such a group may be left out, as they follow from others.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be 0 to 7")
    depth = key_segments or key_length(classes.count(), max_distance)
    keyed = classes.mapInArrow(_chain_keys(max_distance, depth), "key long, member boolean, fingerprint long, first_id long")
    members = keyed.filter("member").drop("member")
    probes = keyed.filter("NOT member").select("key", F.col("fingerprint").alias("other"),
                                               F.col("first_id").alias("other_id"))
    crowded = staged(members.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > bucket_limit)
                     .select("key"), "crowded-keys")
    # Spark takes the keys to be as small as the fingerprints they are made from, and would broadcast them all.
    pairs = members.join(crowded, "key", "left_anti").join(probes.hint("merge"), "key") \
        .filter(_within_budgets(F.col("fingerprint"), F.col("other"), F.shiftright("key", 56), max_distance, depth)) \
        .select(F.col("first_id").alias("a"), F.col("other_id").alias("b"))
    met = keyed.join(crowded, "key", "left_semi").select("fingerprint", "first_id").distinct()
    return pairs.union(_links_by_midpoint(met, max_distance))


def segments(max_distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment: more segments than bits may differ, and three at least."""
    n = max(3, max_distance + 1)
    cuts = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def key_length(fingerprints: int, max_distance: int) -> int:
    """Segments of a join key: two, or three where a random fingerprint would share two with 16 others on average.

    With three segments that holds up to some 10^12 fingerprints; a fourth would need thousands of lookups for each.
    """
    ring = segments(max_distance)
    return 3 if len(ring) > 3 and fingerprints >> 2 * ring[0][1] >= 16 else 2


def _allowed(max_distance: int, length: int) -> int:
    """How many bits may differ in the first ``length`` segments of a chain."""
    return length * max_distance // len(segments(max_distance))


def _key_differences(widths: list[int], max_distance: int) -> list[int]:
    """All differences of two keys that keep to the share of each of their chains; the first segment has the highest bits."""
    found = [0]
    for length, width in enumerate(widths, 1):
        found = [d << width | sum(1 << b for b in bits) for d in found
                 for n in range(_allowed(max_distance, length) - d.bit_count() + 1) for bits in combinations(range(width), n)]
    return found


def _chain_keys(max_distance: int, depth: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each chain start, the key a fingerprint is found under and the keys it looks up.

    Of two fingerprints whose keys differ, the one without the lowest differing
    bit looks up the other, so each pair meets once per chain.
    """
    ring = segments(max_distance)
    chains = [(ring + ring)[i:i + depth] for i in range(len(ring))]
    differences = [_key_differences([w for _, w in chain], max_distance) for chain in chains]

    def run(batches):
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            rows = np.arange(len(prints))
            for i, chain in enumerate(chains):
                own = np.zeros(len(prints), np.uint64)
                for at, width in chain:
                    own = own << np.uint64(width) | (prints >> np.uint64(at)) & np.uint64((1 << width) - 1)
                start = np.uint64(i << 56)
                keys, who = [start | own], [rows]
                for difference in differences[i]:
                    asking = np.flatnonzero(own & np.uint64(difference & -difference) == 0)
                    keys.append((start | own ^ np.uint64(difference))[asking])
                    who.append(asking)
                who = np.concatenate(who)
                yield pa.record_batch({"key": np.concatenate(keys).view(np.int64),
                                       "member": np.arange(len(who)) < len(rows),
                                       "fingerprint": prints.view(np.int64)[who],
                                       "first_id": batch.column("first_id").to_numpy()[who]})

    return run


def _within_budgets(a: Column, b: Column, start: Column, max_distance: int, depth: int) -> Column:
    """Chain of every length from segment ``start`` within its share of the distance, then the whole distance.

    Fingerprints that agree on all ``depth`` key segments look each other up;
    the smaller one keeps the pair.
    """
    ring = segments(max_distance)
    differing = [F.bit_count(a.bitwiseXOR(b).bitwiseAND(F.lit(_signed(((1 << w) - 1) << at)))) for at, w in ring]
    chains = F.lit(False)
    for i in range(len(ring)):
        so_far, held = F.lit(0), start == i
        for length in range(1, len(ring)):
            so_far = so_far + differing[(i + length - 1) % len(ring)]
            if length > depth:
                held = held & (so_far <= _allowed(max_distance, length))
            if length == depth:
                held = held & ((so_far > 0) | (a < b))
        chains = chains | held
    return chains & (F.bit_count(a.bitwiseXOR(b)) <= max_distance)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _links_by_midpoint(classes: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints of crowded keys without comparing pairs.

    Two fingerprints are within the distance exactly if some 64-bit value lies
    within half the distance of both (the larger half, for one of them, if the
    distance is odd). Everything that meets at a value is linked to the
    smallest id there, so rows grow with the fingerprints, not with their pairs.
    """
    near, far = max_distance // 2, max_distance - max_distance // 2
    spots = classes.mapInArrow(_ball(near, far), "spot long, inner boolean, first_id long")
    # With an odd distance two outer rows prove nothing: links run between an inner row and the others.
    hubs = spots.filter("inner").groupBy("spot").agg(F.min("first_id").alias("hub"), F.count("*").alias("n"))
    if near == far:
        hubs = hubs.filter("n > 1")
    return spots.join(hubs.hint("merge"), "spot").filter("first_id <> hub").select(
        F.col("first_id").alias("a"), F.col("hub").alias("b")).distinct()


def _ball(near: int, far: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    masks, inner = [0], 1
    layer = {0}
    for radius in range(1, far + 1):
        layer = {m ^ (1 << b) for m in layer for b in range(BITS) if not m >> b & 1}
        masks += sorted(layer)
        inner = len(masks) if radius <= near else inner
    flips = np.array(masks, np.uint64)

    def run(batches):
        for batch in batches:
            prints, ids = batch.column("fingerprint").to_numpy().view(np.uint64), batch.column("first_id").to_numpy()
            for at in range(0, len(prints), 256):
                spots = (prints[at:at + 256, None] ^ flips).view(np.int64)
                yield pa.record_batch({"spot": spots.ravel(),
                                       "inner": np.tile(np.arange(len(flips)) < inner, len(spots)),
                                       "first_id": np.repeat(ids[at:at + 256], len(flips))})

    return run
