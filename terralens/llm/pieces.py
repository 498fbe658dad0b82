"""Sampled SentencePiece segmentations that decode to the exact text."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralens.llm.blocks import mix, stretch_hashes, text_blocks
from terralens.llm.staging import extended, without

SPACE, BREAK = 0x20, 0x0A
# Lattices take some 200 bytes for each byte of text, so a worker holds those of a small block at a time.
SAMPLE_BYTES = 1 << 18


class Vocabulary:
    """Pieces of a SentencePiece model file as a tree over their UTF-8 bytes.

    ``child[state, byte]`` is the next state or 0; ``piece[state]`` is the piece
    that ends there or -1. No piece may hold a line break, or a space after
    another character.
    """

    def __init__(self, model: bytes, alpha: float):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        texts = [b""] * processor.get_piece_size()
        self.byte_ids = np.zeros(256, np.int32)
        self.weights = np.zeros(len(texts))
        scores = [processor.get_score(i) for i in range(len(texts))]
        ranked = all(s == int(s) for s in scores)
        states: dict[bytes, int] = {b"": 0}
        ends = {}
        for i, score in enumerate(scores):
            name = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.byte_ids[int(name[1:-1], 16)] = i
                texts[i] = bytes([int(name[1:-1], 16)])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                texts[i] = name.replace("\u2581", " ").encode()
                if b"\n" in texts[i] or b" " in texts[i].lstrip(b" "):
                    raise ValueError(f"piece {name!r} spans two words")
                # A vocabulary of merges has ranks for scores; frequency falls with the rank.
                self.weights[i] = math.exp(alpha * (-math.log(i + 1) if ranked else score))
                for n in range(1, len(texts[i]) + 1):
                    states.setdefault(texts[i][:n], len(states))
                ends[states[texts[i]]] = i
        self.weights[self.byte_ids] = self.weights[self.weights > 0].min()
        self.child = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        for text, state in states.items():
            if text:
                self.child[states[text[:-1]], text[-1]] = state
        self.piece = np.full(len(states), -1, np.int32)
        self.piece[list(ends)] = list(ends.values())
        self.longest = max(map(len, states))
        self.sizes = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)


class Lattices(NamedTuple):
    """Forward-filtered lattices of some units of text.

    Every byte position of a unit and its end are nodes; ``last`` is each
    unit's end. The edges into a node follow each other from ``first`` on:
    ``back`` is the node an edge comes from (-1 at the unit's start), ``piece``
    what it spells, and ``share`` the weight of all paths that arrive by it, of
    ``total`` in all.
    """

    last: np.ndarray
    first: np.ndarray
    total: np.ndarray
    back: np.ndarray
    piece: np.ndarray
    share: np.ndarray


def encode_samples(docs: DataFrame, model_path: str, alpha: float = 1.0, seed: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Add a sampled segmentation of every text: ``piece_ids``, and ``lossless`` (whether it decodes to the text).

    Segmentations are drawn with probability proportional to the product of
    their pieces' weights to the power ``alpha``: path weights are summed
    forwards over the lattice of all pieces, then pieces are drawn backwards.
    The random numbers come from ``seed``, the row's id and the place in the
    text, so a row gets the same pieces in every run and on every cluster.

    One space is put before the text, as the vocabulary expects, and taken off
    again in decoding. Characters without a piece, line breaks among them, are
    written as bytes. A null text has null for both columns; an empty text has
    no pieces. Rows without an id use id 0. All rows and columns come back,
    columns of the two names replaced. ``model_path`` is read by the driver.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = docs.select(*without(docs, "piece_ids", "lossless"))
    rows = kept.select("*", F.coalesce(docs[id_col].cast("long"), F.lit(0)).alias("__seed"),
                       docs[text_col].isNull().alias("__null"), F.coalesce(docs[text_col], F.lit("")).alias("__text"))
    return rows.mapInArrow(_sample(model, alpha, seed),
                           extended(kept.schema, "piece_ids array<int>, lossless boolean"))


def decode_pieces(rows: DataFrame, model_path: str, pieces_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """Add the text that each row's pieces spell, replacing a column of that name.

    Undoes ``encode_samples`` for any segmentation: the pieces' bytes are joined
    and the space put before the text is taken off. Null pieces give a null
    text, no pieces an empty one; ids outside the vocabulary end the job, and
    bytes that are not UTF-8 come out as replacement characters.
    """
    with open(model_path, "rb") as file:
        model = rows.sparkSession.sparkContext.broadcast(file.read())
    kept = rows.select(*without(rows, text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model.value, 1.0)
        for batch in batches:
            lists = batch.column("__pieces")
            spelled = [None if p is None else decode(np.array(p, np.int64), vocabulary).tobytes()[1:].decode(errors="replace")
                       for p in lists.to_pylist()]
            yield pa.record_batch([*batch.columns[:-1], pa.array(spelled, pa.string())], names=[*batch.schema.names[:-1], text_col])

    return kept.select("*", rows[pieces_col].alias("__pieces")).mapInArrow(run, extended(kept.schema, f"`{text_col}` string"))


def decode(pieces: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The UTF-8 bytes that pieces spell, the space before each text included."""
    sizes = vocabulary.sizes[pieces]
    ends = np.cumsum(sizes)
    return vocabulary.bytes[np.repeat(vocabulary.starts[pieces] - ends + sizes, sizes) + np.arange(sizes.sum())]


def _sample(model: Broadcast, alpha: float, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        vocabulary = Vocabulary(model.value, alpha)
        for block in text_blocks(batches, "__text", SAMPLE_BYTES):
            data, bounds = _with_spaces(block.data, block.offsets)
            starts = _unit_starts(data, bounds)
            firsts = np.searchsorted(starts, bounds)
            ends = np.append(starts[1:], len(data))
            _, sample, unit = np.unique(stretch_hashes(data, starts, ends), return_index=True, return_inverse=True)
            lattices = filter_forwards(data, starts[sample], ends[sample], vocabulary)
            seeds = mix(block.rows.column("__seed").to_numpy().astype(np.uint64) +
                        np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64)))
            counts = np.diff(firsts)
            places = np.arange(len(starts)) - np.repeat(firsts[:-1], counts)
            pieces, cuts = draw(lattices, unit, mix(np.repeat(seeds, counts) + places.astype(np.uint64)))
            offsets = cuts[firsts]
            spelled = decode(pieces, vocabulary)
            at = np.concatenate([[0], np.cumsum(vocabulary.sizes[pieces])])[offsets]
            same = [np.array_equal(spelled[a:b], data[c:d]) for a, b, c, d in zip(at, at[1:], bounds, bounds[1:])]
            gone = block.rows.column("__null").to_numpy(zero_copy_only=False)
            names = [n for n in block.rows.schema.names if n not in ("__seed", "__null", "__text")]
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32), mask=np.append(gone, False)), pieces)
            yield pa.record_batch([*(block.rows.column(n) for n in names), lists, pa.array(same, mask=gone)],
                                  names=[*names, "piece_ids", "lossless"])

    return run


def _with_spaces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put a space before every text that is not empty."""
    filled = np.diff(offsets) > 0
    return np.insert(data, offsets[:-1][filled], SPACE), offsets + np.concatenate([[0], np.cumsum(filled)])


def _unit_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where lattices fall apart: before spaces that follow a word, and around line breaks."""
    cut = np.zeros(len(data), bool)
    cut[1:] = (data[1:] == SPACE) & (data[:-1] != SPACE) | (data[1:] == BREAK) | (data[:-1] == BREAK)
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


def filter_forwards(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> Lattices:
    """Find all pieces in each unit ``data[start:end]`` and sum the weights of all paths to every position."""
    sizes = ends - starts
    unit = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.arange(len(unit)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    text = data[starts[unit] + offset]
    room = sizes[unit] - offset
    # Nodes are numbered by position first, longest units first, so that one position of all units is one stretch.
    order = np.argsort(-sizes, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    alive = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0) + 1), "right")
    base = np.concatenate([[0], np.cumsum(alive)])
    row = rank[unit]

    # Walk the piece tree from every character at once; edges of one length have different ends.
    whole = text & 0xC0 != 0x80
    at = np.flatnonzero(whole)
    state = np.zeros(len(at), np.int32)
    width = np.select([text < 0x80, text < 0xE0, text < 0xF0], [1, 2, 3], 4)
    found, alone = [], np.ones(len(text), bool)
    for length in range(1, vocabulary.longest + 1):
        state = np.where(room[at] >= length, vocabulary.child[state, text[np.minimum(at + length, len(text)) - 1]], 0)
        left = np.flatnonzero(state)
        at, state = at[left], state[left]
        if not len(at):
            break
        piece = vocabulary.piece[state]
        hit = np.flatnonzero(piece >= 0)
        found.append((length, at[hit], piece[hit]))
        alone[at[hit][width[at[hit]] == length]] = False
    # Characters without a piece of their own can be spelled byte by byte.
    lead = np.flatnonzero(whole)
    spelled = np.flatnonzero(alone[lead[np.cumsum(whole) - 1]]) if len(lead) else lead
    found.append((1, spelled, vocabulary.byte_ids[text[spelled]]))

    degree = np.zeros(base[-1], np.int64)
    into = [base[offset[where] + length] + row[where] for length, where, _ in found]
    for node in into:
        degree[node] += 1
    first = np.cumsum(degree) - degree
    back, pieces = np.empty(degree.sum(), np.int64), np.empty(degree.sum(), np.int32)
    used = first.copy()
    # Longer pieces first: they are likelier, so a later search ends sooner.
    for node, (_, where, piece) in zip(reversed(into), reversed(found)):
        slot = used[node]
        back[slot], pieces[slot] = base[offset[where]] + row[where], piece
        used[node] = slot + 1

    mass, total = np.zeros(base[-1]), np.zeros(base[-1])
    mass[:len(sizes)] = 1
    share = vocabulary.weights[pieces]
    edges = np.append(first, len(back))
    for step in range(1, len(alive)):
        low, high = base[step], base[step + 1]
        stretch = slice(edges[low], edges[high])
        share[stretch] *= mass[back[stretch]]
        reached = low + np.flatnonzero(degree[low:high])
        if len(reached):
            mass[reached] = np.add.reduceat(share[stretch], first[reached] - edges[low])
        total[low:high] = mass[low:high]
        # Only ratios among positions within reach of one piece matter.
        faint = np.flatnonzero((mass[low:high] < 1e-30) & (mass[low:high] > 0))
        for i in range(min(vocabulary.longest, step) if len(faint) else 0):
            mass[base[step - i] + faint] *= 1e30
    return Lattices(base[sizes] + rank, first, total, np.where(back < len(sizes), -1, back), pieces, share)


def draw(lattices: Lattices, units: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sample every unit backwards from its end, all at once.

    Returns the pieces in order, and where those of each unit begin and end.
    """
    sizes = np.zeros(len(units), np.int64)
    ends = np.append(lattices.first[1:], len(lattices.back)) - 1
    active, node, steps = np.arange(len(units)), lattices.last[units], []
    while len(active):
        seeds = mix(seeds + np.uint64(0x94D049BB133111EB))
        goal = (seeds >> np.uint64(11)) * 2.0 ** -53 * lattices.total[node]
        edge = lattices.first[node]
        wrong = np.flatnonzero((lattices.share[edge] <= goal) & (edge < ends[node]))
        while len(wrong):
            goal[wrong] -= lattices.share[edge[wrong]]
            edge[wrong] += 1
            # Rounding must not lead past a node's last edge.
            wrong = wrong[(lattices.share[edge[wrong]] <= goal[wrong]) & (edge[wrong] < ends[node[wrong]])]
        steps.append((active, lattices.piece[edge]))
        sizes[active] += 1
        earlier = lattices.back[edge]
        more = np.flatnonzero(earlier >= 0)
        active, node, seeds = active[more], earlier[more], seeds[more]
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    pieces = np.empty(cuts[-1], np.int32)
    for i, (who, what) in enumerate(steps):
        pieces[cuts[who + 1] - 1 - i] = what
    return pieces, cuts
