"""Document quality from a conditional random field over lines."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralens.llm.blocks import Block, stretch_hashes, text_blocks, words_of
from terralens.llm.staging import extended, without

# Classes of bytes whose shares describe a line; every other byte is in class 0.
BYTE_CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b".",
                b",;:", b"!?", b"|", b"#$%&*@^~_=+<>", b"'\"`()-/", b"{}[]\\", bytes(range(0xC0, 0x100)))
CLASS_OF = np.zeros(256, np.uint8)
for _i, _members in enumerate(BYTE_CLASSES, 1):
    CLASS_OF[list(_members)] = _i
N_CLASSES = len(BYTE_CLASSES) + 1
N_FEATURES = N_CLASSES + 5
# Training advances line by line, so a longer document is split into chains of so many lines.
CHAIN = 1000


class LineModel(NamedTuple):
    """Weights of a two-state linear chain; state 1 is a good line.

    ``emission`` scores state 1 against state 0 from a line's own features and
    those of the lines before and after it; ``transition[i, j]`` scores state j
    after state i. ``mean`` and ``scale`` standardise the features.
    """

    mean: np.ndarray
    scale: np.ndarray
    emission: np.ndarray
    transition: np.ndarray


def score_quality(docs: DataFrame, model: LineModel, text_col: str = "text") -> DataFrame:
    """Add ``quality_score``, 0 to 1: how likely the document is of good quality.

    Every line gets the probability of being good by forward-backward over the
    whole text; the score is their mean, weighted by line length. A null or
    empty text is one empty line and is scored as such. All rows and columns
    come back, a column named ``quality_score`` replaced.
    """
    rows = docs.select(*without(docs, "quality_score"), F.coalesce(docs[text_col], F.lit("")).alias("__scored_text"))
    kept = docs.select(*without(docs, "quality_score"))
    return rows.mapInArrow(_scores(model), extended(kept.schema, "quality_score double"))


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = 4000, max_lines: int = 400_000,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> LineModel:
    """Train the line model on documents labelled 1 (good) or 0.

    A document's label stands for each of its lines. Training uses the
    ``max_docs`` labelled documents with the smallest hash of their id, and of
    their lines the first ``max_lines`` in that order, so the driver holds a
    bounded number of small feature rows. Documents of any length take part;
    very long ones are trained on as several chains. Null labels are ignored.
    With no labelled document every score is 0.5.
    """
    sample = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("__id"),
                                                               F.col(label_col).cast("int").alias("label"))
    sample = sample.withColumn("place", F.xxhash64("__id")).orderBy("place", "__id").limit(max_docs)
    texts = docs.select(F.col(id_col).alias("__id"), F.coalesce(text_col, F.lit("")).alias("__scored_text"))
    labelled = texts.join(F.broadcast(sample), "__id")
    sizes = labelled.groupBy("place").agg(F.sum(F.regexp_count("__scored_text", F.lit("\n")) + 1).alias("lines"))
    total, last, left = 0, None, 0
    for row in sizes.orderBy("place").collect():
        if total >= max_lines:
            break
        total, last, left = total + row["lines"], row["place"], max_lines - total
    chosen = labelled.filter(F.col("place") <= F.lit(last).cast("long")).select("label", "__scored_text", "__id", "place")
    rows = chosen.mapInArrow(_training_rows, "id long, place long, start long, label int, lines binary") \
        .filter((F.col("place") < F.lit(last).cast("long")) | (F.col("start") < left)).orderBy("id", "lines").collect()
    docs_lines = [np.frombuffer(r["lines"], np.float32).reshape(-1, N_FEATURES).astype(np.float64) for r in rows]
    return _train(docs_lines, np.array([r["label"] for r in rows]))


def line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of a block, each document's range of lines, and the lines' weights.

    Features: the share of each byte class, the logarithm of the length, the
    mean word length, whether the line is empty, whether its exact text occurs
    earlier in the document, and the share of words that repeat the word before.
    """
    data, bounds = block.data, block.offsets
    breaks = np.flatnonzero(data == 10)
    ends = np.sort(np.concatenate([breaks, bounds[1:]]), kind="stable")
    firsts = np.searchsorted(breaks, bounds) + np.arange(len(bounds))
    starts = np.empty_like(ends)
    starts[1:] = ends[:-1] + 1
    starts[firsts[:-1]] = bounds[:-1]
    sizes = ends - starts
    line_of = np.repeat(np.arange(len(ends)), np.diff(np.append(starts, len(data))))
    counts = np.bincount(line_of * N_CLASSES + CLASS_OF[data], minlength=len(ends) * N_CLASSES)
    counts = counts.reshape(-1, N_CLASSES).astype(np.float64)
    counts[:, 0] = np.maximum(0, sizes - counts[:, 1:].sum(axis=1))
    length = np.maximum(sizes, 1)[:, None]
    blanks = counts[:, 4]
    keys = stretch_hashes(data, starts, ends) ^ (np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
                                                 .astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    repeated = np.ones(len(ends))
    repeated[np.unique(keys, return_index=True)[1]] = 0
    words = words_of(block)
    echoes = words.starts[1:][words.hashes[1:] == words.hashes[:-1]]
    stutter = np.bincount(np.searchsorted(starts, echoes, "right") - 1, minlength=len(ends)) / (blanks + 1)
    more = [np.log1p(sizes), np.log((sizes + 1) / (blanks + 1)), sizes == 0, repeated, stutter]
    return np.column_stack([counts / length, *more]), firsts, sizes + 1.0


def _with_neighbours(lines: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines around it; nothing crosses a document's ends."""
    before, after = np.zeros_like(lines), np.zeros_like(lines)
    before[1:], after[:-1] = lines[:-1], lines[1:]
    before[firsts[:-1]] = 0
    after[firsts[1:] - 1] = 0
    return np.column_stack([np.ones(len(lines)), lines, before, after])


def _chains(firsts: np.ndarray) -> list[np.ndarray]:
    """For each position in a document, the rows of all lines there, longest documents first."""
    sizes = np.diff(firsts)
    order = np.argsort(-sizes, kind="stable")
    alive = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), "right")
    return [firsts[order[:n]] + t for t, n in enumerate(alive)]


def forward_backward(gain: np.ndarray, transition: np.ndarray,
                     chains: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, float]:
    """Marginals of state 1, summed pair marginals, and the log-partition sum of all documents.

    ``gain`` is each line's score for state 1 over state 0. All documents
    advance together, one line at a time.
    """
    emit = np.exp(np.column_stack([np.minimum(-gain, 0), np.minimum(gain, 0)]))
    total = np.maximum(gain, 0).sum()
    step = np.exp(transition)
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    norms = np.empty(len(emit))
    for t, rows in enumerate(chains):
        now = emit[rows] if not t else (ahead[chains[t - 1][:len(rows)]] @ step) * emit[rows]
        norms[rows] = now.sum(axis=1)
        ahead[rows] = now / norms[rows][:, None]
    pairs = np.zeros((2, 2))
    for t in range(len(chains) - 1, 0, -1):
        rows, earlier = chains[t], chains[t - 1][:len(chains[t])]
        after = behind[rows] * emit[rows] / norms[rows][:, None]
        behind[earlier] = after @ step.T
        pairs += (ahead[earlier].T @ after) * step
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), pairs, total + np.log(norms).sum()


def _train(docs: list[np.ndarray], labels: np.ndarray, rounds: int = 200, decay: float = 1e-3) -> LineModel:
    """Maximise the conditional likelihood of the labels by Adam steps over all documents."""
    if not docs:
        return LineModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(1 + 3 * N_FEATURES), np.zeros((2, 2)))
    lines = np.concatenate(docs)
    firsts = np.concatenate([[0], np.cumsum([len(d) for d in docs])])
    mean, scale = lines.mean(axis=0), lines.std(axis=0) + 1e-3
    inputs, chains = _with_neighbours((lines - mean) / scale, firsts), _chains(firsts)
    truth = np.repeat(labels, np.diff(firsts)).astype(float)
    seen = np.diag([(np.diff(firsts) - 1)[labels == k].sum() for k in (0, 1)]).astype(float)
    weights = np.zeros(inputs.shape[1] + 4)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for i in range(1, rounds + 1):
        good, pairs, _ = forward_backward(inputs @ weights[:-4], weights[-4:].reshape(2, 2), chains)
        slope = np.concatenate([inputs.T @ (truth - good), (seen - pairs).ravel()]) / len(docs) - decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights += 0.1 * (first / (1 - 0.9 ** i)) / (np.sqrt(second / (1 - 0.99 ** i)) + 1e-8)
    return LineModel(mean, scale, weights[:-4], weights[-4:].reshape(2, 2))


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "__scored_text"):
        lines, firsts, _ = line_features(block)
        chains = [(i, at, min(at + CHAIN, b)) for i, (a, b) in enumerate(zip(firsts, firsts[1:])) for at in range(a, b, CHAIN)]
        owner = pa.array([i for i, _, _ in chains], pa.int64())
        yield pa.record_batch({"id": block.rows.column("__id").take(owner).cast(pa.int64()),
                               "place": block.rows.column("place").take(owner),
                               "start": pa.array([at - firsts[i] for i, at, _ in chains], pa.int64()),
                               "label": block.rows.column("label").take(owner),
                               "lines": pa.array([lines[a:b].astype(np.float32).tobytes() for _, a, b in chains],
                                                 pa.binary())})


def _scores(model: LineModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for block in text_blocks(batches, "__scored_text"):
            lines, firsts, weights = line_features(block)
            inputs = _with_neighbours((lines - model.mean) / model.scale, firsts)
            good, _, _ = forward_backward(inputs @ model.emission, model.transition, _chains(firsts))
            score = np.add.reduceat(good * weights, firsts[:-1]) / np.add.reduceat(weights, firsts[:-1])
            names = [n for n in block.rows.schema.names if n != "__scored_text"]
            yield pa.record_batch([*(block.rows.column(n) for n in names), pa.array(np.clip(score, 0, 1))],
                                  names=[*names, "quality_score"])

    return run
