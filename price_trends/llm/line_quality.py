"""Document quality from a linear-chain model over lines.

Every line is good or bad.  How likely depends on its own features, on those of
the lines before and after it, and on the labels of its neighbours (a linear-chain
conditional random field with two states).  A document's quality is the
length-weighted average of its lines' probabilities, put through a logistic
curve fitted to the document labels.

Only documents are labelled.  Training starts with each line labelled like its
document, then lets the model clear lines of bad documents that look like those
of good ones, and fits again.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most so many documents are learnt from; longer ones than this many lines are not.
TRAINING_ROWS, TRAINING_LINES = 2000, 500
# Lines scored together.
BLOCK_LINES = 20_000
OWN_FEATURES = 9


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """1 upper case, 2 other letter, 3 digit, 4 common punctuation, 5 white space, 6 any other character."""
    def kind(c: str) -> int:
        if c.isalpha():
            return 1 if c.isupper() else 2
        return 3 if c.isdigit() else 5 if c.isspace() else 4 if c in ".,;:'\"()-?" else 6

    return np.array([kind(chr(i)) for i in range(sys.maxunicode + 1)], np.uint8)


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line of a text, and the lines' lengths."""
    lines = (text or "").split("\n")
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    kinds = _kinds()[np.frombuffer("\n".join([*lines, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)]
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    upper, lower, digits, marks, _, odd = (np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(1, 7))
    words = [line.split() for line in lines]
    count = np.fromiter(map(len, words), np.int64, len(lines))
    distinct = np.fromiter((len(set(w)) for w in words), np.int64, len(lines))
    some, letters = np.maximum(count, 1), np.maximum(upper + lower, 1)
    seen = np.maximum(upper + lower + digits + marks + odd, 1)
    return np.stack([np.ones(len(lines)), np.log1p(lengths) / 8, upper / letters, np.minimum(odd / some, 3), digits / seen,
                     (1 - distinct / some) * (count > 5), np.minimum(seen / some, 30) / 10, np.minimum(marks / some, 2),
                     count == 0], axis=1), lengths


def with_neighbours(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it in its
    document; ``first`` marks the first line of each document."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first] = 0
    after[:-1][first[1:]] = 0
    return np.concatenate([own, before, after], axis=1)


def _products(steps: np.ndarray, longest: int) -> np.ndarray:
    """Running products of 2 x 2 matrices (along the last axis), by doubling; each
    document's first matrix forgets what came before, so ``longest`` steps back
    are enough."""
    product, reach = steps, 1
    while reach < min(longest + 1, steps.shape[2]):
        a, b = product[:, :, :-reach], product[:, :, reach:]
        joined = a[:, :1] * b[0] + a[:, 1:] * b[1]
        product = np.concatenate([product[:, :, :reach], joined / joined.max(axis=(0, 1))], axis=2)
        reach *= 2
    return product


def marginals(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many documents at once: each line's probabilities of
    being bad and good, and the expected number of each pair of neighbouring labels."""
    emit = np.exp(scores - scores.max(1, keepdims=True)).T
    move = np.exp(transitions - transitions.max())
    # steps[i, j, t]: from label i of line t - 1 to label j of line t.
    steps = np.where(first, 1.0, move[:, :, None]) * emit
    longest = int(np.diff(np.append(np.flatnonzero(first), len(first))).max())
    forward = _products(steps, longest)[0]
    # Backwards the products run from each line's successor to the end.
    after = np.concatenate([steps[:, :, 1:], np.ones((2, 2, 1))], axis=2)
    backward = _products(np.ascontiguousarray(after.transpose(1, 0, 2)[:, :, ::-1]), longest)[:, :, ::-1].sum(0)
    both = forward * backward
    pairs = (forward[:, None, :-1] * steps[:, :, 1:] * backward[None, :, 1:])[:, :, ~first[1:]]
    return (both / both.sum(0)).T, (pairs / pairs.sum(axis=(0, 1))).sum(2)


@dataclass(frozen=True)
class LineModel:
    """Weights of the two line labels, of their transitions, and the curve from
    the average line to the document's score."""

    weights: np.ndarray
    transitions: np.ndarray
    slope: float
    offset: float

    def average_lines(self, texts: list[str | None]) -> np.ndarray:
        """Length-weighted probability that the lines of each text are good."""
        found, block, size = [], [], 0
        for text in texts:
            block.append(line_features(text))
            size += len(block[-1][0])
            if size >= BLOCK_LINES:
                found.append(self._averages(block))
                block, size = [], 0
        return np.concatenate([*found, self._averages(block)] if block else [*found, np.zeros(0)])

    def _averages(self, block: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        starts = np.concatenate([[0], np.cumsum([len(f) for f, _ in block])[:-1]]).astype(np.int64)
        own, weight = np.concatenate([f for f, _ in block]), np.concatenate([n for _, n in block]) + 1.0
        first = np.zeros(len(own), bool)
        first[starts] = True
        good = marginals(with_neighbours(own, first) @ self.weights, self.transitions, first)[0][:, 1]
        return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each document is of good quality."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.average_lines(texts) + self.offset, -500, 500)))


def _fit_chain(features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 120) -> tuple[np.ndarray, np.ndarray]:
    """Weights under which the given line labels are likeliest (Adam, lightly regularised)."""
    truth = np.eye(2)[labels]
    inner = ~first[1:]
    pairs = np.einsum("ni,nj->ij", truth[:-1][inner], truth[1:][inner])
    weights, transitions = np.zeros((features.shape[1], 2)), np.zeros((2, 2))
    moments = [np.zeros_like(weights), np.zeros_like(transitions), np.zeros_like(weights), np.zeros_like(transitions)]
    for t in range(1, steps + 1):
        expected, expected_pairs = marginals(features @ weights, transitions, first)
        slopes = (features.T @ (truth - expected) / len(truth) - 1e-4 * weights, (pairs - expected_pairs) / len(truth) - 1e-3 * transitions)
        for i, (value, slope) in enumerate(zip((weights, transitions), slopes)):
            moments[i] = 0.9 * moments[i] + 0.1 * slope
            moments[i + 2] = 0.99 * moments[i + 2] + 0.01 * slope ** 2
            value += 0.1 * (moments[i] / (1 - 0.9 ** t)) / (np.sqrt(moments[i + 2] / (1 - 0.99 ** t)) + 1e-8)
    return weights, transitions


def train(labelled: DataFrame, text: str = "text", label: str = "quality", rounds: int = 3) -> LineModel:
    """Learn from rows with a text and a label 0 or 1, already bounded by the caller
    (see :func:`training_rows`).  Only line features leave the executors.  Without
    both labels, every document scores 0.5."""
    def scan(batches):
        for batch in batches:
            found = [line_features(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f.astype("<f4").tobytes() for f, _ in found], pa.binary()),
                 pa.array([n.astype("<i8").tobytes() for _, n in found], pa.binary()), batch.column(1)], ["features", "lengths", "label"])

    short = F.regexp_count(F.col(text), F.lit("\n")) < TRAINING_LINES
    rows = sorted((int(r["label"]), bytes(r["features"]), bytes(r["lengths"])) for r in
                  labelled.where(F.col(label).isin(0, 1) & short).select(text, F.col(label).cast("int").alias("label"))
                  .mapInArrow(scan, "features binary, lengths binary, label int").collect())
    documents = np.array([r[0] for r in rows], np.int64)
    if len(set(documents.tolist())) < 2:
        return LineModel(np.zeros((3 * OWN_FEATURES, 2)), np.zeros((2, 2)), 0.0, 0.0)
    own = [np.frombuffer(f, "<f4").reshape(-1, OWN_FEATURES).astype(np.float64) for _, f, _ in rows]
    weight = np.concatenate([np.frombuffer(n, "<i8") for *_, n in rows]) + 1.0
    starts = np.concatenate([[0], np.cumsum([len(f) for f in own])[:-1]])
    first = np.zeros(len(weight), bool)
    first[starts] = True
    features = with_neighbours(np.concatenate(own), first)
    owner = np.cumsum(first) - 1
    labels = documents[owner]
    for _ in range(rounds):
        weights, transitions = _fit_chain(features, first, labels)
        good = marginals(features @ weights, transitions, first)[0][:, 1]
        # A bad document keeps at least its worst line as a bad one.
        worst = np.minimum.reduceat(good, starts)[owner]
        labels = np.where((documents[owner] == 1) | ((good > 0.5) & (good > worst)), 1, 0)
    average = np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)
    slope, offset = 0.0, 0.0
    for _ in range(50):
        chance = 1 / (1 + np.exp(-(slope * average + offset)))
        spread = chance * (1 - chance) + 1e-6
        design = np.stack([average, np.ones_like(average)], axis=1)
        # Newton steps; the ridge keeps the curve finite where the labels separate.
        change = np.linalg.solve((design * spread[:, None]).T @ design + 0.5 * np.eye(2),
                                 design.T @ (documents - chance) - 0.5 * np.array([slope, offset]))
        slope, offset = slope + change[0], offset + change[1]
    return LineModel(weights, transitions, float(slope), float(offset))


def training_rows(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
                  limit: int = TRAINING_ROWS) -> DataFrame:
    """The documents of at most ``limit`` labels, chosen by a hash of their key."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label)
              .orderBy(F.xxhash64(F.lit("sample"), key), key, label).limit(limit).dropDuplicates([key]))
    return docs.join(F.broadcast(chosen.select(key, F.col(label).alias("known label"))), key).withColumnRenamed("known label", label)


def score_documents(docs: DataFrame, model: LineModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, the probability that the whole text is of good quality.

    Null and empty texts count as one empty line.  A column of ``docs`` of that
    name is replaced, others pass through; repeated rows get equal scores.
    """
    kept = docs.drop(score)
    place, names = kept.columns.index(text), [*kept.columns, score]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        for batch in batches:
            found = shared.value.score(batch.column(place).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names)

    return kept.mapInArrow(scan, kept.withColumn(score, F.lit(0.0)).schema)
