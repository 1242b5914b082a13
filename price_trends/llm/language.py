"""Language identification with averaged subword embeddings.

Each letter sequence of one to four characters hashes to an embedding; their
average over the whole text goes through a linear softmax.  Embeddings and
softmax are trained by stochastic gradient descent in numpy on a bounded sample
of labelled rows.  For prediction both are folded into one table of scores per
hash bucket, so that a text costs one table look-up per letter sequence.

Probabilities are calibrated by a temperature on rows kept out of training, and
a text is accepted only if its best language is likely enough by them.  A softmax
is sure of something even where it knows nothing, so the text must also look like
that language: its letter sequences may not be much rarer there than those of other
texts of that length.  How much, is settled by the rows kept out, each seen once with
its language known and once as if it had never been learnt.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS, LONGEST, DIMENSIONS = 1 << 15, 4, 16
# Letters handled at a time, so that a very long text needs little memory.
BLOCK_CHARS = 1 << 20
# At most so many rows are learnt from, evenly by language.
TRAINING_ROWS = 2400
# Least calibrated probability of an accepted text, lowered if more than this share of known texts would go.
ACCEPTED, FALSE_REJECTIONS = 0.5, 0.001
# Share of the sequences' probability kept for unseen ones, and the number of sequences from
# which on longer texts do not get more alike.
UNSEEN, SETTLED = 0.02, 300
# Where the limit lies between known texts (0) and those of left-out languages (1).
CAUTION = 0.3


@dataclass(frozen=True)
class LanguageModel:
    """Scores and rarities per hash bucket and language, ready for prediction."""

    languages: tuple[str, ...]
    # The scores of all languages, then how rare a bucket is in each (negative logarithms).
    table: np.ndarray
    bias: np.ndarray
    threshold: float
    # Mean and deviation of the rarities in texts of each language, and how many deviations are accepted.
    usual: np.ndarray
    deviation: np.ndarray
    limit: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The most likely language, its probability and whether to accept it; ``und`` and 0
        without letters."""
        counts = np.zeros(BUCKETS, np.int64)
        for buckets in subword_buckets(text or ""):
            counts += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        if not len(used) or not self.languages:
            return UNDETERMINED, 0.0, False
        total = int(counts.sum())
        means = counts[used].astype(np.float32) @ self.table[used] / total
        known = len(self.languages)
        odds = np.exp((logits := means[:known] + self.bias) - logits.max())
        best = int(odds.argmax())
        score = float(odds[best] / odds.sum())
        strange = strangeness(means[known + best], self.usual[best], self.deviation[best], total)
        return self.languages[best], score, bool(score >= self.threshold and strange <= self.limit)


def strangeness(rarity, usual, deviation, sequences):
    """By how many deviations a text's mean rarity exceeds what its length explains."""
    return (rarity - usual) / (deviation * np.sqrt(1 / np.maximum(1, sequences) + 1 / SETTLED))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each character's lower-case letter, or 0 if it is none."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(sys.maxunicode + 1)], np.uint32)


def subword_buckets(text: str):
    """Hash buckets of all letter sequences of a text, in bounded arrays.

    Everything between words counts as one kind of character, so sequences
    also show how words begin and end.
    """
    letters = _letters()
    for start in range(0, len(text), BLOCK_CHARS):
        piece = f" {text[max(0, start - LONGEST + 1):start + BLOCK_CHARS]} "
        codes = letters[np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)]
        # Runs of other characters shrink to one.
        codes = codes[(codes > 0) | np.concatenate([[True], codes[:-1] > 0])]
        if not codes.any():
            continue
        found, value = [], np.zeros(len(codes), np.uint32)
        for n in range(LONGEST):
            if len(codes) <= n:
                break
            value = (value[:len(codes) - n] ^ codes[n:]) * np.uint32(2654435761)
            value ^= value >> np.uint32(15)
            found.append(value & np.uint32(BUCKETS - 1))
        yield np.concatenate(found)


def _training_rows(docs: DataFrame, text: str, language: str, limit: int) -> DataFrame:
    """A bounded sample of distinct texts, even by language, as counts of hash buckets."""
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("language"))
    # One row per language: as few as there are languages in the labels.
    # The number of distinct texts only sets the rate of the sample, so an estimate will do.
    counts = {r["language"]: max(1, r["texts"]) for r in
              labelled.groupBy("language").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("texts")).collect()}
    if not counts:
        return None
    share = limit / len(counts)
    rates = F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(1.0, share / n))])
    place = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "text"), 11) / float(1 << 53)
    # Copies of a text are chosen together; one of them is learnt from.
    chosen = labelled.where(place < F.try_element_at(rates, F.col("language"))).distinct()

    def count(batches):
        for batch in batches:
            rows = []
            for value in batch.column(0):
                total = np.zeros(BUCKETS, np.int64)
                for buckets in subword_buckets(value.as_py()):
                    total += np.bincount(buckets, minlength=BUCKETS)
                used = np.flatnonzero(total)
                rows.append((used.astype("<u2").tobytes(), (total[used] / max(1, total.sum())).astype("<f4").tobytes(), int(total.sum())))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.binary(), pa.binary(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], ["buckets", "shares", "sequences", "language"])

    return chosen.mapInArrow(count, "buckets binary, shares binary, sequences long, language string")


def train(docs: DataFrame, text: str = "text", language: str = "lang", limit: int = TRAINING_ROWS,
          epochs: int = 12, rate: float = 40.0, seed: int = 7) -> LanguageModel:
    """Learn from the rows of ``docs`` whose ``language`` is not null, at most about
    ``limit`` of them.  Without such rows the model knows no language."""
    sample = _training_rows(docs, text, language, limit)
    rows = sorted((r["language"], bytes(r["buckets"]), bytes(r["shares"]), r["sequences"]) for r in sample.collect()) if sample is not None else []
    lengths = np.array([n for _, b, _, n in rows if b])
    rows = [(k, np.frombuffer(b, "<u2").astype(np.int64), np.frombuffer(s, "<f4").astype(np.float64)) for k, b, s, _ in rows if b]
    languages = tuple(sorted({r[0] for r in rows}))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0), ACCEPTED, np.zeros(0), np.zeros(0), 0.0)
    label = {k: i for i, k in enumerate(languages)}
    chance = np.random.default_rng(seed)
    order = chance.permutation(len(rows))
    kept_out = set(order[:len(rows) // 5].tolist()) if len(rows) >= 5 * len(languages) else set()
    embeddings = chance.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax, bias = chance.normal(0, 0.5, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in chance.permutation(len(rows)):
            if i in kept_out:
                continue
            name, buckets, shares = rows[i]
            hidden = shares @ embeddings[buckets]
            odds = np.exp((z := hidden @ softmax + bias) - z.max())
            error = odds / odds.sum()
            error[label[name]] -= 1
            to_embeddings = softmax @ error
            softmax -= 0.01 * step * np.outer(hidden, error)
            bias -= 0.0005 * step * error
            embeddings[buckets] -= step * np.outer(shares, to_embeddings)
    scores = embeddings @ softmax
    checked = sorted(kept_out) or list(range(len(rows)))
    checks = [rows[i] for i in checked]
    raw = np.array([shares @ scores[buckets] + bias for _, buckets, shares in checks])
    truth = np.array([label[k] for k, *_ in checks])

    def chances(scale: float) -> np.ndarray:
        odds = np.exp(scale * (raw - raw.max(1, keepdims=True)))
        return odds / odds.sum(1, keepdims=True)

    # The temperature under which the rows kept out are likeliest.
    scale = min((0.25, 0.5, 1.0, 2.0, 4.0), key=lambda s: -np.log(chances(s)[np.arange(len(truth)), truth] + 1e-12).sum())
    right = chances(scale).max(1)[chances(scale).argmax(1) == truth]
    threshold = min(ACCEPTED, float(np.quantile(right, FALSE_REJECTIONS))) if len(right) else ACCEPTED
    rarity, usual, deviation = _rarities([rows[i] for i in range(len(rows)) if i not in kept_out], label)
    means = np.array([shares @ rarity[buckets] for _, buckets, shares in checks])

    def strange(language: np.ndarray) -> np.ndarray:
        return strangeness(means[np.arange(len(checks)), language], usual[language], deviation[language], lengths[checked])

    limit = float(np.quantile(strange(truth), 1 - FALSE_REJECTIONS))
    if len(languages) > 1:
        # As if its own language had not been learnt.
        others = raw.copy()
        others[np.arange(len(checks)), truth] = -np.inf
        limit += CAUTION * max(0.0, float(np.median(strange(others.argmax(1)))) - limit)
    return LanguageModel(languages, np.concatenate([scale * scores, rarity], axis=1).astype(np.float32), scale * bias, threshold, usual, deviation, limit)


def _rarities(rows: list[tuple[str, np.ndarray, np.ndarray]], label: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How rare each bucket is in each language, and mean and deviation of that in its texts."""
    shares, texts = np.zeros((BUCKETS, len(label))), np.zeros(len(label))
    for name, buckets, own in rows:
        shares[buckets, label[name]] += own
        texts[label[name]] += 1
    shares /= np.maximum(1, texts)
    rarity = -np.log((1 - UNSEEN) * shares + UNSEEN / BUCKETS)
    usual = (shares * rarity).sum(0)
    return rarity, usual, np.sqrt(np.maximum(1e-6, (shares * rarity ** 2).sum(0) - usual ** 2))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", predicted: str = "lang_pred",
             score: str = "score", accepted: str = "accepted") -> DataFrame:
    """Add the likeliest language of each whole text, its probability, and whether
    to accept it: it must be likely enough, and the text must look like it.

    Null, empty and letterless texts are ``und`` with score 0 and not accepted.  An
    empty table gives an empty result.
    Columns of ``docs`` with one of the three names are replaced, others pass
    through; repeated rows get equal results.
    """
    kept = docs.drop(predicted, score, accepted)
    place, names = kept.columns.index(text), [*kept.columns, predicted, score, accepted]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(place)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_())))], names)

    schema = kept.withColumns({predicted: F.lit(""), score: F.lit(0.0), accepted: F.lit(True)}).schema
    return kept.mapInArrow(scan, schema)
