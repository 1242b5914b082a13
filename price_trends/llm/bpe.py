"""Encode texts with a word-level BPE vocabulary: guess tokens, then verify them.

For every distinct word the longest vocabulary entries, taken greedily from the
left, are a guess that is right for most words.  A sequence of tokens is what
merging would give exactly if every two neighbours are: undoing their merges
from the latest to the earliest, no merge across the border between them comes
first.  That test runs for all neighbouring pairs of a batch at once in numpy,
and each distinct pair is tested once per worker.  Only words with a failing
pair are merged step by step.

The vocabulary is a ``tokenizers`` JSON file with word ends (``</w>``), lower-case
normalisation and a split pattern.  Decoding gives what that library's decoder
gives for a file without a decoder section: the tokens joined by spaces.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = "</w>"
# Distinct words and pairs that a worker remembers before it starts afresh.
REMEMBERED_WORDS, REMEMBERED_PAIRS = 200_000, 200_000
# Longer words are encoded anew each time.
LONG_CHARS = 1000
# Up to this length, looking through all pairs for the next merge is faster than a queue.
SCANNED_SYMBOLS = 50
# Entries up to this length are looked for by themselves, longer ones only after their first letters.
SHORT = 5
# Characters normalised and split at a time.
BLOCK_CHARS = 1 << 20
# Texts within the Latin blocks are split with a short, faster character class.
LATIN_END = 0x250
BEYOND_LATIN = re.compile(f"[^\0-{chr(LATIN_END - 1)}]")
# Rows of the result that are given out together.
OUTPUT_ROWS = 500
# Words looked up together.
BLOCK_WORDS = 100_000
# Unicode's white space, as a character class holds it.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE, NO_SPACE, CONTROL = re.compile(f"[{WHITE_SPACE}]"), re.compile(f"[^{WHITE_SPACE}]+"), re.compile("[\x1c-\x1f]")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def _word_pattern(pattern: str, letters: str, numbers: str) -> re.Pattern:
    """The split pattern with its Unicode classes spelled out."""
    for name, members in (("\\p{L}", letters), ("\\p{N}", numbers), ("\\s", WHITE_SPACE)):
        pattern = pattern.replace(name, members)
    return re.compile(pattern)


def _category(major: str, end: int = sys.maxunicode + 1) -> str:
    """The characters below ``end`` of a Unicode category as ranges of a character class."""
    inside = np.array([unicodedata.category(chr(c))[0] == major for c in range(end)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.reshape(-1, 2).tolist())


class WordEncoder:
    """Encodes words with the vocabulary of one ``tokenizers`` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.letters = _byte_letters()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*self.vocab.values(), *self.special.values()]) + 1
        self.names = [""] * size
        for name, i in [*self.vocab.items(), *self.special.items()]:
            self.names[i] = name
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.word = _word_pattern(pattern, _category("L"), _category("N"))
        self.latin_word = _word_pattern(pattern, _category("L", LATIN_END), _category("N", LATIN_END))
        self.longest = max(map(len, self.vocab))
        self.long_starts = {name[:SHORT] for name in self.vocab if len(name) > SHORT}
        # Merges by their rank: its two sides, and what it makes.
        self.rank = {pair: r for r, pair in enumerate(merges)}
        never = len(merges)
        self.made_at = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        keys = np.empty(len(merges), np.int64)
        for r, (a, b) in enumerate(merges):
            i = self.vocab[a + b]
            keys[r] = self.vocab[a] * size + self.vocab[b]
            if self.made_at[i] < 0:
                self.made_at[i], self.left[i], self.right[i] = r, self.vocab[a], self.vocab[b]
        order = np.argsort(keys)
        self.merge_keys, self.merge_ranks, self.size, self.never = keys[order], order, size, never
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}

    def _spelled(self, word: str) -> str:
        if word.isascii() and word.isprintable():
            return word
        return "".join(map(self.letters.__getitem__, word.encode("utf-8", "surrogatepass")))

    def _symbols(self, word: str) -> list[str]:
        symbols = list(self._spelled(word))
        symbols[-1] += WORD_END
        return symbols

    def merged(self, word: str) -> list[int]:
        """Exact merging: always the earliest-ranked pair, leftmost first."""
        parts = self._symbols(word)
        parts = self._merged_from_queue(parts) if len(parts) > SCANNED_SYMBOLS else self._merged_by_scan(parts)
        return [self.vocab[p] for p in parts if p in self.vocab]

    def _merged_by_scan(self, parts: list[str]) -> list[str]:
        rank, never = self.rank, self.never
        ranks = [rank.get(p, never) for p in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank.get((parts[i - 1], parts[i]), never)
            if i < len(ranks):
                ranks[i] = rank.get((parts[i], parts[i + 1]), never)
        return parts

    def _merged_from_queue(self, parts: list[str]) -> list[str]:
        """The same for long words: pairs wait in a queue by rank and place, so that the
        time for each letter hardly grows."""
        rank, size = self.rank, len(parts)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = [r * size + i for i, pair in enumerate(zip(parts, parts[1:])) if (r := rank.get(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            r, i = divmod(heapq.heappop(queue), size)
            j = after[i]
            # Earlier merges may have changed what stands here.
            if j == size or rank.get((parts[i], parts[j])) != r:
                continue
            parts[i], parts[j] = parts[i] + parts[j], ""
            after[i] = after[j]
            if after[i] < size:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < size and (r := rank.get((parts[left], parts[right]))) is not None:
                    heapq.heappush(queue, r * size + left)
        return [p for p in parts if p]

    def guessed(self, word: str) -> list[int]:
        """Greedy longest match from the left."""
        text = self._spelled(word) + WORD_END
        ids, at, end, vocab = [], 0, len(text), self.vocab
        inside = end - len(WORD_END)
        while at < end:
            # Either all that is left, or letters before the word's last one.
            found = vocab.get(text[at:]) if end - at <= self.longest else None
            stop = end
            if found is None:
                reach = self.longest if text[at:at + SHORT] in self.long_starts else SHORT
                stop = min(inside - 1, at + reach)
                while stop > at and (found := vocab.get(text[at:stop])) is None:
                    stop -= 1
                if found is None:
                    return []
            ids.append(found)
            at = stop
        return ids

    def compatible(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging would leave each pair of neighbouring tokens apart.

        Both tokens are taken apart again, the later merge first.  If the
        pieces at the border could merge with each other before the merge last
        undone took place, exact merging would have crossed the border.
        """
        a, b = first.copy(), second.copy()
        # A merge across the border must be earlier than these to be possible:
        # the left token's parts act first where ranks tie.
        limit = np.full(len(a), self.never, np.int64)
        right_side = np.zeros(len(a), bool)
        fits, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            key = x * self.size + y
            place = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
            rank = np.where(self.merge_keys[place] == key, self.merge_ranks[place], self.never)
            # At equal rank the leftmost merge wins: the border lies left of the right token's parts.
            crossed = (rank < limit[open_]) | ((rank == limit[open_]) & right_side[open_] & (rank < self.never))
            fits[open_[crossed]] = False
            open_, x, y = open_[~crossed], x[~crossed], y[~crossed]
            rx, ry = self.made_at[x], self.made_at[y]
            going = (rx >= 0) | (ry >= 0)
            open_, x, y, rx, ry = open_[going], x[going], y[going], rx[going], ry[going]
            # Of equal ranks the right one happened later.
            undo_left = rx > ry
            limit[open_] = np.where(undo_left, rx, ry)
            right_side[open_] = ~undo_left
            a[open_] = np.where(undo_left, self.right[x], x)
            b[open_] = np.where(undo_left, y, self.left[y])
        return fits

    def learn(self, words: list[str]) -> None:
        """Encode new words: guess all, verify all pairs at once, merge the rest."""
        guesses = [self.guessed(w) for w in words]
        counts = np.array([len(g) for g in guesses])
        flat = np.fromiter((i for g in guesses for i in g), np.int64, int(counts.sum()))
        owner = np.repeat(np.arange(len(words)), counts)
        border = owner[1:] == owner[:-1] if len(flat) else np.zeros(0, bool)
        keys = flat[:-1][border] * self.size + flat[1:][border]
        distinct, back = np.unique(keys, return_inverse=True)
        if len(self.pairs) > REMEMBERED_PAIRS:
            self.pairs.clear()
        new = np.array([k for k in distinct.tolist() if k not in self.pairs], np.int64)
        if len(new):
            self.pairs.update(zip(new.tolist(), self.compatible(new // self.size, new % self.size).tolist()))
        known = np.array([self.pairs[k] for k in distinct.tolist()], bool)
        wrong = counts == 0
        if len(keys):
            wrong[owner[:-1][border][~known[back]]] = True
        for word, guess, bad in zip(words, guesses, wrong.tolist()):
            self.words[word] = np.array(self.merged(word) if bad else guess, "<u4").tobytes()

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Token ids of each whole text as little-endian unsigned 32-bit integers.

        White space ends every word.  Most stretches between it are one word and only
        looked up; the others are split by the vocabulary's pattern.
        """
        waiting, held = [], 0
        for text in texts:
            waiting.append([])
            for part in self.split_special.split(text) if self.split_special else [text]:
                if part in self.special:
                    waiting[-1].append(np.array([self.special[part]], "<u4").tobytes())
                    continue
                for start, end in _blocks(part):
                    # Each letter is lowered by itself, a final sigma like any other.
                    plain = unicodedata.normalize("NFC", part[start:end]).replace("\u03a3", "\u03c3").lower()
                    waiting[-1].append(stretches := _stretches(plain))
                    held += len(stretches)
                    if held > BLOCK_WORDS:
                        # From here on the words are only held as their ids.
                        waiting, held = [[ids] for ids in self._joined(waiting)], 0
        yield from self._joined(waiting)

    def _joined(self, texts: list[list[bytes | list[str]]]) -> list[bytes]:
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        seen = set().union(*(p for t in texts for p in t if isinstance(p, list)))
        split = {s: (self.word if BEYOND_LATIN.search(s) else self.latin_word).findall(s) for s in seen.difference(self.words)}
        new = set().union(*split.values()).difference(self.words)
        if new:
            self.learn(list(new))
        known = self.words.__getitem__
        # Stretches of several words are only remembered for these texts, and so are very long words.
        passing = {s: b"".join(map(known, words)) for s, words in split.items() if s not in self.words}
        self.words.update(passing)
        joined = [b"".join(p if isinstance(p, bytes) else b"".join(map(known, p)) for p in t) for t in texts]
        for s in [*passing, *(w for w in new if len(w) > LONG_CHARS)]:
            del self.words[s]
        return joined

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids, special tokens included."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _blocks(text: str) -> Iterator[tuple[int, int]]:
    """Cut a long text at white space into stretches of bounded length."""
    start = 0
    while start < len(text):
        cut = SPACE.search(text, start + BLOCK_CHARS)
        end = cut.start() if cut else len(text)
        yield start, end
        start = end


def _stretches(text: str) -> list[str]:
    """What stands between white space."""
    # Python also splits at some control characters, which belong to tokens.
    return NO_SPACE.findall(text) if CONTROL.search(text) else text.split()


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder, with what it remembers, per Python worker and file."""
    return WordEncoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``ids`` (binary, little-endian unsigned 32-bit token ids of the whole
    text) and ``decoded`` (the text those ids stand for) to every row.

    ``tokenizer`` is a file that every executor can open.  Null and empty texts
    give no ids and an empty text.  Columns of ``docs`` that already have one of
    the two names are replaced; the others pass through unchanged.
    """
    kept = docs.drop(ids, decoded)
    place, names = kept.columns.index(text), [*kept.columns, ids, decoded]

    def scan(batches):
        encoder = word_encoder(tokenizer)
        for batch in batches:
            # Ids and decoded texts are larger than the texts: give them out in small parts.
            for start in range(0, batch.num_rows, OUTPUT_ROWS):
                part = batch.slice(start, OUTPUT_ROWS)
                encoded = list(encoder.encode(t.as_py() or "" for t in part.column(place)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(encoded, pa.binary()), pa.array(map(encoder.decode, encoded), pa.string())], names)

    schema = kept.withColumn(ids, F.lit(b"")).withColumn(decoded, F.lit("")).schema
    return kept.mapInArrow(scan, schema)
