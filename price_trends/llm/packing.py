"""Pack texts into training sequences by vector bin packing.

A sequence has several limits at once: its tokens, its segments (the pieces of
different texts that attention keeps apart) and the tokens that bear loss.  Of all
texts that fit whole, a sequence takes the one whose demands, as a vector, have the
largest dot product with what the sequence has left; so scarce room is spent last.
Where nothing fits whole any more, the longest text is cut to fill the gap.

Each task packs the texts of its own partition, in blocks of bounded size; what does
not fill a sequence goes on to the next block.  The last tokens of a task go into
sequences whose length is a power of two, which need no padding either.
"""

from __future__ import annotations

import dataclasses
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from price_trends.llm.bpe import WordEncoder

# Texts are placed in blocks of so many tokens or texts.
BLOCK_TOKENS, BLOCK_TEXTS = 1 << 21, 20_000
# Tokens of the result given out together.
OUTPUT_TOKENS = 1 << 20
# Padding that is not worth another sequence, as a part of a sequence's length.
LITTLE = 1 / 256


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096


@dataclass(frozen=True, slots=True)
class Piece:
    """Tokens ``start`` to ``end`` of a text, whose loss begins with token ``loss_from``."""

    key: object
    ids: bytes
    start: int
    end: int
    loss_from: int = 0

    @property
    def tokens(self) -> int:
        return self.end - self.start

    @property
    def loss(self) -> int:
        return max(0, self.end - max(self.start, self.loss_from))

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        middle = self.start + tokens
        return dataclasses.replace(self, end=middle), dataclasses.replace(self, start=middle)

    def reach(self, tokens: int, loss: int) -> int:
        """How many of its first tokens fit into so much room."""
        return min(self.tokens, tokens, max(0, self.loss_from - self.start) + loss)


class _Waiting:
    """Pieces to be placed, together where their demands are equal."""

    def __init__(self, limits: Limits, pieces: Iterable[Piece]):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.places: dict[tuple[int, int], int] = {}
        self.pieces: list[list[Piece]] = []
        self.demand = np.zeros((0, 3))
        self.left = 0
        grouped: dict[tuple[int, int], list[Piece]] = {}
        for piece in pieces:
            grouped.setdefault((piece.tokens, piece.loss), []).append(piece)
        if grouped:
            self.demand = np.array([(t, 1, loss) for t, loss in grouped], float)
            self.places = {k: i for i, k in enumerate(grouped)}
            self.pieces, self.left = list(grouped.values()), sum(map(len, grouped.values()))
        self.some = np.ones(len(self.pieces), bool)

    def add(self, piece: Piece) -> None:
        key = piece.tokens, piece.loss
        if key not in self.places:
            self.places[key] = len(self.pieces)
            self.pieces.append([])
            self.demand = np.concatenate([self.demand, [(piece.tokens, 1, piece.loss)]])
            self.some = np.append(self.some, True)
        self.pieces[self.places[key]].append(piece)
        self.some[self.places[key]] = True
        self.left += 1

    def _take(self, i: int) -> Piece:
        piece = self.pieces[i].pop()
        self.some[i], self.left = bool(self.pieces[i]), self.left - 1
        return piece

    def best(self, room: np.ndarray) -> Piece | None:
        """The piece that fits and whose demands have the largest dot product with the room."""
        fits = self.some & (self.demand <= room).all(1)
        if not fits.any():
            return None
        return self._take(int(np.where(fits, self.demand @ (room / self.limits ** 2), -1.0).argmax()))

    def longest(self) -> Piece:
        return self._take(int(np.where(self.some, self.demand[:, 0], -1.0).argmax()))


def pack(pieces: Iterable[Piece], limits: Limits = Limits(), cut: bool = True) -> Iterator[list[Piece]]:
    """Sequences of pieces that hold every token once.

    Without ``cut`` only texts that are too long for a sequence of their own are cut,
    and gaps stay.
    """
    waiting, tokens = [], 0
    for piece in pieces:
        while (reach := piece.reach(limits.tokens, limits.loss_tokens)) < piece.tokens:
            full, piece = piece.cut(reach)
            yield [full]
        if piece.tokens:
            waiting.append(piece)
            tokens += piece.tokens
        if tokens >= BLOCK_TOKENS or len(waiting) >= BLOCK_TEXTS:
            waiting = yield from _place(_Waiting(limits, waiting), limits, cut, False)
            tokens = sum(p.tokens for p in waiting)
    yield from _place(_Waiting(limits, waiting), limits, cut, True)


def _place(waiting: _Waiting, limits: Limits, cut: bool, final: bool) -> Iterator[list[Piece]]:
    """Fill sequences one by one; returns the pieces of the last, if more texts follow."""
    while waiting.left:
        room, held = waiting.limits.copy(), []

        def put(piece: Piece) -> None:
            held.append(piece)
            room[:] -= piece.tokens, 1, piece.loss

        while (piece := waiting.best(room)) is not None:
            put(piece)
        if cut and waiting.left and room[0] and room[1]:
            piece = waiting.longest()
            if reach := piece.reach(int(room[0]), int(room[2])):
                first, piece = piece.cut(reach)
                put(first)
            waiting.add(piece)
        if not waiting.left and room[0] and not final:
            return held
        if cut and room[0] > limits.tokens * LITTLE:
            # A shorter sequence without padding; the rest waits for another.
            length = 1 << (int(limits.tokens - room[0]).bit_length() - 1)
            short = []
            for piece in held:
                if reach := min(length, piece.tokens):
                    first, piece = piece.cut(reach)
                    short.append(first)
                    length -= reach
                if piece.tokens:
                    waiting.add(piece)
            held = short
        yield held
    return []


class _LibraryEncoder(WordEncoder):
    """Has the ``tokenizers`` library encode each new word, and remembers it."""

    def __init__(self, path: str):
        super().__init__(path)
        self.model = Tokenizer.from_file(path).model

    def learn(self, words: list[str]) -> None:
        for word in words:
            ids = [token.id for token in self.model.tokenize(self._spelled(word))]
            self.words[word] = struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _encoder(path: str) -> _LibraryEncoder:
    """One encoder, with what it remembers, per Python worker."""
    return _LibraryEncoder(path)


def pack_texts(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", prompt: str | None = None,
               limits: Limits = Limits(), cut: bool = True) -> DataFrame:
    """Encode every text, end it with ``end_id`` and pack the ids into sequences.

    Returns one row per piece: the key, ``start`` (ids of its text before it),
    ``length``, ``doc_tokens`` (ids of its text), ``sequence_id``, ``offset`` (its place in
    the sequence) and ``ids`` (binary, little-endian unsigned 32-bit).  ``prompt`` names a
    column whose text comes first and bears no loss, as in instruction data.

    ``tokenizer`` is a file that every executor can open.  Null and empty texts have
    only the end id.  Repeated rows are packed each by itself; other columns are not
    read.  An empty table gives an empty result.  ``docs`` should be a stored table: its rows
    must come in the same order if a lost executor's task runs again.
    """
    read = docs.select(key, text, *([prompt] if prompt else []))
    kind = dict(read.dtypes)[key]
    end = np.array([end_id], "<u4").tobytes()

    def examples(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            prompts = encoder.encode(t.as_py() or "" for t in batch.column(2)) if prompt else iter([b""] * batch.num_rows)
            for name, before, ids in zip(batch.column(0), prompts, encoder.encode(t.as_py() or "" for t in batch.column(1))):
                ids = before + ids + end
                yield Piece(name.as_py(), ids, 0, len(ids) // 4, len(before) // 4)

    def scan(batches):
        first = TaskContext.get().partitionId() << 40
        rows, tokens, key_type = [], 0, None

        def result() -> pa.RecordBatch:
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], key_type), *(pa.array(c, pa.int64()) for c in columns[1:6]), pa.array(columns[6], pa.binary())],
                [key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        def noted(batches):
            nonlocal key_type
            for batch in batches:
                key_type = batch.schema.types[0]
                yield batch

        for number, sequence in enumerate(pack(examples(noted(batches)), limits, cut)):
            offset = 0
            for piece in sequence:
                rows.append((piece.key, piece.start, piece.tokens, len(piece.ids) // 4, first + number, offset, piece.ids[4 * piece.start:4 * piece.end]))
                offset += piece.tokens
            tokens += offset
            if tokens >= OUTPUT_TOKENS:
                yield result()
                rows, tokens = [], 0
        if rows:
            yield result()

    return read.mapInArrow(scan, f"`{key}` {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
