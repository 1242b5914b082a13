"""Packed sequences hold every token once, within all limits.  All texts are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from price_trends.llm import jobs
from price_trends.llm.packing import Limits, Piece, pack, pack_texts


def pieces(lengths, loss_from=lambda n: 0):
    return [Piece(i, bytes(4 * n), 0, n, loss_from(n)) for i, n in enumerate(lengths)]


@pytest.mark.parametrize("limits", [Limits(64, 64, 64), Limits(64, 3, 64), Limits(64, 64, 20), Limits(64, 4, 30)])
@pytest.mark.parametrize("cut", [True, False])
def test_every_token_is_packed_once_within_all_limits(limits, cut):
    chance = random.Random(1)
    for lengths in ([], [1], [64], [65], [1] * 300, [1000], [chance.randint(1, 90) for _ in range(700)]):
        given = pieces(lengths, lambda n: chance.randint(0, n))
        found = list(pack(given, limits, cut))
        spans = sorted((p.key, p.start, p.end) for s in found for p in s)
        for key, n in enumerate(lengths):
            own = [s for s in spans if s[0] == key]
            assert [s[1] for s in own] == [0, *[s[2] for s in own[:-1]]] and own[-1][2] == n
        for sequence in found:
            assert 0 < sum(p.tokens for p in sequence) <= limits.tokens and len(sequence) <= limits.segments
            assert sum(p.loss for p in sequence) <= limits.loss_tokens
        if not cut and max(lengths, default=0) <= 20:
            assert len(spans) == len(lengths)


def test_cutting_leaves_no_padding_and_few_cuts():
    lengths = [random.Random(2).randint(1, 6000) for _ in range(3000)]
    found = list(pack(pieces(lengths)))
    sizes = [sum(p.tokens for p in s) for s in found]
    padding = sum(0 if n & (n - 1) == 0 else 4096 - n for n in sizes)
    assert padding <= 0.001 * sum(sizes) and len(found) < sum(lengths) / 4096 + 14
    # Longer texts must be cut; of the others, one a sequence at most.
    assert sum(map(len, found)) <= len(lengths) + len(found) + sum(n // 4096 for n in lengths)


def test_scarce_room_is_spent_on_what_needs_it():
    # Answers bear loss, prompts do not: mixed sequences fill both limits.
    given = [Piece(i, bytes(4 * 32), 0, 32, 0 if i % 2 else 32) for i in range(40)]
    found = list(pack(given, Limits(64, 64, 32), cut=False))
    assert len(found) == 20 and all(sum(p.loss for p in s) == 32 for s in found)


def test_packed_ids_are_those_of_the_texts(spark):
    chance = random.Random(3)
    texts = [None, "", "Hello  WORLD", *(" ".join("".join(chance.choices("aeinrst", k=5)) for _ in range(chance.choice([3, 40, 9000]))) for _ in range(40))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(2, texts[2])], "doc_id long, text string").withColumn("length", F.lit("old")).repartition(3)
    library, found = Tokenizer.from_file(jobs.word_tokenizer()), {}
    packed = pack_texts(docs, jobs.word_tokenizer(), 2).collect()
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        found.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        held = [np.frombuffer(r.ids, "<u4").tolist() for r in found[i]]
        assert all(r.doc_tokens == len(ids) and r.length == len(h) and h == ids[r.start:r.start + r.length] for r, h in zip(found[i], held))
        assert sum(map(len, held)) == len(ids) * (2 if i == 2 else 1)
    sequences = {}
    for r in sorted(packed, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) == 4096
    assert pack_texts(docs.limit(0), jobs.word_tokenizer(), 2).count() == 0
    asked = pack_texts(docs.withColumn("prompt", F.lit("say this")), jobs.word_tokenizer(), 2, prompt="prompt", limits=Limits(4096, 512, 2048))
    assert asked.where("doc_id = 0").first().doc_tokens == 3
