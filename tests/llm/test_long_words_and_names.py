"""Very long words, names that no list holds, and languages never learnt.  All texts are made up."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from price_trends.llm import bpe, jobs, language, surrogates

LETTERS = "abcdefghijklmnopqrstuvwxyz"
LONG_WORDS = {"letters": LETTERS, "hexadecimal": "0123456789abcdef", "mixed": LETTERS + LETTERS.upper() + "0123456789", "web": LETTERS + LETTERS.upper() + "0123456789-_"}


@pytest.mark.parametrize("kind", LONG_WORDS)
def test_a_word_of_a_million_characters_takes_seconds(kind):
    word = "".join(random.Random(1).choices(LONG_WORDS[kind], k=1_000_000))
    start = time.process_time()
    found = [m[2:] for m in surrogates.mentions(f"mail a.b@mail.example {word} or 10.20.30.40")]
    assert found[0] == ("mail", "a.b@mail.example") and found[-1] == ("network", "10.20.30.40")
    encoder = bpe.WordEncoder(jobs.word_tokenizer())
    ids = next(encoder.encode([word]))
    assert time.process_time() - start < 60
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(jobs.word_tokenizer()).encode(word, add_special_tokens=False).ids


def test_long_texts_are_cut_at_white_space_only(monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 3)
    library, own = Tokenizer.from_file(jobs.word_tokenizer()), bpe.WordEncoder(jobs.word_tokenizer())
    chance = random.Random(2)
    texts = ["".join(chance.choices("ab\x1c\x1f\x85\xa0  '!é", k=20)) for _ in range(500)]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_people_are_found_by_their_surroundings():
    people = ["Kevin Miller", "Mohammed Ali", "Yuki Tanaka", "Chloé Dubois", "Priya Raman", "Björn Åkesson"]
    frames = ["Dear {}, thank you.", "The letter was signed by {} on Monday.", "Yesterday {} said no.", "My name is {}.", "You reach {} <x@mail.example.org>.",
              "{}, 34, lives there.", "We met {} in town.", "Contact {} at once."]
    for person in people:
        for frame in frames:
            found = {m[3] for m in surrogates.mentions(frame.format(person)) if m[2].startswith(("surname", "given"))}
            assert found == {part.lower() for part in person.split()}, frame.format(person)
    for text in ("The Supreme Court said no.", "We went to New York by train.", "Dear Customer, hello.", "Open the Control Panel, then Save As.", "A White House, 34, burnt."):
        assert not list(surrogates.mentions(text)), text


def test_one_surname_has_one_surrogate(spark):
    text = "Herr Keller met Frau Keller. Then Kevin Keller said so, and Kevin left."
    new = surrogates.replace_personal_data(spark.createDataFrame([(text,)], "text string"), "key").first().text
    words = new.replace(".", "").replace(",", "").split()
    assert words[1] == words[4] == words[7] != "Keller" and words[6] == words[-2] != "Kevin"


def test_languages_never_learnt_are_rejected(spark):
    chance = random.Random(3)
    kinds = {"aa": "the ing and tion er on", "bb": "que ción el los ar ió", "cc": "ung der sch ein ich ü", "dd": "ska ner och att på vi"}
    rows = [(" ".join("".join(chance.choices(kinds[k].split(), k=chance.randint(1, 3))) for _ in range(chance.randint(20, 200))), k)
            for _ in range(200) for k in kinds]
    docs = spark.createDataFrame(rows, "text string, lang string")
    told = language.identify(docs, language.train(docs.where("lang != 'dd'"))).groupBy("lang").agg(F.avg(F.col("accepted").cast("int")).alias("share"))
    share = {r.lang: r.share for r in told.collect()}
    assert share["dd"] < 0.1 and min(share[k] for k in ("aa", "bb", "cc")) >= 0.98


def test_predictions_equal_the_average_over_all_sequences():
    chance = np.random.default_rng(4)
    table = chance.normal(0, 1, (language.BUCKETS, 6)).astype(np.float32)
    model = language.LanguageModel(("x", "y", "z"), table, np.array([0.1, 0.0, -0.1]), 0.0, np.zeros(3), np.ones(3), 1e9)
    for text in ("Hello, wörld", "a", "x " * 3000):
        rows = np.concatenate(list(language.subword_buckets(text)))
        logits = table[rows, :3].astype(float).mean(0) + model.bias
        odds = np.exp(logits) / np.exp(logits).sum()
        name, score, accepted = model.predict(text)
        assert name == "xyz"[odds.argmax()] and np.isclose(score, odds.max(), atol=1e-5) and accepted
    assert model.predict("123") == ("und", 0.0, False)
