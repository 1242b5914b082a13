"""Spelling variants against a comparison of all words.  The words are made up."""

import random
from collections import Counter

from pyspark.sql import functions as F

from price_trends.llm import spelling


def one_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]


def slow_variants(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_apart(v, w)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) if v else None for w, v in near.items()}
    form = {w: b if b and words[b] >= 2 * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_variants_equal_a_comparison_of_all_words(spark):
    chance = random.Random(4)
    base = ["".join(chance.choices("abcé", k=chance.randint(5, 9))) for _ in range(300)] + ["aaaaa", "aaaaaa", "aaaaaaa", "ababab", "babab", "bababa"]
    texts = []
    for word in base:
        for _ in range(chance.choice([1, 3, 40, 120])):
            i, kind = chance.randrange(len(word)), chance.random()
            other = word if kind < 0.6 else word[:i] + chance.choice("abcé") * (kind < 0.9) + word[i + (kind < 0.8):]
            texts.append(f"{other.upper() if other.isascii() else other}, x1{other}É{other}")
    texts += [None, "", "123 ...", "ééééé" * 400_000, "tiny two"]
    rows = [(t, "clash") for t in texts]
    docs = spark.createDataFrame(rows, "text string, word string").withColumn("n", F.lit(1)).repartition(4)
    counts = Counter(w for t in texts for words in spelling.words_of(t or "") for w in words)
    found = spelling.spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(found) == len({r.word for r in found})
    expected = slow_variants(counts)
    assert {tuple(r) for r in found} == expected and sum(r[1] is not None for r in expected) > 100
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_words_of_long_texts_are_those_of_the_whole(monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_CHARS", 7)
    text = "Über die ÄRA, d'Artagnan's naïve café... ABCDEFGHIJKLMNOP q"
    assert [w for words in spelling.words_of(text) for w in words] == spelling.RUN.findall(text.encode().lower().decode())


def test_pivots_are_the_rarest_pair_that_stands_apart():
    chance = random.Random(5)
    for _ in range(500):
        grams = [(i, chance.randint(1, 9)) for i in sorted(chance.sample(range(12), chance.randint(3, 8)))]
        found = spelling.pivots(grams)
        cost = dict(grams)
        pairs = [(cost[a] + cost[b]) for a in cost for b in cost if b >= a + 2]
        assert found[1] >= found[0] + 2 and cost[found[0]] + cost[found[1]] == min(pairs)
