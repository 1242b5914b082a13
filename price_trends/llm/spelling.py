"""Group spelling variants of words: misspelt forms with the word they stand for.

Two words are near if one inserted, deleted or replaced letter makes them equal.
Near words are found through pivotal grams: each word chooses, by dynamic
programming, two of its rarest letter pairs that do not overlap, its pivots.  One
difference leaves at least one of them alone, together with everything on its far
side.  So a word's start up to its first pivot, or its end from its second pivot, also
stands in any near word, at the same distance from that end, and its last letter pair is
among that word's rare ones.  Pivots are looked up among the rare pairs of all other
words under exactly that start or end and the possible lengths; what is found is
verified by its edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_trends.config import cut_lineage

RUN = re.compile("[a-zÀ-ÿ]+")
NO_LETTER = re.compile("[^A-Za-zÀ-ÿ]")
# Letters in a gram, grams of a word's prefix: 2 for each letter that may differ, and one.
GRAM, PREFIX = 2, 3
# Distinct words that a task counts before it gives them out, and characters searched at a time.
COUNTED_WORDS, BLOCK_CHARS = 300_000, 1 << 20


def words_of(text: str) -> Iterator[list[str]]:
    """The words of a text, runs of Latin letters with A to Z in small letters, in bounded lists."""
    start = 0
    while start < len(text):
        # Cut where no word goes on.
        cut = NO_LETTER.search(text, start + BLOCK_CHARS)
        end = cut.start() if cut else len(text)
        # Of bytes, only A to Z are lowered.
        yield RUN.findall(text[start:end].encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))
        start = end


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts.  Every task adds up its own words first."""
    def count(batches):
        counts: Counter[str] = Counter()

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                for words in words_of(value.as_py() or ""):
                    counts.update(words)
                if len(counts) > COUNTED_WORDS:
                    yield result()
                    counts.clear()
        yield result()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pivots(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two grams that do not overlap and are rarest together.

    ``grams`` are places and frequencies, in order of their place.  The dynamic programme
    goes from left to right and keeps the rarest gram that ends before each place.
    """
    best, found, rarest, waiting = None, None, None, []
    for place, frequency in grams:
        while waiting and waiting[0][0] + GRAM <= place:
            ended = waiting.pop(0)
            rarest = ended if rarest is None or ended[1] < rarest[1] else rarest
        if rarest is not None and (best is None or rarest[1] + frequency < best):
            best, found = rarest[1] + frequency, (rarest[0], place)
        waiting.append((place, frequency))
    return found


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct ``word`` values with one difference, each once, with their counts."""
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - (GRAM - 1)), lambda i: F.substring(F.col("word"), i, F.lit(GRAM))))
    # Pairs of 90 letters: at most 8,100 rows.
    frequency = {r["gram"]: r["words"] for r in words.select(gram.alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("words")).collect()}
    shared = words.sparkSession.sparkContext.broadcast(frequency)

    def index(batches):
        frequency = shared.value
        for batch in batches:
            rows = []
            for word, n in zip(*(c.to_pylist() for c in batch.columns)):
                grams = [word[i:i + GRAM] for i in range(len(word) - GRAM + 1)]
                order = [(frequency[g], g) for g in grams]
                last = sorted(order)[PREFIX - 1]
                # With repeated grams all their places count.
                prefix = [(i, o[0]) for i, o in enumerate(order) if o <= last]
                one, two = pivots(prefix)
                limit = f"{last[0]:012d}{last[1]}"
                rows += [(word, n, limit, False, f"{len(word)} {key}") for i, _ in prefix for key in (f"<{word[:i + GRAM]}", f">{word[i:]}")]
                rows += [(word, n, limit, True, f"{length} {key}") for length in range(len(word) - 1, len(word) + 2)
                         for key in (f"<{word[:one + GRAM]}", f">{word[two:]}")]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.string()))],
                                             ["word", "n", "last", "pivot", "key"])

    indexed = cut_lineage(words.select("word", "n").mapInArrow(index, "word string, n long, last string, pivot boolean, key string"))
    one = indexed.where("pivot").select("key", F.col("word").alias("w1"), F.col("n").alias("n1"), F.col("last").alias("last1"))
    two = indexed.where("NOT pivot").select("key", F.col("word").alias("w2"), F.col("n").alias("n2"), F.col("last").alias("last2"))
    # The word with the rarer prefix gives the pivot.
    found = one.join(two, "key").where((F.col("last1") <= F.col("last2")) & (F.col("w1") != F.col("w2")) & (F.levenshtein("w1", "w2", 1) == 1))
    first = F.col("w1") < F.col("w2")
    return found.select(*[F.when(first, F.col(x)).otherwise(F.col(y)).alias(n) for x, y, n in
                          (("w1", "w2", "a"), ("w2", "w1", "b"), ("n1", "n2", "n_a"), ("n2", "n1", "n_b"))]).distinct()


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Every word of the texts with the form it is probably a variant of.

    Words have at least ``least_letters`` letters and ``least_count`` occurrences.  A word's
    ``form`` is the most frequent of its near words (ties: the first in code-point
    order), if that is at least ``times`` as frequent; else null.  ``root`` is the
    word that forms lead to in the end.  ``n``, ``n_near`` and ``form_n`` are the word's
    occurrences, its near words and its form's occurrences.

    Null and empty texts have no words, repeated rows count again, other columns are not
    read, and an empty table gives an empty result.  Needs at least four letters, so
    that two letter pairs can stand apart whichever are the rarest.
    """
    if least_letters < GRAM + PREFIX - 1:
        raise ValueError(f"words need at least {GRAM + PREFIX - 1} letters")
    words = cut_lineage(word_counts(docs, text).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))
    pairs = near_words(words)
    links = pairs.select(F.explode(F.array(*[F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"n_{y}").alias("near_n"))
                                             for x, y in ("ab", "ba")])).alias("l")).select("l.*")
    best = links.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= times * F.col("n")
    formed = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.n")).alias("form_n")))
    return formed.join(_roots(formed), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(formed: DataFrame) -> DataFrame:
    """Where forms lead to, for every word that has one.

    Each round doubles the steps taken.  Counts grow with every step, so there are few.
    """
    roots, open_ = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), True
    while open_:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        open_, roots = not stepped.where("moved").isEmpty(), stepped.select("word", "root")
    return roots
