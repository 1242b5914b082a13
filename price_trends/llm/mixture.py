"""Mix sources to target weights with nested hash thresholds.

Every source gets a target number of words.  It is reached by whole copies of
the source plus one further copy of the documents whose hash lies below a
threshold.  The threshold comes from histograms of words by source and hash
bucket: the running sum finds the bucket in which the budget runs out, and only
that bucket is split more finely in the next round.  Documents are never
sorted, only compared with their source's threshold, and everything runs as
DataFrame operations inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from price_trends.config import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
# Each round splits a bucket in 2 ** BUCKET_BITS; three rounds tell 2 ** 36 hash values apart.
BUCKET_BITS, ROUNDS = 12, 3
HASH_BITS = BUCKET_BITS * ROUNDS
# Up to this many sources (one short row each) the thresholds are broadcast.
BROADCAST_SOURCES = 20_000


def word_count(text: str) -> Column:
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, source: str, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights of
    ``cycle`` in turn.  ``sources`` has one row per source."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.get(weights, F.pmod(place, F.lit(len(cycle)))))


def share_targets(sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target``: the words of all sources shared out by ``weight``, where no
    source gets more than ``max_copies`` times its ``source_size`` and what it
    cannot take is shared again among the others.

    Sources reach their ceiling in the order of size over weight, so one running
    sum in that order finds the level at which everything is given out.  A
    source without words or weight has target 0.
    """
    ceiling = F.col("source_size") * F.lit(float(max_copies))
    sharing = (F.col("weight") > 0) & (F.col("source_size") > 0)
    order = Window.orderBy(F.col("ratio").asc_nulls_last(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sources
            .withColumn("ratio", F.when(sharing, ceiling / F.col("weight")))
            .withColumn("total", F.sum("source_size").over(everything).cast("double"))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum(F.when(sharing, ceiling)).over(before), F.lit(0.0)))
                        / F.sum(F.when(sharing, F.col("weight"))).over(after))
            .withColumn("place", F.row_number().over(order))
            # The first source whose ceiling lies above its level fixes the level of all after it.
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("place", "level")))
                        .over(everything)["level"])
            .withColumn("target", F.when(sharing, F.least(ceiling, F.coalesce(F.col("level") * F.col("weight"), ceiling)))
                        .otherwise(F.lit(0.0)))
            .drop("ratio", "total", "level", "place"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source number ``s``: ``copies`` of everything, and the hash ``limit`` below
    which documents are taken once more."""
    # Whole copies first; what is left of the target is the budget of the hash threshold.
    state = cut_lineage(targets.withColumn("copies", F.least(F.floor(F.col("target") / F.greatest("source_size", F.lit(1))),
                                                             F.lit(MAX_COPIES)).cast("long"))
                        .select("s", "copies", (F.col("target") - F.col("copies") * F.col("source_size")).alias("left"),
                                F.lit(0).cast("long").alias("prefix")))
    for r in range(1, ROUNDS + 1):
        shift = HASH_BITS - r * BUCKET_BITS
        inside = F.shiftright("point", shift + BUCKET_BITS) == F.col("prefix")
        histogram = (sized.join(_small(state.select("s", "prefix")), "s").where(inside)
                     .groupBy("s", F.shiftright("point", shift).alias("bucket")).agg(F.sum("size").alias("words")))
        running = Window.partitionBy("s").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        reached = (histogram.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
                   .join(_small(state.select("s", "left")), "s").where(F.col("before") <= F.col("left"))
                   .groupBy("s").agg(F.max(F.struct("bucket", "before", "words")).alias("b")))
        last = r == ROUNDS
        # The last bucket is taken whole if that comes nearer to the target.
        whole = F.lit(last) & (F.col("b.words") <= 2 * (F.col("left") - F.col("b.before")))
        state = cut_lineage(state.join(reached, "s", "left").select(
            "s", "copies", (F.col("left") - F.coalesce("b.before", F.lit(0))).alias("left"),
            (F.coalesce(F.col("b.bucket"), F.shiftleft("prefix", BUCKET_BITS)) + F.coalesce(whole, F.lit(False)).cast("long")).alias("prefix")))
    return state.select("s", "copies", F.col("prefix").alias("limit"))


def _small(sources: DataFrame) -> DataFrame:
    """Broadcast a table of one row per source only if it is known to be short."""
    return F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources


def mix(docs: DataFrame, key: list[str], text: str = "text", source: str = "source",
        weights=cyclic_weights) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` and return (one row per document, the source plan).

    The first table holds the ``key`` columns, ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``taken`` (words the mix takes, repeats
    counted); the second holds per source what :func:`take` needs.  ``weights``
    adds a ``weight`` column to one row per source.

    A document's place is a hash of its key and text, so reruns agree.  Rows
    equal in key and text are taken or left together.  Null texts have size 0
    and are never taken; null sources form one source.  An empty table gives
    empty tables.
    """
    sized = cut_lineage(docs.select(*[F.col(k).alias(f"k{i}") for i, k in enumerate(key)],
                                    F.col(source).alias("source"), word_count(text).alias("size"),
                                    _point(key, text).alias("point")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(share_targets(weights(sources, "source"), MAX_COPIES).withColumn("s", F.xxhash64("source")))
    numbered = sized.withColumn("s", F.xxhash64("source"))
    plan = cut_lineage(targets.join(_thresholds(numbered.select("s", "point", "size"), targets), "s"))
    rows = numbered.drop("source").join(_small(plan), "s").select(
        *[F.col(f"k{i}").alias(k) for i, k in enumerate(key)], "source", "size", "source_size", "target",
        (F.col("size") * _copies(F.col("point"))).alias("taken"))
    return rows, plan


def _point(key: list[str], text: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), *key, text), 64 - HASH_BITS)


def _copies(point: Column) -> Column:
    return F.col("copies") + (point < F.col("limit")).cast("long")


def take(docs: DataFrame, plan: DataFrame, key: list[str], text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``plan`` takes it, with
    the columns of ``docs``."""
    s, copies, limit = (F.col(f"plan.{c}") for c in ("s", "copies", "limit"))
    times = copies + (_point([f"docs.{k}" for k in key], f"docs.{text}") < limit).cast("long")
    joined = docs.alias("docs").join(_small(plan).alias("plan"), F.xxhash64(F.col(f"docs.{source}")) == s)
    return (joined.where((times > 0) & (word_count(f"docs.{text}") > 0))
            .select(*[F.col(f"docs.`{c}`").alias(c) for c in docs.columns],
                    F.explode(F.array_repeat(F.lit(True), times.cast("int"))).alias("copy of the mix"))
            .drop("copy of the mix"))
