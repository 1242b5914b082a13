"""Exact quantiles and medians per group that hold up when one group is huge.

Spark's ``median`` keeps every distinct value of a group in one aggregation
buffer, so a municipality or department holding a third of all sales would land
in a single task.  Here every group, large or small, takes the same two steps:

1. **Bins.**  Values are sent once, to where their group's bin of fixed width is
   put together; equal ones are counted together there.  A running count over the
   sizes of a group's bins tells in which of them each wanted rank lies.
2. **Values.**  Only those bins are looked into, where they are: a running count
   over their distinct values gives the value at each rank.

The rows of a large group are spread over tasks by bin as well as by group.  Bins
are wide, so that the many small groups have few of them: only the sizes of bins
and the values found are sent after the first step.  All wanted ranks of a group
are read in one pass over its bins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000
# Width of a bin; prices per m2 lie between 500 and 20,000 euros.
BIN_WIDTH = 1000.0


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null matches null; right's key columns are dropped."""
    renamed = right.select(
        *[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)],
        *[c for c in right.columns if c not in keys])
    condition = [left[k].eqNullSafe(renamed[f"_rk{i}"]) for i, k in enumerate(keys)]
    return left.join(renamed, condition, how).drop(*[f"_rk{i}" for i in range(len(keys))])


def values_at_ranks(df: DataFrame, keys: Sequence[str], value: str,
                    ranks: Sequence[Callable[[Column], Column]], bin_width: float = BIN_WIDTH) -> DataFrame:
    """The values at some ranks (from 0) of each group's sorted values.

    Each rank is a function of the group's number of values ``n``.  Returns
    ``keys``, ``n`` and the array ``values``, null where a rank is null or
    outside the group.  Null values do not count, null keys form groups of
    their own.
    """
    keys = list(keys)
    # Inside a struct nulls equal each other, so a bin's rows stay together in the join below.
    place = F.struct(*keys, F.floor(F.col(value) / F.lit(bin_width)).alias("_bin"))
    counted = (df.where(F.col(value).isNotNull()).select(place.alias("_place"), F.col(value).alias("_v"))
               .repartition("_place").groupBy("_place", "_v").agg(F.count(F.lit(1)).alias("_count")))
    by_bin = Window.partitionBy(*[F.col("_place")[k] for k in keys]).orderBy(F.col("_place._bin"))
    whole = by_bin.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_bin.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = (counted.groupBy("_place").agg(F.sum("_count").alias("_size"))
            .select("_place", "_size", F.sum("_size").over(whole).alias("n"),
                    (F.sum("_size").over(before) - F.col("_size")).alias("_below")))
    wanted = F.lit(False)
    for rank in ranks:
        r = rank(F.col("n"))
        wanted = wanted | F.coalesce((F.col("_below") <= r) & (r < F.col("_below") + F.col("_size")), F.lit(False))
    # The first bin stays too, so that a group without any valid rank keeps its row.
    inside = counted.join(bins.where(wanted | (F.col("_below") == 0)).drop("_size"), "_place")
    by_value = Window.partitionBy("_place").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (inside.withColumn("_end", F.col("_below") + F.sum("_count").over(by_value))
              .withColumn("_start", F.col("_end") - F.col("_count")))
    found = [F.max(F.when((F.col("_start") <= rank(F.col("n"))) & (rank(F.col("n")) < F.col("_end")), F.col("_v")))
             for rank in ranks]
    return (placed.groupBy(*[F.col("_place")[k].alias(k) for k in keys])
            .agg(F.max("n").alias("n"), F.array(*found).alias("values")))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    bin_width: float = BIN_WIDTH) -> DataFrame:
    """Exact quantiles of ``value`` for each group of ``keys``.

    For a fraction ``p`` the target position is ``p * (n - 1)`` in the sorted
    values; between two ranks the result is interpolated linearly, as Spark's
    ``percentile`` does.  Returns ``keys``, ``p``, ``n`` and ``value``, one row
    per group and fraction.  Null keys form groups of their own.
    """
    keys, probs = list(keys), [float(p) for p in probs]

    def position(p: float, n: Column) -> Column:
        # As a fraction of whole numbers, so that 0.3 of 9 steps is 2.7 and not a little less.
        share = Fraction(p).limit_denominator(1_000_000)
        return (n - 1) * F.lit(share.numerator) / F.lit(share.denominator)

    ranks = [end for p in probs for end in (lambda n, p=p: F.floor(position(p, n)), lambda n, p=p: F.ceil(position(p, n)))]
    found = values_at_ranks(df, keys, value, ranks, bin_width)
    rows = []
    for i, p in enumerate(probs):
        low, high = F.col("values")[2 * i], F.col("values")[2 * i + 1]
        weight = position(p, F.col("n")) - F.floor(position(p, F.col("n")))
        between = F.when(low == high, low).otherwise(low * (F.lit(1.0) - weight) + high * weight)
        rows.append(F.struct(F.lit(p).alias("p"), between.cast("double").alias("value")))
    return found.select(*keys, "n", F.explode(F.array(*rows)).alias("_q")).select(*keys, "_q.p", "n", "_q.value")


def exact_median(df: DataFrame, keys: Sequence[str], value: str, bin_width: float = BIN_WIDTH) -> DataFrame:
    """Exact median of ``value`` for each group of ``keys``.

    Returns ``keys``, ``n`` (non-null values in the group) and ``median``: the
    middle value, or for an even count the mean of the two middle values.  Null
    keys form groups of their own.
    """
    found = exact_quantiles(df, keys, value, [0.5], bin_width)
    return found.select(*keys, "n", F.col("value").alias("median"))


def approx_median(df: DataFrame, keys: Sequence[str], value: str,
                  accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Median within a rank error of ``1 / accuracy`` of the group size, from one
    mergeable sketch per group: a single pass with partial aggregation."""
    return (df.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.count(value).alias("n"),
                 F.percentile_approx(value, 0.5, accuracy).alias("median")))
