"""Estimate what houses and flats sell for from earlier sales.

The model works on the logarithm of the price per m2.  It starts from the median
of all earlier sales and adds, level by level, what the next finer group differs
by: department, municipality, property type, size class, and the street.  Each
difference is the median of what is left unexplained, drawn towards zero where a
group has few sales.  A level is one small table, so the trained model is a
Parquet table that later sales can be joined with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from price_trends.config import cut_lineage
from price_trends.operators.median import exact_median, null_safe_join

FIELDS = ("code_departement", "commune", "type_local", "size", "type_de_voie", "voie")
# Groups from coarse to fine; each holds the fields that its sales share.  The
# first level is the median of all sales.
LEVELS = (
    (),
    ("code_departement",),
    ("code_departement", "commune"),
    ("code_departement", "commune", "type_local"),
    ("type_local", "size"),
    ("code_departement", "commune", "type_local", "size"),
    ("code_departement", "commune", "type_de_voie", "voie"),
)
MODEL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FIELDS]
                            + [T.StructField("effect", T.DoubleType()), T.StructField("level", T.IntegerType())])
# A group of this many sales has half of its difference counted.
SHRINKAGE = 4.0
# Bin width of the logarithms of prices, for their medians.
LOG_BIN = 0.2


def _size(surface: str) -> Column:
    """Size class of a home: each is about a fifth larger than the one before."""
    return F.floor(F.log(F.col(surface)) * 5).cast("string")


def _explained(sales: DataFrame, effects: DataFrame, keys: tuple[str, ...], total: str) -> DataFrame:
    """Add a level's effect to ``total``; unknown groups add nothing."""
    if not keys:
        return sales.withColumn(total, F.col(total) + F.lit(effects.first()["effect"]))
    return (null_safe_join(sales, effects, keys, "left")
            .withColumn(total, F.col(total) + F.coalesce("effect", F.lit(0.0))).drop("effect"))


def train_valuation(sales: DataFrame, model: str) -> None:
    """Learn from eligible sales with their street and save the model at ``model``.

    The model has a row per level and group: the group's fields and what it adds
    to the logarithm of the price per m2.  Without sales it is empty.
    """
    known = sales.select(*[F.col(c) for c in FIELDS if c != "size"], _size("surface_bati").alias("size"),
                         F.log("prix_m2").alias("price"), F.lit(0.0).alias("total"))
    parts = known.sparkSession.createDataFrame([], MODEL_SCHEMA)
    for number, keys in enumerate(LEVELS if not known.isEmpty() else ()):
        left = known.withColumn("left", F.col("price") - F.col("total")).withColumn("every", F.lit(1))
        groups = exact_median(left, [*keys, "every"], "left", LOG_BIN)
        pull = F.col("n") / (F.col("n") + SHRINKAGE) if keys else F.lit(1.0)
        effects = cut_lineage(groups.select(*keys, (F.col("median") * pull).alias("effect")))
        parts = parts.unionByName(effects.withColumn("level", F.lit(number)), allowMissingColumns=True)
        if number + 1 < len(LEVELS):
            known = _explained(known, effects, keys, "total")
            # Levels with few groups are joined again at the next one, which costs less than keeping all sales.
            known = cut_lineage(known) if "commune" in keys else known
    parts.write.mode("overwrite").parquet(model)


def estimate_values(sales: DataFrame, model: str) -> DataFrame:
    """Add ``valeur_estimee``, in euros, to each sale.  A model that has learnt from no
    sale estimates none: the result is then empty."""
    levels = sales.sparkSession.read.schema(MODEL_SCHEMA).parquet(model)
    valued = sales.withColumn("size", _size("surface_bati")).withColumn("log_price", F.lit(0.0))
    if levels.isEmpty():
        valued = valued.limit(0)
    else:
        for number, keys in enumerate(LEVELS):
            valued = _explained(valued, levels.where(F.col("level") == number).select(*keys, "effect"), keys, "log_price")
    return valued.withColumn("valeur_estimee", F.exp("log_price") * F.col("surface_bati")).drop("size", "log_price")
