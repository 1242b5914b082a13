"""What a load changes in the trend store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_trends.schema import TREND_COLUMNS, TREND_KEYS


def refresh_diff(new_trends: DataFrame, store: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Key-by-key comparison of freshly computed trends with the stored documents.

    The stored side is first reduced to one entry per key (mean price, summed
    count); the two sides are then full-outer joined with nulls equal.
    """
    old = (store.groupBy(*TREND_KEYS)
           .agg(F.avg("prix_median").alias("old_prix"), F.sum("nb_ventes").cast("long").alias("old_nb"))
           .withColumn("_old", F.lit(True)))
    new = new_trends.select(*TREND_KEYS, F.col("prix_median").alias("new_prix"),
                            F.col("nb_ventes").alias("new_nb"), F.lit(True).alias("_new"))
    old_r = old.select(*[F.col(k).alias(f"_o_{k}") for k in TREND_KEYS], "old_prix", "old_nb", "_old")
    cond = [new[k].eqNullSafe(old_r[f"_o_{k}"]) for k in TREND_KEYS]
    joined = new.join(old_r, cond, "full_outer")
    change = (F.when(F.col("_old").isNull(), F.lit("added"))
              .when(F.col("_new").isNull(), F.lit("removed"))
              .when((F.abs(F.col("new_prix") - F.col("old_prix")) < tolerance)
                    & (F.col("new_nb") == F.col("old_nb")), F.lit("same"))
              .otherwise(F.lit("changed")))
    return joined.select(
        *[F.when(F.col("_new").isNotNull(), F.col(k)).otherwise(F.col(f"_o_{k}")).alias(k)
          for k in TREND_KEYS],
        change.alias("change"), "new_prix", "new_nb", "old_prix", "old_nb")


def upsert_years(store: DataFrame, new_trends: DataFrame) -> DataFrame:
    """The store after merging ``new_trends``: every year the new trends cover is
    replaced whole, keys missing from them included; other years stay as
    stored, duplicates kept.  The set of new years has one row per year, so
    the anti join against it is broadcast."""
    years = new_trends.select("annee").distinct()
    kept = store.select(*TREND_COLUMNS).join(F.broadcast(years), "annee", "left_anti")
    return kept.select(*TREND_COLUMNS).unionByName(new_trends.select(*TREND_COLUMNS))
