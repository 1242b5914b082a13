"""Forecast of each municipality's median price per m2 for the coming year."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from price_trends.config import cut_lineage

PLACE = ["code_dept", "commune"]
# How much a year counts against the one after it, how many sales the department's level
# counts for, and which share of the country's last yearly change is carried on.
DECAYS, PRIORS, MOMENTA = (0.4, 0.7, 1.0), (0.5, 2.0, 6.0, 15.0), (0.0, 0.5, 1.0)
SETTINGS = list(product(DECAYS, PRIORS, MOMENTA))
USUAL_SETTING = SETTINGS.index((0.7, 2.0, 0.5))
# Sales that the country's yearly change counts for in a department's.
MARKET_PRIOR = 30.0
LEAST_CHECKS = 30


def forecast_medians(trends: DataFrame, year: int) -> DataFrame:
    """``prevision``, the median price per m2 expected in ``year``, for every municipality
    with sales before it.

    All past medians of a municipality are brought to the last year's price level by
    the yearly changes of its department, averaged by their number of sales, and
    drawn to the department's average where there are few.  How strongly, is settled
    by the year before: the setting that would have forecast it best from the years
    before that.  Rows of ``year`` or later and without department or municipality
    are not used; without earlier ones the result is empty.
    """
    known = cut_lineage(trends.where(F.col("annee") < year).dropna(subset=[*PLACE, "annee", "prix_median"])
                        .select(*PLACE, "annee", F.ln("prix_median").alias("price"), F.col("nb_ventes").cast("double").alias("n")))
    last = known.agg(F.max("annee")).first()[0]
    if last is None:
        return known.select(*PLACE, F.lit(0.0).alias("prevision"))
    setting = _best_setting(known, last)
    return _estimates(known).select(*PLACE, F.exp(F.col("estimates")[setting]).alias("prevision"))


def _best_setting(known: DataFrame, last: int) -> int:
    """The setting with the smallest median error over the last known year."""
    before = known.where(F.col("annee") < last)
    if before.isEmpty():
        return USUAL_SETTING
    truth = known.where(F.col("annee") == last).select(*PLACE, F.col("price").alias("truth"))
    errors = (_estimates(before).join(truth, PLACE).select("truth", F.posexplode("estimates").alias("setting", "estimate"))
              .groupBy("setting").agg(F.percentile_approx(F.abs(F.exp(F.col("estimate") - F.col("truth")) - 1), 0.5).alias("error"),
                                      F.count(F.lit(1)).alias("checks")))
    found = errors.where(F.col("checks") >= LEAST_CHECKS).orderBy("error", "setting").first()
    return found["setting"] if found else USUAL_SETTING


def _estimates(known: DataFrame) -> DataFrame:
    """For each municipality the logarithm of next year's median under every setting."""
    history = Window.partitionBy(*PLACE).orderBy("annee")
    before, n_before = F.lag("price").over(history), F.lag("n").over(history)
    changes = (known.select("code_dept", "annee", (F.col("price") - before).alias("change"), (F.col("n") * n_before / (F.col("n") + n_before)).alias("weight"),
                            (F.col("annee") - F.lag("annee").over(history)).alias("gap"))
               .where("gap = 1").groupBy("code_dept", "annee").agg(F.sum(F.col("change") * F.col("weight")).alias("change"), F.sum("weight").alias("weight")))
    changes = cut_lineage(changes)
    first, last = known.agg(F.min("annee"), F.max("annee")).first()
    # One number per year.
    country = {r["annee"]: r["change"] for r in
               changes.groupBy("annee").agg((F.sum("change") / F.sum("weight")).alias("change")).collect()}
    years = F.create_map(*[F.lit(x) for y in range(first, last + 1) for x in (y, float(country.get(y, 0.0)))])
    market = (known.select("code_dept").distinct().withColumn("annee", F.explode(F.sequence(F.lit(first), F.lit(last))))
              .join(changes, ["code_dept", "annee"], "left")
              .select("code_dept", "annee", ((F.coalesce("change", F.lit(0.0)) + MARKET_PRIOR * years[F.col("annee")])
                                             / (F.coalesce("weight", F.lit(0.0)) + MARKET_PRIOR)).alias("change")))
    later = Window.partitionBy("code_dept").orderBy(F.col("annee").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rises = market.select("code_dept", "annee", F.coalesce(F.sum("change").over(later), F.lit(0.0)).alias("rise"))

    def weight(decay: float) -> Column:
        return F.col("n") * F.pow(F.lit(decay), F.lit(last) - F.col("annee"))

    today = known.join(rises, ["code_dept", "annee"]).withColumn("today", F.col("price") + F.col("rise"))
    places = today.groupBy(*PLACE).agg(*[x for i, d in enumerate(DECAYS) for x in (
        F.sum(weight(d)).alias(f"w{i}"), F.sum(weight(d) * F.col("today")).alias(f"s{i}"))])
    departments = places.groupBy("code_dept").agg(*[(F.sum(f"s{i}") / F.sum(f"w{i}")).alias(f"d{i}") for i in range(len(DECAYS))])
    momentum = float(country.get(last, 0.0))
    return places.join(departments, "code_dept").select(*PLACE, F.array(*[
        (F.col(f"s{i}") + prior * F.col(f"d{i}")) / (F.col(f"w{i}") + prior) + share * momentum
        for i, prior, share in ((DECAYS.index(d), p, m) for d, p, m in SETTINGS)]).alias("estimates"))
