"""A yearly price index from homes sold more than once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_index(resales: DataFrame) -> DataFrame:
    """Price level per department and year, 100 in the year of the first purchase.

    Every pair of sales of one house says by how much prices rose between its two
    years.  The levels are those that fit all these rises best (least squares on
    logarithms), so they follow the prices of the same homes.  ``resales`` has the
    columns of ``resold_houses``.  Pairs within one year say nothing and are left
    out; years that no chain of pairs links to the first one have no level.

    The pairs are summed up by their two years first: what is solved per department
    has one row per pair of years, however many houses there are.
    """
    rises = (resales.select(F.col("code_departement").alias("code_dept"), F.year("date_achat").alias("bought"),
                            F.year("date_revente").alias("sold"), F.ln(F.col("prix_revente") / F.col("prix_achat")).alias("rise"))
             .where("bought != sold").groupBy("code_dept", "bought", "sold")
             .agg(F.count(F.lit(1)).alias("pairs"), F.sum("rise").alias("rise")))
    return rises.groupBy("code_dept").applyInPandas(_levels, "code_dept string, annee int, indice double, n_reventes long")


def _levels(rises: pd.DataFrame) -> pd.DataFrame:
    years = np.unique(rises[["bought", "sold"]].to_numpy())
    bought, sold = np.searchsorted(years, rises["bought"]), np.searchsorted(years, rises["sold"])
    pairs = np.zeros((len(years), len(years)))
    np.add.at(pairs, (bought, sold), rises["pairs"])
    np.add.at(pairs, (sold, bought), rises["pairs"])
    gained = np.bincount(sold, rises["rise"], len(years)) - np.bincount(bought, rises["rise"], len(years))
    first = bought.min()
    linked = np.arange(len(years)) == first
    while (more := linked | pairs[linked].any(0)).sum() > linked.sum():
        linked = more
    # Normal equations of the least squares; the first year's level is zero.
    free = np.flatnonzero(linked & (np.arange(len(years)) != first))
    level = np.zeros(len(years))
    level[free] = np.linalg.solve((np.diag(pairs.sum(1)) - pairs)[np.ix_(free, free)], gained[free])
    return pd.DataFrame({"code_dept": rises["code_dept"].iloc[0], "annee": years[linked], "indice": 100 * np.exp(level[linked]),
                         "n_reventes": pairs.sum(1)[linked].astype(int)})
