"""Turning points in the price trend of each department."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_trends.operators.median import exact_median

SHORTEST, PENALTY = 12, 3.0


def price_breaks(sales: DataFrame, shortest: int = SHORTEST, penalty: float = PENALTY) -> DataFrame:
    """Stretches of months in which a department's prices follow one straight trend.

    The monthly medians (as logarithms) are divided into stretches of at least
    ``shortest`` months with sales, each with its own least-squares line.  Of all
    divisions the one with the least squared deviations counts, each stretch
    costing ``penalty`` times the series' noise times the logarithm of its length.
    One row per stretch: its first and last month, its number of months and the
    yearly change in percent.  Departments with fewer months are left out.

    The medians are computed over all sales; what is divided per department has
    one row per month.
    """
    months = sales.where(F.col("code_departement").isNotNull()).select(
        F.col("code_departement").alias("code_dept"), F.trunc("date_mutation", "month").alias("month"), "prix_m2")
    medians = exact_median(months, ["code_dept", "month"], "prix_m2")

    def stretches(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month")
        month = np.array([12 * m.year + m.month - 1 for m in series["month"]])

        def first_day(i: int) -> dt.date:
            return dt.date(month[i] // 12, month[i] % 12 + 1, 1)

        found = [(series["code_dept"].iloc[0], first_day(start), first_day(end - 1), end - start, 100 * np.expm1(12 * slope))
                 for start, end, slope in segments(month, np.log(series["median"].to_numpy()), shortest, penalty)]
        return pd.DataFrame(found, columns=["code_dept", "debut", "fin", "n_mois", "evolution_annuelle"], dtype=None if found else object)

    return medians.select("code_dept", "month", "median").groupBy("code_dept").applyInPandas(
        stretches, "code_dept string, debut date, fin date, n_mois long, evolution_annuelle double")


def segments(x: np.ndarray, y: np.ndarray, shortest: int, penalty: float) -> list[tuple[int, int, float]]:
    """Start, end (exclusive) and slope of each segment of the best division."""
    n = len(x)
    if n < max(2, shortest):
        return []
    cost = penalty * np.mean(np.diff(y) ** 2) / 2 * np.log(n)
    x, y = x - x.mean(), y - y.mean()
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (np.ones(n), x, y, x * x, x * y, y * y)]

    def line(start: np.ndarray | int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Squared deviations and slope of the best line from each start to ``end``."""
        k, sx, sy, sxx, sxy, syy = (s[end] - s[start] for s in sums)
        dxx, dxy, dyy = sxx - sx * sx / k, sxy - sx * sy / k, syy - sy * sy / k
        return np.maximum(dyy - dxy * dxy / dxx, 0), dxy / dxx

    # Differences below this are rounding: then fewer segments win.
    equal = 1e-12 * max(1e-12, sums[5][-1])
    best, count, came = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = 0.0
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        totals = best[starts] + line(starts, end)[0] + cost
        near = starts[totals <= totals.min() + equal]
        came[end] = near[count[near].argmin()]
        best[end], count[end] = totals[came[end]], count[came[end]] + 1
    found, end = [], n
    while end:
        found.append((int(came[end]), end, float(line(came[end], end)[1])))
        end = int(came[end])
    return found[::-1]
