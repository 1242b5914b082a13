"""The most similar earlier sales of every home, as a valuer looks for them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from price_trends.config import cut_lineage

REACH_DAYS, COMPARABLES = 730, 5
PLACE = ["home", "code_departement", "code_commune"]
# Sales of as many municipalities as are compared in one call, about.
SALES_TOGETHER = 20_000
# Cells of the table in which a group's targets and their candidates are compared at a time.
BLOCK_CELLS = 2_000_000


def comparable_sales(sales: DataFrame, year: int, k: int = COMPARABLES, reach: int = REACH_DAYS) -> DataFrame:
    """Every home sold in ``year`` beside the ``k`` most similar sales before it.

    ``sales`` are whole sales.  Those of exactly one home count.  Candidates are of the same
    kind and municipality and 1 to ``reach`` days older; the nearest in built area
    are taken, of equally near ones the latest, then the cheapest per m2.  Adds
    their number, their median price per m2 and how far the sale lies from it in
    percent (both null without any).  A null department or municipality matches
    nothing.

    Of the candidates with one area and day only the ``k`` cheapest can be taken, so no
    more are kept: a municipality then holds a few for each area and day, however
    much is sold there.  Sales with one area and day share their comparables.
    Small municipalities are compared many at a time.
    """
    columns = sales.columns
    homes = cut_lineage(sales.where(F.col("n_maisons") + F.col("n_appartements") == 1).withColumn("home", F.col("n_maisons") == 1))
    together = F.pmod(F.xxhash64(*PLACE), F.lit(homes.count() // SALES_TOGETHER + 1)).alias("together")
    placed = homes.dropna(subset=PLACE)
    first = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    cheapest = Window.partitionBy(*PLACE, "surface_bati", "date_mutation").orderBy("prix_m2")
    day = F.unix_date("date_mutation").alias("day")
    candidates = (placed.where((F.year("date_mutation") <= year) & (F.col("date_mutation") >= F.date_sub(first, reach)))
                  .withColumn("place", F.row_number().over(cheapest)).where(F.col("place") <= k)
                  .select(together, *[F.col(c).alias(f"known_{c}") for c in PLACE], F.col("surface_bati").alias("area"), day, "prix_m2"))
    targets = placed.where(F.year("date_mutation") == year).select(*PLACE, "surface_bati", day).distinct().select(together, "*")

    def compare(asked: pa.Table, known: pa.Table) -> pa.Table:
        if not asked.num_rows or not known.num_rows:
            return nothing
        asked = asked.drop_columns(["together"])
        places = pa.concat_tables([asked.select(PLACE), known.select([f"known_{c}" for c in PLACE]).rename_columns(PLACE)]).to_pandas().groupby(PLACE).ngroup().to_numpy()
        asked_area, asked_day = (asked.column(c).to_numpy() for c in ("surface_bati", "day"))
        found = nearest_prices(asked_area, asked_day, *(known.column(c).to_numpy() for c in ("area", "day", "prix_m2")), k, reach,
                               places[:asked.num_rows], places[asked.num_rows:])
        number = np.isfinite(found).sum(1)
        middle = np.nanmedian(np.where(number[:, None] > 0, found, 0), axis=1)
        result = asked.append_column("n_comparables", pa.array(number, pa.int64())).append_column("prix_m2_comparables", pa.array(middle, pa.float64()))
        # A sale without comparables gets no row here.
        return result.filter(pa.array(number > 0))

    kinds = "home boolean, code_departement string, code_commune string, surface_bati double, day int, n_comparables long, prix_m2_comparables double"
    nothing = pa.table({"home": pa.array([], pa.bool_()), "code_departement": pa.array([], pa.string()), "code_commune": pa.array([], pa.string()),
                        "surface_bati": pa.array([], pa.float64()), "day": pa.array([], pa.int32()), "n_comparables": pa.array([], pa.int64()),
                        "prix_m2_comparables": pa.array([], pa.float64())})
    compared = (targets.groupBy("together").cogroup(candidates.groupBy("together")).applyInArrow(compare, kinds)
                .withColumn("date_mutation", F.date_from_unix_date("day")).drop("day"))
    sold = homes.where(F.year("date_mutation") == year)
    return (sold.join(compared, [*PLACE, "surface_bati", "date_mutation"], "left")
            .select(*columns, F.coalesce("n_comparables", F.lit(0).cast("long")).alias("n_comparables"), "prix_m2_comparables",
                    ((F.col("prix_m2") - F.col("prix_m2_comparables")) / F.col("prix_m2_comparables") * 100).alias("ecart")))


def nearest_prices(asked_area: np.ndarray, asked_day: np.ndarray, area: np.ndarray, day: np.ndarray, price: np.ndarray,
                   k: int, reach: int, asked_place: np.ndarray | None = None, place: np.ndarray | None = None) -> np.ndarray:
    """Prices of each target's ``k`` nearest candidates in its place, NaN where there are fewer.

    Places are numbers; without them, all is in one place.  Candidates stand in order of their place and area.  Each target looks at as many on either
    side as it takes until all that are left out differ more than its ``k``-th.
    """
    if asked_place is None or place is None:
        asked_place, place = np.zeros(len(asked_area), int), np.zeros(len(area), int)
    order = np.lexsort((area, place))
    place, area, day, price = place[order], area[order], day[order], price[order]
    areas = np.unique(np.concatenate([area, asked_area]))
    middle = np.searchsorted(place * len(areas) + np.searchsorted(areas, area), asked_place * len(areas) + np.searchsorted(areas, asked_area))
    first, end = np.searchsorted(place, asked_place), np.searchsorted(place, asked_place, "right")
    found = np.full((len(asked_area), k), np.nan)
    open_, width = np.arange(len(asked_area)), 16
    while len(open_) and len(area):
        left = []
        for start in range(0, len(open_), max(1, BLOCK_CELLS // (2 * width))):
            rows = open_[start:start + max(1, BLOCK_CELLS // (2 * width))]
            places = middle[rows, None] + np.arange(-width, width)
            inside = (places >= first[rows, None]) & (places < end[rows, None])
            places = places.clip(0, len(area) - 1)
            age = asked_day[rows, None] - day[places]
            apart = np.where(inside & (age >= 1) & (age <= reach), np.abs(area[places] - asked_area[rows, None]), np.inf)
            best = np.lexsort((price[places], age, apart))[:, :k]
            last = np.take_along_axis(apart, best, 1)
            prices = np.take_along_axis(price[places], best, 1)
            found[rows, :prices.shape[1]] = np.where(np.isfinite(last), prices, np.nan)
            low, high = middle[rows] - width - 1, middle[rows] + width
            beyond = np.minimum(np.where(low >= first[rows], np.abs(area[low.clip(0)] - asked_area[rows]), np.inf),
                                np.where(high < end[rows], np.abs(area[high.clip(max=len(area) - 1)] - asked_area[rows]), np.inf))
            left.append(rows[(beyond < np.inf) & (last[:, -1] >= beyond)])
        open_, width = np.concatenate(left), 2 * width
    return found
