"""Dashboard analytics over the trend store: pivot, coverage, growth, rankings,
histories and pick lists.

A *cell* of (code_dept, commune, year) is the unweighted mean of ``prix_median``
over the store's documents of that key, duplicates and copies included, with
``nb_ventes`` ignored: that is what the dashboard's pivot computes.  Documents
with a null code_dept or commune never form cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from price_trends.config import END_YEAR, MATRIX_YEARS, START_YEAR, TOP_K
from price_trends.functions import pct_change

PAIR_KEYS = ("code_dept", "commune")


def _named(trends: DataFrame) -> DataFrame:
    return trends.where(F.col("code_dept").isNotNull() & F.col("commune").isNotNull())


def price_matrix(trends: DataFrame, years: Sequence[int] = MATRIX_YEARS) -> DataFrame:
    """One row per named (code_dept, commune) with a document in ``years``, and a
    ``prix_YYYY`` cell per year (null when the year has no document).

    The year filter is explicit so a store partitioned by year is pruned; the
    pivot values are given so Spark plans a single aggregation.
    """
    years = [int(y) for y in years]
    pivoted = (_named(trends)
               .where(F.col("annee").isin(*years))
               .groupBy(*PAIR_KEYS)
               .pivot("annee", years)
               .agg(F.avg("prix_median")))
    return pivoted.select(*PAIR_KEYS, *[F.col(str(y)).alias(f"prix_{y}") for y in years])


def _start_end_cells(trends: DataFrame, start: int, end: int) -> DataFrame:
    """Cells of the two compared years, one row per named pair having either."""
    return (_named(trends)
            .where(F.col("annee").isin(start, end))
            .groupBy(*PAIR_KEYS)
            .agg(F.avg(F.when(F.col("annee") == start, F.col("prix_median"))).alias("prix_start"),
                 F.avg(F.when(F.col("annee") == end, F.col("prix_median"))).alias("prix_end")))


def year_coverage(trends: DataFrame, start: int = START_YEAR, end: int = END_YEAR) -> DataFrame:
    """Per non-null department: whether some named document has the start year,
    and whether some has the end year."""
    named = F.col("commune").isNotNull()
    return (trends.where(F.col("code_dept").isNotNull())
            .groupBy("code_dept")
            .agg(F.coalesce(F.bool_or(named & (F.col("annee") == start)), F.lit(False)).alias("has_start"),
                 F.coalesce(F.bool_or(named & (F.col("annee") == end)), F.lit(False)).alias("has_end")))


def growth_status(trends: DataFrame, start: int = START_YEAR, end: int = END_YEAR) -> DataFrame:
    """Per non-null department: 'missing_year' when the start or end year has no
    named document, else 'no_comparable' when no commune has both cells, else
    'ok'; with the number of communes having both cells."""
    cells = _start_end_cells(trends, start, end)
    both = F.col("prix_start").isNotNull() & F.col("prix_end").isNotNull()
    per_dept = cells.groupBy("code_dept").agg(F.count_if(both).alias("n_comparable"))
    cov = year_coverage(trends, start, end)
    joined = cov.join(per_dept, "code_dept", "left")
    n = F.coalesce(F.col("n_comparable"), F.lit(0)).cast("long")
    status = (F.when(~F.col("has_start") | ~F.col("has_end"), F.lit("missing_year"))
              .when(n == 0, F.lit("no_comparable"))
              .otherwise(F.lit("ok")))
    return joined.select("code_dept", status.alias("status"), n.alias("n_comparable"))


def comparable_communes(trends: DataFrame, start: int = START_YEAR, end: int = END_YEAR) -> DataFrame:
    """Every named commune priced in both years, with the total percent change
    between the two cells (unrounded; falls kept; a zero start gives no row)."""
    cells = _start_end_cells(trends, start, end)
    evo = pct_change("prix_start", "prix_end")
    return (cells.select(*PAIR_KEYS, "prix_start", "prix_end", evo.alias("evolution"))
            .where(F.col("evolution").isNotNull()))


def rank_growth(growth: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest evolutions of each department, ties broken by commune in
    code-point order, numbered 1..k.  Spark applies the per-department limit on
    each partition before the shuffle (window group limit)."""
    order = Window.partitionBy("code_dept").orderBy(F.col("evolution").desc(), F.col("commune").asc())
    return (growth.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("code_dept", F.col("rank").cast("int"), "commune",
                    "prix_start", "prix_end", "evolution"))


def top_growth_by_department(trends: DataFrame, start: int = START_YEAR, end: int = END_YEAR,
                             k: int = TOP_K) -> DataFrame:
    return rank_growth(comparable_communes(trends, start, end), k)


def top_growth(trends: DataFrame, dept: str, start: int = START_YEAR, end: int = END_YEAR,
               k: int = TOP_K) -> DataFrame:
    """The dashboard's chart for one department; the department filter reaches
    the store scan."""
    return top_growth_by_department(trends.where(F.col("code_dept") == dept), start, end, k)


def commune_history(trends: DataFrame, dept: str, commune: str) -> DataFrame:
    """Every stored document of one commune, exact match, in year order."""
    return (trends.where((F.col("code_dept") == dept) & (F.col("commune") == commune))
            .select("annee", "prix_median", "nb_ventes")
            .orderBy("annee"))


def has_trend(trends: DataFrame) -> DataFrame:
    """Per named commune: its number of documents and whether there are enough
    (more than one) to draw a curve."""
    return (_named(trends).groupBy(*PAIR_KEYS)
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
            .withColumn("has_trend", F.col("n_rows") > 1))


def growth_all_year_pairs(trends: DataFrame, years: Sequence[int] = MATRIX_YEARS) -> DataFrame:
    """Percent change between every pair of years (start < end) for every named
    commune priced in both: the matrix's cells paired row by row, with no join."""
    years = sorted(int(y) for y in years)
    matrix = price_matrix(trends, years)
    pairs = [F.struct(F.lit(s).alias("start_year"), F.lit(e).alias("end_year"),
                      F.col(f"prix_{s}").alias("p_start"), F.col(f"prix_{e}").alias("p_end"))
             for i, s in enumerate(years) for e in years[i + 1:]]
    exploded = matrix.select(*PAIR_KEYS, F.explode(F.array(*pairs)).alias("_p"))
    return (exploded.select(*PAIR_KEYS, "_p.start_year", "_p.end_year",
                            pct_change("_p.p_start", "_p.p_end").alias("evolution"))
            .where(F.col("evolution").isNotNull()))


def list_departments(trends: DataFrame) -> DataFrame:
    """Distinct non-null department codes with their 1-based position in
    code-point order.  The ranked set is the department list, a few hundred
    codes at most, after a distributed distinct."""
    codes = trends.where(F.col("code_dept").isNotNull()).select("code_dept").distinct()
    return codes.select(F.row_number().over(Window.orderBy("code_dept")).cast("int").alias("position"),
                        "code_dept")


def list_communes(trends: DataFrame, dept: str) -> DataFrame:
    """Distinct non-null communes of one department ('' included) with their
    1-based position in code-point order."""
    names = (trends.where((F.col("code_dept") == dept) & F.col("commune").isNotNull())
             .select("commune").distinct())
    return names.select(F.row_number().over(Window.orderBy("commune")).cast("int").alias("position"),
                        "commune")


def store_duplicate_keys(trends: DataFrame) -> DataFrame:
    """Keys held by two or more documents (exact match, nulls grouped), which the
    dashboard silently averages."""
    return (trends.groupBy("code_dept", "commune", "annee")
            .agg(F.count(F.lit(1)).cast("long").alias("n_docs"),
                 F.count_distinct("prix_median").cast("long").alias("n_distinct_prices"),
                 F.avg("prix_median").alias("prix_avg"),
                 F.sum("nb_ventes").cast("long").alias("nb_ventes"))
            .where(F.col("n_docs") >= 2))


def store_coverage_gaps(trends: DataFrame) -> DataFrame:
    """Per named commune, each year between its first and last stored year that
    has no document: the holes a price curve silently bridges.  Each commune
    expands to the years of its own span only."""
    spans = (_named(trends).where(F.col("annee").isNotNull())
             .groupBy(*PAIR_KEYS)
             .agg(F.min("annee").alias("_first"), F.max("annee").alias("_last"),
                  F.collect_set("annee").alias("_years")))
    years = spans.select(*PAIR_KEYS, "_years",
                         F.explode(F.sequence("_first", "_last")).alias("annee"))
    return (years.where(~F.array_contains("_years", F.col("annee")))
            .select(*PAIR_KEYS, F.col("annee").cast("int").alias("missing_annee")))
