"""Yearly trends: exact median price per m2 and sales count per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from price_trends.config import END_YEAR, START_YEAR
from price_trends.functions import pct_change, round_price
from price_trends.operators.median import approx_median, exact_median, exact_quantiles, null_safe_join, values_at_ranks
from price_trends.schema import TREND_COLUMNS, TREND_KEYS


def _sales(eligible: DataFrame, with_file: bool) -> DataFrame:
    cols = [F.col("code_departement").alias("code_dept"), "commune", "annee", "prix_m2"]
    if with_file:
        cols.insert(0, "source_file")
    return eligible.select(*cols)


def trend_keys(eligible: DataFrame) -> DataFrame:
    """The keys that the yearly trends have, without computing a median."""
    return _sales(eligible, False).select(*TREND_KEYS).distinct()


def yearly_trends(eligible: DataFrame, per_file: bool = False) -> DataFrame:
    """One row per (code_dept, commune, annee): the exact median of the group's
    price per m2, rounded half up to 2 decimals once, and the count of its
    eligible lines.  Files are pooled unless ``per_file``, which adds
    ``source_file`` as the first key (a store loaded file by file).
    Null keys form groups of their own."""
    keys = (["source_file"] if per_file else []) + list(TREND_KEYS)
    med = exact_median(_sales(eligible, per_file), keys, "prix_m2")
    return med.select(
        *keys,
        round_price("median").alias("prix_median"),
        F.col("n").cast("long").alias("nb_ventes"))


def yearly_trends_per_file(eligible: DataFrame) -> DataFrame:
    return yearly_trends(eligible, per_file=True)


def approx_yearly_trends(eligible: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Like ``yearly_trends`` but the median comes from a single sketch pass, within
    a rank error of 1/accuracy of each group's size; counts stay exact."""
    med = approx_median(_sales(eligible, False), list(TREND_KEYS), "prix_m2", accuracy)
    return med.select(
        *TREND_KEYS,
        round_price("median").alias("prix_median"),
        F.col("n").cast("long").alias("nb_ventes"))


def load_summary(trends: DataFrame) -> DataFrame:
    """One row: how many trend rows a load produced and the years they cover
    (both null for an empty load)."""
    return trends.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.min("annee").cast("int").alias("min_annee"),
        F.max("annee").cast("int").alias("max_annee"))


def batch_preview(per_file_trends: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each file's batch, in key order (code-point order,
    nulls first).  A per-group top-n: Spark limits each partition before the
    shuffle, so a large batch never travels whole."""
    order = Window.partitionBy("source_file").orderBy(
        F.col("code_dept").asc_nulls_first(), F.col("commune").asc_nulls_first(),
        F.col("annee").asc_nulls_first())
    return (per_file_trends
            .withColumn("_rn", F.row_number().over(order))
            .where(F.col("_rn") <= n)
            .drop("_rn")
            .select("source_file", *TREND_COLUMNS))


def trend_documents(trends: DataFrame) -> DataFrame:
    """Each trend row as one flat JSON document with all five members; nulls are
    written as null, not left out."""
    return trends.select(
        F.to_json(F.struct(*TREND_COLUMNS), {"ignoreNullFields": "false"}).alias("doc"))


def keys_spanning_files(eligible: DataFrame) -> DataFrame:
    """Trend keys whose eligible sales come from two or more files, with the key's
    global median and count: where per-file and pooled medians can disagree."""
    files = (_sales(eligible, True)
             .groupBy(*TREND_KEYS)
             .agg(F.count_distinct("source_file").alias("n_files"))
             .where(F.col("n_files") >= 2))
    # The number of files goes along as a key, as it is the same for all sales of one.
    spanning = null_safe_join(_sales(eligible, False), files, TREND_KEYS)
    med = exact_median(spanning, [*TREND_KEYS, "n_files"], "prix_m2")
    return med.select(*TREND_KEYS, F.col("n_files").cast("long"), F.col("n").cast("long").alias("nb_ventes"),
                      round_price("median").alias("prix_median"))


def department_yearly_trends(eligible: DataFrame) -> DataFrame:
    """Exact median price per m2 and sales count per department and year, all
    communes pooled.  Department groups are far larger than commune groups
    (one department can hold a large share of all sales), which the two-pass
    median handles without gathering a group in one task."""
    sales = eligible.select(F.col("code_departement").alias("code_dept"), "annee", "prix_m2")
    med = exact_median(sales, ["code_dept", "annee"], "prix_m2")
    return med.select("code_dept", "annee", round_price("median").alias("prix_median"),
                      F.col("n").cast("long").alias("nb_ventes"))


def yearly_trends_by_property_type(eligible: DataFrame) -> DataFrame:
    """The yearly trends with houses and flats kept apart: one row per
    (code_dept, commune, annee, type_local)."""
    sales = eligible.select(F.col("code_departement").alias("code_dept"), "commune", "annee",
                            "type_local", "prix_m2")
    keys = [*TREND_KEYS, "type_local"]
    med = exact_median(sales, keys, "prix_m2")
    return med.select(*keys, round_price("median").alias("prix_median"),
                      F.col("n").cast("long").alias("nb_ventes"))


def yearly_trends_by_commune_code(sales: DataFrame) -> DataFrame:
    """Trends keyed by the official municipality code (department code and
    commune number) instead of the typed name, so that spelling variants of
    one municipality (with or without accents, a trailing tab) merge.

    ``commune`` is the key's most frequent normalised spelling among its
    eligible lines, ties going to the first in code-point order.  Needs the
    ``code_commune`` column next to the eligible sales.
    """
    keys = ["code_dept", "code_commune", "annee"]
    base = sales.select(F.col("code_departement").alias("code_dept"), "code_commune", "annee",
                        "commune", "prix_m2")
    med = exact_median(base, keys, "prix_m2")
    spellings = (base.groupBy(*keys, "commune").agg(F.count(F.lit(1)).alias("_k"))
                 .withColumn("_r", F.row_number().over(
                     Window.partitionBy(*keys).orderBy(F.col("_k").desc(), F.col("commune").asc_nulls_last())))
                 .where(F.col("_r") == 1)
                 .select(*[F.col(k).alias(f"_s_{k}") for k in keys], "commune"))
    named = med.join(spellings, [med[k].eqNullSafe(spellings[f"_s_{k}"]) for k in keys], "inner")
    return named.select(*keys, "commune", round_price("median").alias("prix_median"),
                        F.col("n").cast("long").alias("nb_ventes"))


def monthly_department_trends(sales: DataFrame) -> DataFrame:
    """Exact median price per m2 and sales count per department, year and
    calendar month, to show seasonality inside a year."""
    base = sales.select(F.col("code_departement").alias("code_dept"), "annee",
                        F.month("date_mutation").cast("int").alias("mois"), "prix_m2")
    med = exact_median(base, ["code_dept", "annee", "mois"], "prix_m2")
    return med.select("code_dept", "annee", "mois", round_price("median").alias("prix_median"),
                      F.col("n").cast("long").alias("nb_ventes"))


def price_per_m2_deciles(sales: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Exact deciles (1 to 9) of the price per m2 per department and year (and
    the columns ``by``), interpolated between ranks as Spark's ``percentile`` does
    and rounded half up to 2 decimals, with the group's count of sales: the
    distribution behind the median."""
    keys = ["code_dept", "annee", *by]
    base = sales.select(F.col("code_departement").alias("code_dept"), "annee", *by, "prix_m2")
    q = exact_quantiles(base, keys, "prix_m2", [i / 10 for i in range(1, 10)])
    return q.select(*keys, F.round(F.col("p") * 10).cast("int").alias("decile"),
                    round_price("value").alias("prix_m2"), F.col("n").cast("long").alias("nb_ventes"))


def growth_confidence(sales: DataFrame, start: int = START_YEAR, end: int = END_YEAR) -> DataFrame:
    """Whether a municipality's median price changed by more than chance explains.

    Each year's median has an interval of about 95 %: of ``n`` sorted prices, from
    the ``j``-th smallest to the ``j``-th largest, with ``j`` the whole part of
    ``n / 2 - sqrt(n)``; fewer than eight sales give none.  The verdict is ``rise``
    or ``fall`` only if the two years' intervals do not touch.
    """
    keys = ["code_dept", "commune"]
    base = (_sales(sales, False).where(F.col("annee").isin(start, end)).dropna(subset=keys))

    def edge(n):
        j = F.floor(n / 2 - F.sqrt(n))
        return F.when(j >= 1, j)

    found = values_at_ranks(base, [*keys, "annee"], "prix_m2", [
        lambda n: F.floor((n - 1) / 2), lambda n: F.ceil((n - 1) / 2), lambda n: edge(n) - 1, lambda n: n - edge(n)])
    v = F.col("values")
    years = found.select(*keys, "annee", F.struct(F.col("n").alias("n"), round_price(v[0] * 0.5 + v[1] * 0.5).alias("median"),
                                                  v[2].alias("low"), v[3].alias("high")).alias("year"))
    both = (years.groupBy(*keys).agg(F.max(F.when(F.col("annee") == start, F.col("year"))).alias("s"),
                                     F.max(F.when(F.col("annee") == end, F.col("year"))).alias("e"))
            .where(F.col("s").isNotNull() & F.col("e").isNotNull()))
    return both.select(
        *keys, F.col("s.n").cast("long").alias("n_start"), F.col("e.n").cast("long").alias("n_end"),
        pct_change("s.median", "e.median").alias("evolution"), F.col("s.low").alias("low_start"), F.col("s.high").alias("high_start"),
        F.col("e.low").alias("low_end"), F.col("e.high").alias("high_end"),
        F.when(F.col("e.low") > F.col("s.high"), "rise").when(F.col("e.high") < F.col("s.low"), "fall").otherwise("unclear").alias("verdict"))
