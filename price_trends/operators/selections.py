"""Answers to the dashboard's logged choices, computed for the whole log at once.

The store side is first reduced to small per-key tables (history size per
commune, status per department, top-k per department); the log is then joined
to them.  The log is skewed (one commune draws a large share of the choices);
adaptive execution splits skewed join partitions or broadcasts the small side
once its real size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_trends.config import END_YEAR, START_YEAR, TOP_K
from price_trends.operators.analytics import growth_status, top_growth_by_department


def answer_selection_history(selections: DataFrame, trends: DataFrame) -> DataFrame:
    """One row per (choice of a commune, matching stored document)."""
    chosen = selections.where(F.col("commune").isNotNull()).select("selection_id", "code_dept", "commune")
    docs = trends.where(F.col("code_dept").isNotNull() & F.col("commune").isNotNull()).select(
        "code_dept", "commune", "annee", "prix_median", "nb_ventes")
    return chosen.join(docs, ["code_dept", "commune"], "inner").select(
        "selection_id", "annee", "prix_median", "nb_ventes")


def history_sizes(trends: DataFrame) -> DataFrame:
    """Documents per named (code_dept, commune)."""
    return (trends.where(F.col("code_dept").isNotNull() & F.col("commune").isNotNull())
            .groupBy("code_dept", "commune").agg(F.count(F.lit(1)).alias("n_docs")))


def status_answers(choices: DataFrame, status: DataFrame, sizes: DataFrame) -> DataFrame:
    """Attach department status and history size to choices (any DataFrame with
    selection_id, code_dept, commune), batch or streaming."""
    with_status = choices.join(status.select("code_dept", "status"), "code_dept", "left")
    with_size = with_status.join(sizes, ["code_dept", "commune"], "left")
    n_history = F.when(F.col("commune").isNull(), F.lit(None).cast("long")).otherwise(
        F.coalesce(F.col("n_docs"), F.lit(0)).cast("long"))
    return with_size.select(
        "selection_id",
        F.coalesce(F.col("status"), F.lit("missing_year")).alias("status"),
        n_history.alias("n_history"),
        (n_history > 1).alias("has_trend"))


def answer_selection_status(selections: DataFrame, trends: DataFrame,
                            start: int = START_YEAR, end: int = END_YEAR) -> DataFrame:
    """One row per choice: its department's growth status ('missing_year' for a
    department the store lacks) and its commune's history size, null when only
    a department was chosen."""
    return status_answers(selections.select("selection_id", "code_dept", "commune"),
                          growth_status(trends, start, end), history_sizes(trends))


def answer_selection_top_growth(selections: DataFrame, trends: DataFrame,
                                start: int = START_YEAR, end: int = END_YEAR,
                                k: int = TOP_K) -> DataFrame:
    """The department's top-k growth ranking repeated for each choice."""
    ranking = top_growth_by_department(trends, start, end, k).select("code_dept", "rank", "commune", "evolution")
    return (selections.select("selection_id", "code_dept")
            .join(ranking, "code_dept", "inner")
            .select("selection_id", "rank", "commune", "evolution"))
