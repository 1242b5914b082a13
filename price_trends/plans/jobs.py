"""End-to-end jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``mutations.parquet`` (raw lines of a source folder, one row per line with its
``source_file``), ``historique.parquet`` (the same for a longer history),
``tendances.parquet`` (the trend store's documents) and ``selections.parquet``
(the dashboard's selections log).  Jobs return DataFrames.
Those that compute medians parse the raw lines once when they are called and keep
the sales in the shared checkpoint folder; the others run when the caller acts.

Jobs over raw lines only see lines of files a folder read would select.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from price_trends.config import DEFAULT_RULES, END_YEAR, MATRIX_YEARS, START_YEAR, TOP_K, Rules, cut_lineage, shared_work_dir
from price_trends.functions import normalize_name
from price_trends.operators import (
    analytics,
    audits,
    comparables,
    eligibility,
    forecast,
    price_sketches,
    selections,
    store_changes,
    trends,
    valuation,
    visits,
)
from price_trends.operators import price_breaks as breaks
from price_trends.operators import price_index as index
from price_trends.operators import whole_sales as sales
from price_trends.operators.cleaning import clean_transactions as _clean
from price_trends.operators.cleaning import selected_lines
from price_trends.plans.staging import materialized_sales, trend_sales
from price_trends.sources.store import refresh_trends, write_quarantine
from price_trends.sources.tables import read_lines_table, read_selections, read_versions, read_store as _read_store

DEFAULT_DEPT = "33"
DEFAULT_COMMUNE = "MONTFÉRAC-LA-SOURCE"


def _table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def all_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines_table(spark, _table(tables_dir, "mutations"))


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selected_lines(all_lines(spark, tables_dir))


def history_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selected_lines(read_lines_table(spark, _table(tables_dir, "historique")))


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_store(spark, _table(tables_dir, "tendances"))


def selections_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_selections(spark, _table(tables_dir, "selections"))


def _eligible(spark: SparkSession, tables_dir: str, rules: Rules) -> DataFrame:
    return eligibility.eligible_sales(_clean(lines(spark, tables_dir), rules), rules)


def _sales(spark: SparkSession, tables_dir: str, rules: Rules) -> DataFrame:
    """Eligible sales as the trend computations read them, parsed once."""
    return materialized_sales(lines(spark, tables_dir), rules)


# Raw lines and cleaning ---------------------------------------------------

def source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.source_files(all_lines(spark, tables_dir))


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines(spark, tables_dir)


def clean_transactions(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _clean(lines(spark, tables_dir), rules)


def eligible_sales(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _eligible(spark, tables_dir, rules)


def filter_funnel(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return eligibility.filter_funnel(_clean(lines(spark, tables_dir), rules), rules)


def rejected_lines(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES,
                   quarantine: str | None = None) -> DataFrame:
    """Write the rejected lines to a quarantine table, by default a new one in the
    shared work folder, and return it."""
    rejected = eligibility.rejected_lines(lines(spark, tables_dir), rules)
    path = quarantine or shared_work_dir(spark, "quarantine")
    write_quarantine(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path).select(*rejected.columns)


def parse_failures(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return audits.parse_failures(lines(spark, tables_dir), rules)


def commune_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.commune_spellings(lines(spark, tables_dir))


def lines_by_file_and_year(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return audits.lines_by_file_and_year(lines(spark, tables_dir), rules)


# Trends from raw lines ----------------------------------------------------

def yearly_trends(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.yearly_trends(_sales(spark, tables_dir, rules))


def yearly_trends_per_file(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.yearly_trends_per_file(_sales(spark, tables_dir, rules))


def department_yearly_trends(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.department_yearly_trends(_sales(spark, tables_dir, rules))


def yearly_trends_by_property_type(spark: SparkSession, tables_dir: str,
                                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.yearly_trends_by_property_type(_sales(spark, tables_dir, rules))


def yearly_trends_by_commune_code(spark: SparkSession, tables_dir: str,
                                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.yearly_trends_by_commune_code(_sales(spark, tables_dir, rules))


def monthly_department_trends(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.monthly_department_trends(_sales(spark, tables_dir, rules))


def price_per_m2_deciles(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.price_per_m2_deciles(_sales(spark, tables_dir, rules))


def price_per_m2_deciles_by_property_type(spark: SparkSession, tables_dir: str,
                                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.price_per_m2_deciles(_sales(spark, tables_dir, rules), ("type_local",))


def growth_confidence(spark: SparkSession, tables_dir: str, start: int = START_YEAR, end: int = END_YEAR,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.growth_confidence(_sales(spark, tables_dir, rules), start, end)


def sales_by_disposition(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    clean = _clean(lines(spark, tables_dir), rules, keep=sales.STREET)
    return sales.sales_by_disposition(eligibility.eligible_sales(clean, rules))


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.apply_corrections(lines(spark, tables_dir))


def whole_sales(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sales.whole_sales(lines(spark, tables_dir), rules)


def resold_houses(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sales.resold_houses(sales.whole_sales(lines(spark, tables_dir), rules, together=sales.HOUSE))


def estimate_sale_values(spark: SparkSession, tables_dir: str, year: int = END_YEAR, rules: Rules = DEFAULT_RULES,
                         model: str | None = None) -> DataFrame:
    """Learn values from the sales before ``year``, save the model (by default in the
    shared work folder) and estimate every sale of that year."""
    clean = _clean(lines(spark, tables_dir), rules, keep=("type_de_voie", "voie"))
    every = cut_lineage(eligibility.eligible_sales(clean, rules))
    path = model or shared_work_dir(spark, "valuation-model")
    valuation.train_valuation(every.where(F.col("annee") < year), path)
    return valuation.estimate_values(every.where(F.col("annee") == year), path).select(
        F.col("code_departement").alias("code_dept"), "commune", "type_local", "surface_bati", "valeur_fonciere", "valeur_estimee")


def price_index(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Yearly price level per department, from the houses of the long history sold more than once."""
    return index.price_index(sales.resold_houses(sales.whole_sales(history_lines(spark, tables_dir), rules, together=sales.HOUSE)))


def price_breaks(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Months of the long history in which a department's price trend turns."""
    return breaks.price_breaks(materialized_sales(history_lines(spark, tables_dir), rules))


def comparable_sales(spark: SparkSession, tables_dir: str, year: int = END_YEAR, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every home sold in ``year`` beside the most similar sales of the two years before."""
    return comparables.comparable_sales(whole_sales(spark, tables_dir, rules), year)


def trend_sketches(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES, table: str | None = None) -> DataFrame:
    """Summarise each file's prices into a table, by default a new one in the shared
    work folder, and read the quartiles of all levels from the summaries alone."""
    path = table or shared_work_dir(spark, "price-sketches")
    price_sketches.add_file_sketches(_eligible(spark, tables_dir, rules), path)
    return price_sketches.sketched_quartiles(price_sketches.read_file_sketches(spark, path))


def trend_forecast(spark: SparkSession, tables_dir: str, year: int = END_YEAR, rules: Rules = DEFAULT_RULES,
                   coming: str | None = None) -> DataFrame:
    """Forecast the medians of ``year`` from the years before it, beside the true ones.

    The forecast of the year after it, from all years up to ``year``, is written to the table
    ``coming``, by default a new one in the shared work folder.
    """
    every = cut_lineage(yearly_trends(spark, tables_dir, rules))
    forecast.forecast_medians(every, year + 1).write.mode("overwrite").parquet(coming or shared_work_dir(spark, f"forecast-{year + 1}"))
    truth = every.where(F.col("annee") == year).dropna(subset=["code_dept", "commune"]).select(
        "code_dept", "commune", F.col("prix_median").alias(f"prix_{year}"))
    return forecast.forecast_medians(every, year).join(truth, ["code_dept", "commune"], "left")


def versioned_store(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES, target: str | None = None) -> DataFrame:
    """Load a store three times and return all its versions: the documents stored so far,
    the trends of the ordinary files, and those after the correction files."""
    path, raw = target or shared_work_dir(spark, "versioned-store"), lines(spark, tables_dir)
    refresh_trends(store(spark, tables_dir), path)
    refresh_trends(trends.yearly_trends(trend_sales(raw.where(~sales.is_correction()), rules)), path)
    refresh_trends(trends.yearly_trends(trend_sales(sales.apply_corrections(raw), rules)), path)
    return read_versions(spark, path)


def approx_yearly_trends(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.approx_yearly_trends(_eligible(spark, tables_dir, rules))


def trend_documents(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.trend_documents(yearly_trends(spark, tables_dir, rules))


def load_summary(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.load_summary(trends.trend_keys(_eligible(spark, tables_dir, rules)))


def batch_preview(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES, n: int = 5) -> DataFrame:
    return trends.batch_preview(yearly_trends_per_file(spark, tables_dir, rules), n)


def keys_spanning_files(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trends.keys_spanning_files(_sales(spark, tables_dir, rules))


def raw_to_top_growth_by_department(spark: SparkSession, tables_dir: str, start: int = START_YEAR,
                                    end: int = END_YEAR, k: int = TOP_K,
                                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    return analytics.top_growth_by_department(yearly_trends(spark, tables_dir, rules), start, end, k)


def raw_to_top_growth_per_file(spark: SparkSession, tables_dir: str, start: int = START_YEAR,
                               end: int = END_YEAR, k: int = TOP_K,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Growth ranking over a store loaded file by file: the per-file rows pooled
    into one store, whose duplicate cells the pivot averages."""
    per_file = yearly_trends_per_file(spark, tables_dir, rules).drop("source_file")
    return analytics.top_growth_by_department(per_file, start, end, k)


def raw_to_growth_status(spark: SparkSession, tables_dir: str, start: int = START_YEAR,
                         end: int = END_YEAR, rules: Rules = DEFAULT_RULES) -> DataFrame:
    # Every key has a median; only which keys exist matters here.
    keys = trends.trend_keys(_eligible(spark, tables_dir, rules)).withColumn("prix_median", F.lit(1.0))
    return analytics.growth_status(keys, start, end)


def raw_to_commune_history(spark: SparkSession, tables_dir: str, dept: str = DEFAULT_DEPT,
                           commune: str = DEFAULT_COMMUNE, rules: Rules = DEFAULT_RULES) -> DataFrame:
    own = lines(spark, tables_dir).where((F.col("code_departement") == dept) & (normalize_name("commune") == commune))
    return analytics.commune_history(trends.yearly_trends(materialized_sales(own, rules)), dept, commune)


# The trend store ----------------------------------------------------------

def read_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store(spark, tables_dir)


def price_matrix(spark: SparkSession, tables_dir: str, years=MATRIX_YEARS) -> DataFrame:
    return analytics.price_matrix(store(spark, tables_dir), years)


def year_coverage(spark: SparkSession, tables_dir: str, start: int = START_YEAR, end: int = END_YEAR) -> DataFrame:
    return analytics.year_coverage(store(spark, tables_dir), start, end)


def growth_status(spark: SparkSession, tables_dir: str, start: int = START_YEAR, end: int = END_YEAR) -> DataFrame:
    return analytics.growth_status(store(spark, tables_dir), start, end)


def comparable_communes(spark: SparkSession, tables_dir: str, start: int = START_YEAR,
                        end: int = END_YEAR) -> DataFrame:
    return analytics.comparable_communes(store(spark, tables_dir), start, end)


def top_growth(spark: SparkSession, tables_dir: str, dept: str = DEFAULT_DEPT, start: int = START_YEAR,
               end: int = END_YEAR, k: int = TOP_K) -> DataFrame:
    return analytics.top_growth(store(spark, tables_dir), dept, start, end, k)


def top_growth_by_department(spark: SparkSession, tables_dir: str, start: int = START_YEAR,
                             end: int = END_YEAR, k: int = TOP_K) -> DataFrame:
    return analytics.top_growth_by_department(store(spark, tables_dir), start, end, k)


def commune_history(spark: SparkSession, tables_dir: str, dept: str = DEFAULT_DEPT,
                    commune: str = DEFAULT_COMMUNE) -> DataFrame:
    return analytics.commune_history(store(spark, tables_dir), dept, commune)


def has_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.has_trend(store(spark, tables_dir))


def growth_all_year_pairs(spark: SparkSession, tables_dir: str, years=MATRIX_YEARS) -> DataFrame:
    return analytics.growth_all_year_pairs(store(spark, tables_dir), years)


def list_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.list_departments(store(spark, tables_dir))


def list_communes(spark: SparkSession, tables_dir: str, dept: str = DEFAULT_DEPT) -> DataFrame:
    return analytics.list_communes(store(spark, tables_dir), dept)


def store_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.store_duplicate_keys(store(spark, tables_dir))


def store_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.store_coverage_gaps(store(spark, tables_dir))


def refresh_diff(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return store_changes.refresh_diff(yearly_trends(spark, tables_dir, rules), store(spark, tables_dir))


# Dashboard selections -----------------------------------------------------

def answer_selection_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.answer_selection_history(selections_log(spark, tables_dir), store(spark, tables_dir))


def answer_selection_status(spark: SparkSession, tables_dir: str, start: int = START_YEAR,
                            end: int = END_YEAR) -> DataFrame:
    return selections.answer_selection_status(selections_log(spark, tables_dir), store(spark, tables_dir),
                                              start, end)


def answer_selection_top_growth(spark: SparkSession, tables_dir: str, start: int = START_YEAR,
                                end: int = END_YEAR, k: int = TOP_K) -> DataFrame:
    return selections.answer_selection_top_growth(selections_log(spark, tables_dir),
                                                  store(spark, tables_dir), start, end, k)


def communes_chosen_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.communes_chosen_together(selections_log(spark, tables_dir))


def selection_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visits(visits.choices_by_visit(selections_log(spark, tables_dir)))
