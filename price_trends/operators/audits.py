"""Audits of the raw lines: file selection, parse failures, name spellings and
late lines.  Each is one scan and one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_trends.config import DEFAULT_RULES, Rules
from price_trends.functions import is_selected_path, normalize_name
from price_trends.operators.cleaning import clean_expressions
from price_trends.operators.eligibility import is_eligible

PARSED_FIELDS = (
    ("valeur_fonciere", "valeur_fonciere"),
    ("surface_reelle_bati", "surface_bati"),
    ("date_mutation", "date_mutation"),
)


def source_files(lines: DataFrame) -> DataFrame:
    """Every file name of the folder, whether a folder read takes it, and its
    line count."""
    return (lines.groupBy("source_file")
            .agg(F.count(F.lit(1)).cast("long").alias("n_lines"))
            .select("source_file", is_selected_path("source_file").alias("selected"), "n_lines"))


def parse_failures(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per file and parsed field: lines lacking the field, and lines whose text
    does not parse.  Three rows per file, zeros included."""
    typed = dict(clean_expressions(rules))
    aggs = []
    for i, (raw_name, clean_name) in enumerate(PARSED_FIELDS):
        raw = F.col(raw_name)
        aggs.append(F.count_if(raw.isNull()).alias(f"m{i}"))
        aggs.append(F.count_if(raw.isNotNull() & typed[clean_name].isNull()).alias(f"u{i}"))
    per_file = lines.groupBy("source_file").agg(*aggs)
    stack = ", ".join(f"'{raw_name}', m{i}, u{i}" for i, (raw_name, _) in enumerate(PARSED_FIELDS))
    return per_file.selectExpr(
        "source_file", f"stack({len(PARSED_FIELDS)}, {stack}) AS (field, n_missing, n_unparseable)"
    ).select("source_file", "field", F.col("n_missing").cast("long"), F.col("n_unparseable").cast("long"))


def commune_spellings(lines: DataFrame) -> DataFrame:
    """Which raw spellings merge into each normalised name, with line counts."""
    return (lines.where(F.col("commune").isNotNull())
            .groupBy("code_departement", normalize_name("commune").alias("commune"),
                     F.col("commune").alias("raw_commune"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_lines")))


def lines_by_file_and_year(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per (file, sale year): lines and eligible sales, so late lines stand out."""
    clean = lines.select(*[expr.alias(name) for name, expr in clean_expressions(rules)])
    return (clean.groupBy("source_file", "annee")
            .agg(F.count(F.lit(1)).cast("long").alias("n_lines"),
                 F.count_if(is_eligible(rules)).cast("long").alias("n_eligible")))
