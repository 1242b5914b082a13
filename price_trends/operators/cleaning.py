"""From raw lines to typed, normalised lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from price_trends.config import DEFAULT_RULES, Rules
from price_trends.functions import (
    is_selected_path,
    normalize_name,
    parse_date,
    parse_decimal_comma,
    sale_year,
)


def selected_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines of files a folder read takes (see ``is_selected_path``).

    Used on tables that hold the lines of a whole folder, sub-folders and
    hidden copies included; a folder read applies the same rule when listing.
    """
    return lines.where(is_selected_path("source_file"))


def clean_expressions(rules: Rules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """(name, expression over raw columns) for each column of clean lines."""
    date = parse_date("date_mutation", rules.date_format)
    return [
        ("source_file", F.col("source_file")),
        ("code_departement", F.col("code_departement")),
        ("commune", normalize_name("commune")),
        ("nature_mutation", F.col("nature_mutation")),
        ("type_local", F.col("type_local")),
        ("valeur_fonciere", parse_decimal_comma("valeur_fonciere")),
        ("surface_bati", parse_decimal_comma("surface_reelle_bati")),
        ("date_mutation", date),
        ("annee", sale_year(date)),
    ]


def clean_transactions(raw: DataFrame, rules: Rules = DEFAULT_RULES,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Type and normalise every line without dropping any.

    The commune is trimmed and upper-cased, value and built area become doubles
    (decimal comma), the sale date a DATE and its year an INT.  Text that does
    not parse becomes null.  ``keep`` names raw columns to carry along
    unchanged.  One projection, so Spark fuses it with the scan and prunes
    every other raw column.
    """
    return raw.select(*[expr.alias(name) for name, expr in clean_expressions(rules)], *keep)
