"""Column expressions: each maps Columns to a Column with built-in Spark functions,
so they stay inside whole-stage code generation."""

from price_trends.functions.expressions import (
    is_selected_path,
    normalize_name,
    parse_date,
    parse_decimal_comma,
    pct_change,
    round_price,
    sale_year,
    unit_price,
)

__all__ = [
    "is_selected_path", "normalize_name", "parse_date", "parse_decimal_comma",
    "pct_change", "round_price", "sale_year", "unit_price",
]
