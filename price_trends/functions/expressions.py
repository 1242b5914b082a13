"""Scalar expressions over raw and trend columns.

All of them are null-propagating and never raise on malformed text, whatever
the session's ANSI setting: a value that does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number once its comma has become a dot is made of digits, a
# dot and a sign only.
DECIMAL_CHARACTERS_PATTERN = r"^[0-9.+-]+\z"
# A day-first date with exactly two, two and four digits.
DAY_FIRST_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(c: Column | str) -> Column:
    """Municipality name as stored: U+0020 spaces trimmed at both ends, then upper
    case.  Tabs, no-break spaces and accents stay; a blank name becomes ''."""
    return F.upper(F.trim(_col(c)))


def parse_decimal_comma(c: Column | str) -> Column:
    """Double from a decimal-comma number (``62,5`` -> 62.5); null otherwise.

    Only digits, one dot and a leading sign are accepted: the character check
    rules out what a double cast would also take (exponents, ``NaN``,
    ``Infinity``, padding, type suffixes), and the cast rejects misplaced dots
    or signs.
    """
    dotted = F.replace(_col(c), F.lit(","), F.lit("."))
    return F.when(dotted.rlike(DECIMAL_CHARACTERS_PATTERN), dotted.try_cast("double"))


def parse_date(c: Column | str, fmt: str = "dd/MM/yyyy") -> Column:
    """Date from ``dd/MM/yyyy`` text naming a real calendar day; null otherwise
    (``5/3/2021``, ``2021-03-15`` and ``31/02/2022`` all give null)."""
    raw = _col(c)
    if fmt == "dd/MM/yyyy":
        # Shape checked first; the ISO form then goes through Spark's fast date
        # cast, which rejects days that do not exist (31/02).
        iso = F.concat(F.substring(raw, 7, 4), F.lit("-"), F.substring(raw, 4, 2), F.lit("-"),
                       F.substring(raw, 1, 2))
        return F.when(raw.rlike(DAY_FIRST_DATE_PATTERN), iso.try_cast("date"))
    return F.try_to_date(raw, fmt)


def sale_year(c: Column | str) -> Column:
    """Calendar year of a date, as an INT."""
    return F.year(_col(c)).cast("int")


def unit_price(value: Column | str, surface: Column | str) -> Column:
    """Price per m2 of one line, unrounded; null for a zero surface."""
    return F.try_divide(_col(value), _col(surface))


def round_price(c: Column | str, scale: int = 2) -> Column:
    """Round half up (not half even), as prices are published."""
    return F.round(_col(c), scale)


def pct_change(old: Column | str, new: Column | str) -> Column:
    """Total (not annualised) percent change from ``old`` to ``new``; null when
    ``old`` is zero or either side is null."""
    o, n = _col(old), _col(new)
    return F.try_divide(n - o, o) * F.lit(100.0)


def is_selected_path(c: Column | str) -> Column:
    """Whether a path relative to the source folder names a file the loader reads:
    directly in the folder, ending in ``.txt`` (case-sensitive), and neither
    hidden (``.``) nor temporary (``_``)."""
    p = _col(c)
    return (
        (F.instr(p, "/") == 0)
        & p.endswith(".txt")
        & ~p.startswith(".")
        & ~p.startswith("_")
    )
