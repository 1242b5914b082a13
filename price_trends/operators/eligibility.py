"""Which lines count as sales, and why the others do not.

The rules are applied in a fixed order.  ``rule_checks`` gives, for each rule,
a null-safe boolean Column; the same list drives the eligible sales, the funnel
of rows left after each rule, and the quarantine of rejected lines, so the
three never disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from price_trends.config import DEFAULT_RULES, Rules
from price_trends.functions import unit_price
from price_trends.operators.cleaning import clean_expressions

# Funnel steps in order; "read" is the step before any rule.
FUNNEL_STEPS = ("read", "nature", "type_local", "surface", "value", "date", "price_band")


def price_per_m2(prefix: str = "") -> Column:
    return unit_price(f"{prefix}valeur_fonciere", f"{prefix}surface_bati")


def rule_checks(rules: Rules = DEFAULT_RULES, prefix: str = "") -> list[tuple[str, Column]]:
    """(rule name, passes) for each rule, in order, over clean-line columns
    (named with ``prefix``).  A null input fails its rule; bounds are strict."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    prix = price_per_m2(prefix)
    checks = [
        ("nature", c("nature_mutation") == F.lit(rules.nature)),
        ("type_local", c("type_local").isin(*rules.property_types)),
        ("surface", c("surface_bati") > F.lit(rules.min_surface)),
        ("value", c("valeur_fonciere") > F.lit(rules.min_value)),
        ("date", c("annee").isNotNull()),
        ("price_band", (prix > F.lit(rules.price_low)) & (prix < F.lit(rules.price_high))),
    ]
    return [(name, F.coalesce(cond, F.lit(False))) for name, cond in checks]


def is_eligible(rules: Rules = DEFAULT_RULES, prefix: str = "") -> Column:
    out = F.lit(True)
    for _, cond in rule_checks(rules, prefix):
        out = out & cond
    return out


def eligible_sales(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean lines that pass every rule, with their unrounded price per m2.

    Repeated lines all stay; houses and flats are pooled.
    """
    return clean.where(is_eligible(rules)).withColumn("prix_m2", price_per_m2())


def filter_funnel(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines left after each rule in turn: one aggregation pass, seven rows."""
    aggs = [F.count(F.lit(1)).alias("s1")]
    passed = F.lit(True)
    for i, (_, cond) in enumerate(rule_checks(rules), start=2):
        passed = passed & cond
        aggs.append(F.count_if(passed).alias(f"s{i}"))
    counts = clean.agg(*aggs)
    stack = ", ".join(
        f"{i}, '{name}', s{i}" for i, name in enumerate(FUNNEL_STEPS, start=1))
    return counts.selectExpr(
        f"stack({len(FUNNEL_STEPS)}, {stack}) AS (step_no, step, rows_left)"
    ).select(
        F.col("step_no").cast("int"), F.col("step"), F.col("rows_left").cast("long"))


def rejection_reason(rules: Rules = DEFAULT_RULES, prefix: str = "") -> Column:
    """First failed rule of a clean line, null for an eligible one.  A line that
    passes the first five rules but not the band is 'price_low' (<= low) or
    'price_high' (>= high), or 'price_missing' where other rules let a line
    without a price per m2 pass."""
    checks = rule_checks(rules, prefix)
    name, cond = checks[0]
    reason = F.when(~cond, F.lit(name))
    for name, cond in checks[1:-1]:
        reason = reason.when(~cond, F.lit(name))
    prix = price_per_m2(prefix)
    return (reason
            .when(prix <= F.lit(rules.price_low), F.lit("price_low"))
            .when(prix >= F.lit(rules.price_high), F.lit("price_high"))
            .when(prix.isNull(), F.lit("price_missing")))


REJECTED_RAW_COLUMNS = (
    "source_file", "date_mutation", "nature_mutation", "valeur_fonciere", "commune",
    "code_departement", "type_local", "surface_reelle_bati",
)


def rejected_lines(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every line that is not an eligible sale, raw fields unchanged, with the
    first rule it fails.  Rejected plus eligible lines give all lines."""
    typed = [expr.alias(f"_t_{name}") for name, expr in clean_expressions(rules)]
    with_types = raw.select(*[F.col(c) for c in REJECTED_RAW_COLUMNS], *typed)
    return (with_types
            .withColumn("reason", rejection_reason(rules, prefix="_t_"))
            .where(F.col("reason").isNotNull())
            .select(*REJECTED_RAW_COLUMNS, "reason"))
