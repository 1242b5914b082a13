"""Intermediate results computed once, so that the raw text is parsed once per job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_trends.config import DEFAULT_RULES, Rules, cut_lineage, shared_work_dir
from price_trends.operators.cleaning import clean_expressions, clean_transactions
from price_trends.operators.eligibility import (
    REJECTED_RAW_COLUMNS,
    eligible_sales,
    price_per_m2,
    rejection_reason,
)
from price_trends.sources.files import hadoop_fs

SALE_COLUMNS = ("source_file", "code_departement", "code_commune", "commune", "date_mutation", "annee",
                "type_local", "prix_m2")
ELIGIBLE = "eligible"
# Sale columns taken from the raw line unchanged.
RAW_SALE_COLUMNS = ("source_file", "code_commune")


def trend_sales(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible sales for a computation that reads them once, such as the yearly trends:
    they are parsed on the way and not kept."""
    return eligible_sales(clean_transactions(raw, rules, keep=("code_commune",)), rules).select(*SALE_COLUMNS)


def materialized_sales(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible sales reduced to the columns trends need, computed once.

    For results that read them several times: parsing the raw text is the expensive
    part, so all passes read this narrow checkpoint instead.  It also keeps a
    lost executor from sending recomputation back to the raw lines.
    """
    return cut_lineage(trend_sales(raw, rules))


@contextmanager
def classified_lines(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse every line once and split it into (eligible sales, rejected lines), to be
    read inside the ``with`` block.

    Until the block ends, the lines lie in a Parquet table of their own in the shared
    work folder: a sale with its parsed fields, a rejected line with its raw ones.
    """
    typed = [expr.alias(f"_t_{name}") for name, expr in clean_expressions(rules)
             if name != "source_file"]
    outcome = F.coalesce(rejection_reason(rules, prefix="_t_"), F.lit(ELIGIBLE))
    parsed = raw.select(*REJECTED_RAW_COLUMNS, "code_commune", *typed).withColumn("outcome", outcome)
    is_sale = F.col("outcome") == ELIGIBLE
    sale = {c: F.col(c if c in RAW_SALE_COLUMNS else f"_t_{c}") for c in SALE_COLUMNS if c != "prix_m2"}
    sale["prix_m2"] = price_per_m2("_t_")
    kept = parsed.select(
        "outcome", "source_file",
        *[F.when(is_sale, value).alias(f"_sale_{c}") for c, value in sale.items() if c != "source_file"],
        *[F.when(~is_sale, F.col(c)).alias(c) for c in REJECTED_RAW_COLUMNS if c != "source_file"],
    )
    path = shared_work_dir(raw.sparkSession, "classified-lines")
    try:
        kept.write.parquet(path)
        lines = raw.sparkSession.read.schema(kept.schema).parquet(path)
        sales = lines.where(is_sale).select(
            *[F.col(c if c == "source_file" else f"_sale_{c}").alias(c) for c in SALE_COLUMNS])
        rejected = lines.where(~is_sale).select(*REJECTED_RAW_COLUMNS, F.col("outcome").alias("reason"))
        yield sales, rejected
    finally:
        _, folder, files = hadoop_fs(raw.sparkSession, path)
        files.delete(folder, True)
