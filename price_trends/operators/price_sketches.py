"""Price quantiles from small stored summaries, one per file and municipality.

Medians do not merge, but quantile sketches do.  Each file adds one sketch (KLL)
per department, municipality and year; its size is bounded however many sales it
covers.  Quantiles at any coarser level come from the stored sketches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from price_trends.schema import TREND_KEYS

# Ranks are off by less than 0.3 % of a group with 99 % certainty; groups of fewer sales are exact.
SKETCH_SIZE = 2000
SKETCHES_SCHEMA = T.StructType([
    T.StructField("code_dept", T.StringType()),
    T.StructField("commune", T.StringType()),
    T.StructField("annee", T.IntegerType()),
    T.StructField("nb_ventes", T.LongType()),
    T.StructField("prices", T.BinaryType()),
    T.StructField("source_file", T.StringType()),
])


def add_file_sketches(sales: DataFrame, table: str, size: int = SKETCH_SIZE) -> None:
    """Summarise the eligible ``sales`` of some files and add them to ``table``.

    A file that the table has already is replaced; no other file is read or written.
    """
    keys = ["source_file", F.col("code_departement").alias("code_dept"), "commune", "annee"]
    sketches = sales.groupBy(*keys).agg(F.count(F.lit(1)).alias("nb_ventes"), F.kll_sketch_agg_double("prix_m2", F.lit(size)).alias("prices"))
    (sketches.select(*[f.name for f in SKETCHES_SCHEMA.fields]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(table))


def read_file_sketches(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SKETCHES_SCHEMA).parquet(table)


def sketched_quartiles(sketches: DataFrame) -> DataFrame:
    """Sales count and quartiles of the price per m2 by municipality, department and
    whole country, each per year.

    ``niveau`` tells the level, ``commune``, ``departement`` or ``pays``; columns that a
    level does not have are null.  A null department or municipality forms a group
    of its own.  An empty table gives an empty result.
    """
    levels = {"commune": list(TREND_KEYS), "departement": ["code_dept", "annee"], "pays": ["annee"]}
    merged = (sketches.groupingSets([[F.col(k) for k in keys] for keys in levels.values()], *TREND_KEYS)
              .agg(F.grouping_id().alias("level"), F.sum("nb_ventes").alias("nb_ventes"), F.kll_merge_agg_double("prices").alias("prices")))
    # The bits of the grouping id tell which keys a level leaves out.
    name = F.element_at(F.create_map(*[F.lit(x) for n, keys in levels.items()
                                       for x in (sum(1 << i for i, k in enumerate(reversed(TREND_KEYS)) if k not in keys), n)]), F.col("level").cast("int"))
    quartiles = [F.kll_sketch_get_quantile_double("prices", F.lit(share)).alias(n) for n, share in (("q1", 0.25), ("mediane", 0.5), ("q3", 0.75))]
    return merged.select(name.alias("niveau"), *TREND_KEYS, "nb_ventes", *quartiles)
