"""Parquet tables: raw lines, the trend store and the selections log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from price_trends.schema import RAW_COLUMNS, RAW_SCHEMA, SELECTIONS_SCHEMA, TREND_COLUMNS, TRENDS_SCHEMA
from price_trends.sources.versions import complete_versions, version_path, versions_folder

VERSIONS_SCHEMA = T.StructType([*TRENDS_SCHEMA.fields, T.StructField("version", T.IntegerType())])


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of raw lines (``source_file`` plus the 23 string fields),
    read under the declared schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def read_store(spark: SparkSession, path: str, fmt: str = "parquet", version: int | None = None,
               **options: str) -> DataFrame:
    """The trend store under its declared schema, without the document id.

    A store that is loaded in versions gives its newest complete one, or the
    ``version`` asked for; any other folder or table is read as it is.

    Never inferred: ``01`` stays a string, and an empty or partitioned store
    reads the same way.  Any partition column other than the declared ones is
    left out.
    """
    complete = complete_versions(spark, path)
    if version is not None and version not in complete:
        raise ValueError(f"{path} has no complete version {version}")
    if complete:
        path = version_path(path, version or complete[-1])
    reader = spark.read.schema(TRENDS_SCHEMA).format(fmt).options(**options)
    return reader.load(path).select(*TREND_COLUMNS)


def read_versions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The rows of all complete versions of a store, each with its ``version``."""
    complete = complete_versions(spark, path)
    if not complete:
        return spark.createDataFrame([], VERSIONS_SCHEMA)
    # The version is a partition column, so that folders of unfinished loads are never opened.
    rows = spark.read.schema(VERSIONS_SCHEMA).format(fmt).load(versions_folder(path))
    return rows.where(F.col("version").isin(complete)).select("version", *TREND_COLUMNS)


def cached_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The store loaded once and kept in executor memory for repeated dashboard
    queries; call ``unpersist()`` after a reload."""
    return read_store(spark, path, fmt).cache()


def read_selections(spark: SparkSession, path: str) -> DataFrame:
    """The dashboard's selections log under its declared schema."""
    return spark.read.schema(SELECTIONS_SCHEMA).parquet(path).select(
        *[F.col(f.name) for f in SELECTIONS_SCHEMA.fields])
