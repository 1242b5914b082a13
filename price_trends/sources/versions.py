"""Numbered versions of a table, of which readers only see complete ones.

A load writes the whole new content into a folder of its own,
``versions/version=N``, and never touches an earlier one.  Creating the empty
file ``versions/_complete/N`` makes the version current: one indivisible step of
the file system.  Until then readers get the version before, however the load
ends.  The next load takes the same number and overwrites what a stopped one
left in its folder.

One load runs at a time.  Old versions stay until somebody removes their folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from price_trends.sources.files import hadoop_fs


def versions_folder(store: str) -> str:
    return f"{store.rstrip('/')}/versions"


def version_path(store: str, version: int) -> str:
    return f"{versions_folder(store)}/version={version}"


def complete_versions(spark: SparkSession, store: str) -> list[int]:
    """Numbers of the complete versions, oldest first; none for a store without any."""
    _, path, fs = hadoop_fs(spark, f"{versions_folder(store)}/_complete")
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(path)) if fs.exists(path) else []


def write_version(rows: DataFrame, store: str, fmt: str = "parquet", by: Sequence[str] = ("annee",)) -> int:
    """Write ``rows`` as the store's next version, partitioned ``by`` some columns,
    make it current and return its number."""
    spark = rows.sparkSession
    version = max(complete_versions(spark, store), default=0) + 1
    (rows.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "static")
     .partitionBy(*by).save(version_path(store, version)))
    _, marker, fs = hadoop_fs(spark, f"{versions_folder(store)}/_complete/{version}")
    if not fs.createNewFile(marker):
        raise RuntimeError(f"another load has completed version {version} of {store}")
    return version
