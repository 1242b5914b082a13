"""Thresholds, defaults and session helpers."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Rules:
    """Eligibility rules of a sale.  Every numeric bound is strict.

    The defaults are the thresholds of the trend store: a plain
    ``Vente`` of a house or a flat, more than 15 m2 built, sold above 20,000
    euros, with a parseable date and a price per m2 strictly between 500 and
    20,000 euros.
    """

    nature: str = "Vente"
    property_types: tuple[str, ...] = ("Maison", "Appartement")
    min_surface: float = 15.0
    min_value: float = 20000.0
    price_low: float = 500.0
    price_high: float = 20000.0
    date_format: str = "dd/MM/yyyy"


DEFAULT_RULES = Rules()

# Growth comparison and ranking defaults used by the dashboard.
START_YEAR = 2020
END_YEAR = 2024
TOP_K = 10
# Years shown in the price matrix.
MATRIX_YEARS = (2019, 2020, 2021, 2022, 2023, 2024)


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Session settings the jobs are designed for.

    Adaptive execution re-plans joins at runtime (broadcast when a side turns
    out small, split skewed partitions when one key dominates) and coalesces
    small shuffle partitions.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Remove checkpoint files once their DataFrame is garbage collected.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def build_session(master: str | None = None, app_name: str = "price-trends",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or get) a session with :func:`recommended_conf` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The session's folder for intermediate data, which all executors share: its
    checkpoint folder, or one below its warehouse where it has none."""
    return (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints").rstrip("/")


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under :func:`shared_root`."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, now, and keep it in the shared checkpoint folder.

    Spark removes the files when the DataFrame is no longer referenced (see
    ``recommended_conf``).  The passing disk cache keeps the checkpoint's second
    pass from computing everything again.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    df.persist(StorageLevel.DISK_ONLY)
    kept = df.checkpoint()
    df.unpersist()
    return kept
