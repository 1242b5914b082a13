"""Keep a table of dashboard visits current while choices arrive, in any order.

Each batch of choices is added to a ledger, partitioned by day.  A choice can begin
a visit, extend one or join two, so the visits around the new choices are put
together again from the ledger's days around them, and replace what the table has
at their place.  Other visits and days are not touched.

Every write replaces partitions named after the batch or the day, so a batch
replayed after a failure leaves the same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from price_trends.config import cut_lineage
from price_trends.operators.median import null_safe_join
from price_trends.operators.visits import CHOICE, PAUSE_MINUTES, choices_by_visit, visits
from price_trends.schema import SELECTIONS_SCHEMA
from price_trends.streaming.file_loads import ANY_AGE

LEDGER_SCHEMA = T.StructType([*[f for f in SELECTIONS_SCHEMA.fields if f.name in CHOICE],
                              T.StructField("day", T.IntegerType()), T.StructField("batch_id", T.LongType())])
VISITS_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()), T.StructField("debut", T.TimestampType()), T.StructField("fin", T.TimestampType()),
    T.StructField("n_choix", T.LongType()), T.StructField("n_departements", T.LongType()), T.StructField("n_communes", T.LongType()),
    T.StructField("day", T.IntegerType())])


def _day(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")


def read_visits(spark: SparkSession, table: str) -> DataFrame:
    """The visits that :func:`stream_visits` keeps."""
    return spark.read.schema(VISITS_SCHEMA).parquet(table).where("n_choix > 0").drop("day")


def stream_visits(spark: SparkSession, source: str, table: str, ledger: str, checkpoint: str, pause_minutes: int = PAUSE_MINUTES,
                  available_now: bool = True, max_files_per_trigger: int | None = None, name: str | None = None) -> StreamingQuery:
    """Read choices as a stream of Parquet files and keep ``table`` equal to the visits
    of all choices received.  No choice comes too late."""
    reader = spark.readStream.schema(SELECTIONS_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    spark.createDataFrame([], VISITS_SCHEMA).write.mode("append").partitionBy("day").parquet(table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        received = (batch.select(*CHOICE).dropna(subset=["session_id", "selected_at"]).distinct()
                    .withColumn("day", _day(F.col("selected_at"))).withColumn("batch_id", F.lit(batch_id).cast("long")))
        _write(received, ledger, "day", "batch_id")
        # Read back by the caller's session: a stream's own one can't fit the number of tasks to the data.
        new = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("batch_id") == batch_id)
        if not new.isEmpty():
            _update(new, table, ledger, pause_minutes)

    writer = reader.parquet(source).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _write(rows: DataFrame, path: str, *by: str) -> None:
    # Rows of one day come together first; else each task would write a file for every day.
    rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def _update(new: DataFrame, table: str, ledger: str, pause_minutes: int) -> None:
    spark, pause = new.sparkSession, F.expr(f"INTERVAL {pause_minutes} MINUTES")
    sessions = new.select("session_id").distinct()
    # Days are few, whatever the number of choices.
    days = {r["day"] + near for r in new.select("day").distinct().collect() for near in (-1, 0, 1)}
    while True:
        received = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("day").isin(sorted(days)))
        choices = choices_by_visit(received.join(sessions, "session_id", "left_semi"), pause_minutes)
        touched = null_safe_join(choices, new.select(*CHOICE), CHOICE, "left_semi").select("session_id", "debut").distinct()
        fresh = cut_lineage(visits(choices.join(touched, ["session_id", "debut"], "left_semi")))
        # A visit that may go on beyond the days read needs more of them.
        ends = F.explode(F.array(_day(F.col("debut") - pause), _day(F.col("fin") + pause))).alias("day")
        missing = {r["day"] for r in fresh.select(ends).distinct().collect()} - days
        if not missing:
            break
        days |= missing
    fresh = fresh.withColumn("day", _day(F.col("debut")))
    spanned = F.explode(F.sequence(F.col("day"), _day(F.col("fin")))).alias("day")
    replaced = fresh.select(spanned).distinct()
    span = fresh.select("session_id", F.col("debut").alias("from"), F.col("fin").alias("to"))
    stored = spark.read.schema(VISITS_SCHEMA).parquet(table).where(F.col("day").isin(sorted(r["day"] for r in replaced.collect())))
    kept = stored.where("n_choix > 0").join(span, (stored["session_id"] == span["session_id"]) & stored["debut"].between(span["from"], span["to"]), "left_anti")
    # An empty row for each day, so that a day whose visits all moved to another is replaced too.
    marks = replaced.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in VISITS_SCHEMA.fields if f.name not in ("n_choix", "day")],
                            F.lit(0).cast("long").alias("n_choix"), "day")
    _write(cut_lineage(fresh.unionByName(kept).unionByName(marks)), table, "day")
