"""Answer dashboard choices continuously as they are logged.

The log is read as a stream of Parquet files; each choice is joined with two
small tables derived from the trend store (status per department, history
size per commune) and appended to a results table by Spark's file sink, which
commits each micro-batch exactly once.  Files are taken whatever their age.  No watermark is used, so a choice that
arrives hours late is answered like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from price_trends.config import END_YEAR, START_YEAR
from price_trends.operators.analytics import growth_status
from price_trends.operators.selections import history_sizes, status_answers
from price_trends.schema import SELECTIONS_SCHEMA
from price_trends.streaming.file_loads import ANY_AGE


def stream_selection_answers(spark: SparkSession, source: str, trends: DataFrame, results: str,
                             checkpoint: str, start: int = START_YEAR, end: int = END_YEAR,
                             available_now: bool = True, max_files_per_trigger: int | None = None,
                             name: str | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(SELECTIONS_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    choices = reader.parquet(source).select("selection_id", "code_dept", "commune")
    answers = status_answers(choices, growth_status(trends, start, end), history_sizes(trends))
    writer = (answers.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(results)
