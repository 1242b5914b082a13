"""Token counts of the documents in flat token files.

A flat token file holds token ids of a fixed width, one after the other, and a
separator id after each document; there is no index.  The files are read in
blocks of bounded size, each by its own task.  A block is searched for
separators in one numpy step, and reports where they are.  A document that
spans blocks is stitched together by a prefix scan over one short row per block:
the last separator before a block tells where the document starts that the
block continues.  The separators themselves stay where they were found.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from price_trends.config import cut_lineage

BLOCK_BYTES, BLOCKS_PER_TASK = 8 << 20, 2


def _read(path: str, start: int, size: int) -> bytes:
    """Part of a file in any store that Arrow can open."""
    store, place = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    with store.open_input_file(place) as file:
        return file.read_at(size, start)


def document_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document in the files of ``folder``.

    Returns ``file`` (its name), ``document`` (its place in the file, from 0),
    ``start`` (the place of its first token), ``n_tokens`` (without the
    separator) and ``ended`` (false for tokens after a file's last separator).
    ``dtype`` is the numpy type of a token id.  Neighbouring separators enclose
    a document without tokens.  Empty files have no documents; a file that is no
    whole number of ids fails.
    """
    width = np.dtype(dtype).itemsize
    block = max(1, block_bytes // width) * width
    # Only names and sizes are listed here; the content column is never read.
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block).cast("long"))).alias("at"))

    def search(batches):
        for batch in batches:
            for path, length, at in zip(*(c.to_pylist() for c in batch.columns)):
                if length % width:
                    raise ValueError(f"{path} does not hold a whole number of token ids")
                ids = np.frombuffer(_read(path, at, min(block, length - at)), dtype)
                found = np.flatnonzero(ids == separator) + at // width
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([length // width]), pa.array([at // width]), pa.array([found.tolist()], pa.list_(pa.int64()))],
                    ["path", "tokens", "at", "separators"])

    # A fixed number of tasks: by size alone, Spark would merge these tiny rows into one.
    tasks = max(1, blocks.count() // BLOCKS_PER_TASK)
    found = cut_lineage(blocks.repartition(tasks, "path", "at")
                        .mapInArrow(search, "path string, tokens long, at long, separators array<long>"))
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    last = F.try_element_at("separators", F.lit(-1))
    carried = (found.select("path", "at", (last + 1).alias("next"), F.size("separators").alias("closed"))
               .select("path", "at", F.coalesce(F.max("next").over(before), F.lit(0)).alias("start"),
                       F.coalesce(F.sum("closed").over(before), F.lit(0)).alias("number")))
    scanned = found.join(carried, ["path", "at"])
    # Tokens after the last separator of a file end where the file does.
    final = F.col("at") + block // width >= F.col("tokens")
    rest = final & (F.coalesce(last + 1, F.col("start")) < F.col("tokens"))
    ends = F.when(rest, F.concat("separators", F.array("tokens"))).otherwise(F.col("separators"))
    starts = F.concat(F.array("start"), F.transform("separators", lambda s: s + 1))
    # Start and end go together, so that no document's row carries all the others of its block.
    # The last start has no end where the next block continues the document.
    return (scanned.select("path", "number", F.size("separators").alias("closed"),
                           F.posexplode(F.arrays_zip(starts.alias("start"), ends.alias("end"))).alias("i", "d"))
            .where(F.col("d.end").isNotNull())
            .select(F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("number") + F.col("i")).alias("document"),
                    F.col("d.start").alias("start"), (F.col("d.end") - F.col("d.start")).alias("n_tokens"),
                    (F.col("i") < F.col("closed")).alias("ended")))
