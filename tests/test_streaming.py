"""Streaming loaders over files landing in a watched folder, with restarts."""

import datetime as dt
import os
import shutil
import time

from price_trends.operators.cleaning import clean_transactions
from price_trends.operators.eligibility import eligible_sales
from price_trends.operators.trends import yearly_trends, yearly_trends_per_file
from price_trends.plans import staging
from price_trends.sources.tables import read_store
from price_trends.streaming.selection_answers import stream_selection_answers

# Made-up late line: filed in a 2024 file, sold in 2020.
LATE_TXT = "27|06/06/2020|Vente|90000,00|Évry|01|Maison|30\n"
MONTH = 30 * 86400


def _land(staging, watched, name, age=0):
    """Move a file into the watched folder, as old as a time-preserving copy keeps it."""
    os.makedirs(watched, exist_ok=True)
    target = os.path.join(watched, name)
    os.utime(os.path.join(staging, name), (time.time() - age,) * 2)
    shutil.move(os.path.join(staging, name), target)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_selection_stream_answers_every_row_once(spark, workdir):
    trends = spark.createDataFrame(
        [("10", "A", 2020, 1.0, 1), ("10", "A", 2024, 2.0, 1)],
        "code_dept string, commune string, annee int, prix_median double, nb_ventes long")
    source, results, cp = (os.path.join(workdir, x) for x in ("log", "results", "cp"))
    schema = "selection_id long, session_id string, selected_at timestamp, code_dept string, commune string"
    t0 = dt.datetime(2025, 1, 6, 12)
    chunks = [[(1, "s", t0, "10", "A"), (2, "s", t0, "10", None)],
              [(3, "s", t0 - dt.timedelta(hours=5), "99", "X")]]
    for i, chunk in enumerate(chunks):
        staged = os.path.join(workdir, f"c{i}")
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(staged)
        for f in os.listdir(staged):
            if f.startswith("part-"):
                # The second file is older than the first by a month.
                _land(staged, source, f, i * MONTH)
        stream_selection_answers(spark, source, trends, results, cp).awaitTermination()
    got = {r.selection_id: (r.status, r.n_history, r.has_trend) for r in spark.read.parquet(results).collect()}
    assert got == {1: ("ok", 2, True), 2: ("ok", None, None), 3: ("missing_year", 0, False)}
