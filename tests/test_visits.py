"""Visits kept by a stream equal those of the whole log, in any order of arrival.  The choices are made up."""

import datetime as dt
import glob
import random

from price_trends.operators.visits import choices_by_visit, visits
from price_trends.schema import SELECTIONS_SCHEMA
from price_trends.streaming.visits import read_visits, stream_visits


def rows(df):
    return sorted(map(tuple, df.select("session_id", "debut", "fin", "n_choix", "n_departements", "n_communes").collect()))


def slow_visits(choices):
    found = []
    for session in sorted({c[1] for c in choices}):
        own = sorted({c[1:] for c in choices if c[1] == session}, key=lambda c: c[1])
        while own:
            visit = [own.pop(0)]
            while own and own[0][1] - visit[-1][1] <= dt.timedelta(minutes=30):
                visit.append(own.pop(0))
            found.append((session, visit[0][1], visit[-1][1], len(visit), len({c[2] for c in visit}), len({c[2:] for c in visit if c[3]})))
    return sorted(found)


def test_late_choices_extend_join_and_add_visits(spark, workdir):
    chance, start = random.Random(6), dt.datetime(2025, 1, 6, 22)
    choices = [(i, chance.choice("abc"), start + dt.timedelta(minutes=30 * chance.randint(0, 200), microseconds=chance.choice([0, 0, 1])),
                chance.choice(["01", "2A"]), chance.choice([None, "A", "B"])) for i in range(240)]
    # One visit longer than three days, whose parts only join with the last file.
    long = [(1000 + i, "d", start + dt.timedelta(minutes=29 * i), "01", "A") for i in range(160)]
    choices += [c for i, c in enumerate(long) if i % 40 != 20]
    chance.shuffle(choices)
    choices += [(5000, *choices[0][1:])] + [c for i, c in enumerate(long) if i % 40 == 20]
    source, table = f"{workdir}/in", f"{workdir}/visits"
    for part in (choices[:150], choices[150:300], choices[300:]):
        spark.createDataFrame(part, SELECTIONS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream_visits(spark, source, table, f"{workdir}/ledger", f"{workdir}/checkpoint").awaitTermination()
    expected = slow_visits(choices)
    assert rows(read_visits(spark, table)) == expected
    assert rows(visits(choices_by_visit(spark.createDataFrame(choices, SELECTIONS_SCHEMA)))) == expected
    assert ("d", start, start + dt.timedelta(minutes=29 * 159), 160, 1, 1) in expected


def test_a_day_is_kept_in_few_files(spark, workdir):
    start = dt.datetime(2025, 1, 6, 9)
    choices = [(i, f"s{i}", start + dt.timedelta(days=i % 3, minutes=i), "01", "A") for i in range(90)]
    source, table, ledger = (f"{workdir}/{x}" for x in ("in", "visits", "ledger"))
    # The first batch has no choice of a session.
    for part in ([(1000, None, start, "01", "A")], choices):
        spark.createDataFrame(part, SELECTIONS_SCHEMA).write.mode("append").parquet(source)
        stream_visits(spark, source, table, ledger, f"{workdir}/checkpoint").awaitTermination()
    assert rows(read_visits(spark, table)) == slow_visits(choices)
    assert len(glob.glob(f"{ledger}/day=*/batch_id=*/*.parquet")) == 3
    assert len(glob.glob(f"{table}/day=*/*.parquet")) == 3
