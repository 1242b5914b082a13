"""Index, breaks, comparables, sketches and forecasts against slow versions, on made-up sales."""

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from price_trends.operators.comparables import nearest_prices
from price_trends.operators.forecast import forecast_medians
from price_trends.operators.price_breaks import price_breaks, segments
from price_trends.operators.price_index import price_index
from price_trends.operators.price_sketches import add_file_sketches, read_file_sketches, sketched_quartiles
from price_trends.plans import jobs

RESALES = "code_departement string, date_achat date, prix_achat double, date_revente date, prix_revente double"


def test_index_equals_least_squares_over_all_pairs(spark):
    chance, truth = random.Random(1), {y: 1.04 ** (y - 2014) for y in range(2014, 2025)}
    rows = []
    for dept in ("01", "2A"):
        for _ in range(300):
            a, b = sorted(chance.choices(range(2014, 2023), k=2))
            price = chance.uniform(5e4, 5e5)
            rows.append((dept, dt.date(a, 3, 1), price * truth[a], dt.date(b, 9, 1), price * truth[b] * chance.uniform(0.9, 1.1)))
    # An island of years that no pair links to the first one, and a department with pairs within one year only.
    rows += [("01", dt.date(2023, 1, 1), 1e5, dt.date(2024, 1, 1), 2e5), ("03", dt.date(2020, 1, 1), 1e5, dt.date(2020, 5, 1), 2e5)]
    found = {(r.code_dept, r.annee): r for r in price_index(spark.createDataFrame(rows, RESALES)).collect()}
    assert {d for d, _ in found} == {"01", "2A"} and ("01", 2023) not in found
    for dept in ("01", "2A"):
        pairs = [(r[1].year, r[3].year, np.log(r[4] / r[2])) for r in rows if r[0] == dept and r[1].year < r[3].year < 2023]
        first = min(a for a, *_ in pairs)
        design = np.zeros((len(pairs), 9))
        for i, (a, b, _) in enumerate(pairs):
            design[i, b - 2014] += 1
            design[i, a - 2014] -= 1
        level = np.linalg.lstsq(design, [p[2] for p in pairs], rcond=None)[0]
        for year in range(first, 2023):
            r = found[dept, year]
            assert np.isclose(r.indice, 100 * np.exp(level[year - 2014] - level[first - 2014]))
            assert abs(r.indice / 100 / truth[year] * truth[first] - 1) < 0.05
            assert r.n_reventes == sum(year in p[:2] for p in pairs)
    assert price_index(spark.createDataFrame([], RESALES)).count() == 0


def test_segments_equal_the_best_of_all_divisions():
    chance = np.random.default_rng(2)
    for n in (4, 9, 14):
        for _ in range(20):
            x, y = np.cumsum(chance.integers(1, 3, n)), chance.normal(0, 1, n) + np.repeat(chance.normal(0, 3, 2), [n // 2, n - n // 2])
            cost = 3 * np.mean(np.diff(y) ** 2) / 2 * np.log(n)

            def total(cuts):
                return sum(np.sum((y[a:b] - np.polyval(np.polyfit(x[a:b], y[a:b], 1), x[a:b])) ** 2) + cost for a, b in zip(cuts, cuts[1:]))

            divisions = [(0, *c, n) for k in range(n // 3) for c in combinations(range(1, n), k) if min(np.diff([0, *c, n])) >= 3]
            best = min(divisions, key=total)
            found = segments(x, y, 3, 3.0)
            assert np.isclose(total([0, *[b for _, b, _ in found]]), total(best))
    assert [s[:2] for s in segments(np.arange(40), np.zeros(40), 12, 3.0)] == [(0, 40)]
    assert [s[:2] for s in segments(np.arange(40), np.arange(40) * 0.01, 12, 3.0)] == [(0, 40)]


def test_a_turn_of_the_trend_is_found(spark):
    months = [dt.date(2014 + i // 12, i % 12 + 1, 5) for i in range(72)]
    level = [2000 * (1.01 ** min(i, 36)) * (0.98 ** max(0, i - 36)) for i in range(72)]
    rows = [("01", m, p * f) for i, (m, p) in enumerate(zip(months, level)) for f in (0.9, 1 + 0.004 * (i % 3), 1.2)] + [(None, months[0], 1.0), ("02", months[0], 900.0)]
    found = price_breaks(spark.createDataFrame(rows, "code_departement string, date_mutation date, prix_m2 double")).orderBy("debut").collect()
    assert [r.code_dept for r in found] == ["01", "01"] and sum(r.n_mois for r in found) == 72
    assert abs((found[1].debut - dt.date(2017, 1, 1)).days) < 70
    assert found[0].debut == dt.date(2014, 1, 1) and found[1].fin == dt.date(2019, 12, 1)
    assert abs(found[0].evolution_annuelle - 12.7) < 1 and abs(found[1].evolution_annuelle + 21.5) < 1


def test_nearest_prices_equal_a_full_sort():
    chance = np.random.default_rng(3)
    for n in (1, 4, 300, 3000):
        area, day, price = chance.integers(20, 60, n).astype(float), chance.integers(0, 900, n), chance.integers(500, 5000, n).astype(float)
        asked_area, asked_day = chance.integers(10, 70, 60).astype(float), chance.integers(0, 1000, 60)
        found = nearest_prices(asked_area, asked_day, area, day, price, 5, 730)
        for row, a, d in zip(found, asked_area, asked_day):
            best = sorted((abs(x - a), d - y, p) for x, y, p in zip(area, day, price) if 1 <= d - y <= 730)[:5]
            assert row[np.isfinite(row)].tolist() == [b[2] for b in best]


def test_nearest_prices_of_many_places_stay_apart():
    chance = np.random.default_rng(5)
    area, day, price, place = (chance.integers(*ends, 400) for ends in ((20, 60), (0, 900), (500, 5000), (0, 50)))
    asked_area, asked_day, asked_place = (chance.integers(*ends, 200) for ends in ((10, 70), (0, 1000), (0, 55)))
    together = nearest_prices(asked_area.astype(float), asked_day, area.astype(float), day, price.astype(float), 5, 730, asked_place, place)
    for i in range(55):
        asked, own = asked_place == i, place == i
        alone = nearest_prices(asked_area[asked].astype(float), asked_day[asked], area[own].astype(float), day[own], price[own].astype(float), 5, 730)
        assert np.array_equal(together[asked], alone, equal_nan=True)


def test_sketches_of_new_files_join_the_stored_ones(spark, workdir):
    chance, schema = random.Random(4), "source_file string, code_departement string, commune string, annee int, prix_m2 double"
    rows = [(f"{chance.choice('abc')}.txt", chance.choice(["01", None]), chance.choice(["A", "B", None]), 2020, round(chance.lognormvariate(8, 0.4), 1))
            for _ in range(40_000)] + [("d.txt", "03", "C", 2021, p) for p in (1.0, 2.0, 3.0, 4.0)]
    sales, table = spark.createDataFrame(rows, schema).repartition(5), f"{workdir}/sketches"
    add_file_sketches(sales.where("source_file = 'a.txt'"), table)
    first = spark.read.parquet(table).inputFiles()
    # The second call adds the others and, once more, the last of them.
    add_file_sketches(sales.where("source_file != 'a.txt'"), table)
    add_file_sketches(sales.where("source_file = 'c.txt'"), table)
    assert set(first) <= set(spark.read.parquet(table).inputFiles())
    groups = {}
    for _, dept, commune, year, price in rows:
        for key in (("commune", dept, commune, year), ("departement", dept, None, year), ("pays", None, None, year)):
            groups.setdefault(key, []).append(price)
    found = sketched_quartiles(read_file_sketches(spark, table)).collect()
    assert sorted(map(str, groups)) == sorted(str((r.niveau, r.code_dept, r.commune, r.annee)) for r in found)
    for r in found:
        prices = np.array(groups[r.niveau, r.code_dept, r.commune, r.annee])
        assert r.nb_ventes == len(prices) and r.q1 <= r.mediane <= r.q3
        for share, value in ((0.25, r.q1), (0.5, r.mediane), (0.75, r.q3)):
            assert (prices < value).mean() <= share + 0.01 and (prices > value).mean() <= 1 - share + 0.01


def test_forecasts_use_only_earlier_years_and_beat_the_last_median(spark):
    chance = np.random.default_rng(5)
    rows = []
    for place in range(400):
        level = chance.normal(7.8, 0.4)
        for year in range(2018, 2025):
            n = int(chance.integers(1, 12))
            if chance.random() < 0.8:
                rows.append((f"{place % 7:02d}", f"C{place}", year, float(np.exp(level + 0.03 * (year - 2018) + chance.normal(0, 0.3 / np.sqrt(n)))), n))
    rows += [("00", None, 2020, 1.0, 1), ("90", "ALONE", 2019, 1500.0, 1)]
    trends = spark.createDataFrame(rows, "code_dept string, commune string, annee int, prix_median double, nb_ventes long")
    found = {(r.code_dept, r.commune): r.prevision for r in forecast_medians(trends, 2024).collect()}
    assert set(found) == {r[:2] for r in rows if r[1] and r[2] < 2024} and min(found.values()) > 0
    changed = trends.withColumn("prix_median", F.when(F.col("annee") >= 2024, 1.0).otherwise(F.col("prix_median")))
    again = {(r.code_dept, r.commune): r.prevision for r in forecast_medians(changed, 2024).collect()}
    assert all(np.isclose(found[k], again[k]) for k in found)
    latest = {r[:2]: r[3] for r in sorted(rows, key=lambda r: r[2]) if r[2] < 2024}
    true = {r[:2]: r[3] for r in rows if r[2] == 2024 and r[:2] in found}
    error = {name: np.median([abs(x[k] - v) / v for k, v in true.items()]) for name, x in (("model", found), ("last", latest))}
    assert error["model"] < 0.9 * error["last"]
    assert forecast_medians(trends.where("annee > 2030"), 2024).count() == 0


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_forecast_of_the_tables_beats_the_last_median(spark, data_root, scale):
    found = jobs.trend_forecast(spark, f"{data_root}/{scale}").where("prix_2024 IS NOT NULL").toPandas()
    trends = jobs.yearly_trends(spark, f"{data_root}/{scale}").where("annee < 2024").toPandas().sort_values("annee")
    last = trends.groupby(["code_dept", "commune"])["prix_median"].last().rename("last").reset_index()
    both = found.merge(last, on=["code_dept", "commune"])
    assert len(both) == len(found) > 1000
    model, repeated = ((both[c] / both["prix_2024"] - 1).abs().median() for c in ("prevision", "last"))
    assert model < repeated
