"""Audits, pick lists and trend variants on small made-up lines with known answers."""

import datetime as dt
import os

import pytest

from price_trends.operators import analytics, audits, trends
from price_trends.operators.cleaning import clean_transactions
from price_trends.operators.eligibility import eligible_sales
from price_trends.sources.tables import read_store

from test_whole_sales import lines

STORE = "code_dept string, commune string, annee int, prix_median double, nb_ventes long"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def eligible(spark, *changes):
    return eligible_sales(clean_transactions(lines(spark, *changes), keep=("code_commune",)))


def test_spellings_of_one_name(spark):
    raw = lines(spark, {}, {"commune": " brie "}, {"commune": "BRIE"}, {"commune": "BRIE"})
    assert [r[-1] for r in rows(audits.commune_spellings(raw))] == [1, 2, 1]


def test_parse_failures_tell_missing_from_malformed(spark):
    raw = lines(spark, {"valeur_fonciere": None}, {"valeur_fonciere": "1 000,00"}, {"date_mutation": "31/02/2020"}, {})
    found = {r[1]: tuple(r)[2:] for r in audits.parse_failures(raw).collect()}
    assert sorted(found.values()) == [(0, 0), (0, 1), (1, 1)]


def test_lines_by_file_and_year(spark):
    raw = lines(spark, {}, {"type_local": None}, {"date_mutation": "15/01/2019"}, {"source_file": "b.txt"})
    assert rows(audits.lines_by_file_and_year(raw)) == [("a.txt", 2019, 1, 1), ("a.txt", 2020, 2, 1), ("b.txt", 2020, 1, 1)]


def test_trend_variants(spark):
    sales = eligible(spark, {}, {"valeur_fonciere": "300000,00", "commune": "Autre"},
                     {"type_local": "Appartement", "valeur_fonciere": "500000,00", "date_mutation": "15/02/2020"})
    assert rows(trends.department_yearly_trends(sales)) == [("01", 2020, 3000.0, 3)]
    assert rows(trends.yearly_trends_by_property_type(sales)) == [
        ("01", "AUTRE", 2020, "Maison", 3000.0, 1), ("01", "BRIE", 2020, "Appartement", 5000.0, 1), ("01", "BRIE", 2020, "Maison", 2000.0, 1)]
    assert rows(trends.monthly_department_trends(sales)) == [("01", 2020, 1, 2500.0, 2), ("01", 2020, 2, 5000.0, 1)]


def test_a_preview_holds_the_first_rows_of_each_file(spark):
    batch = spark.createDataFrame([("f.txt", "01", f"C{i}", 2020, 1.0, 1) for i in range(7)] + [("g.txt", None, None, 2020, 1.0, 1)],
                                  f"source_file string, {STORE}")
    assert [(r[0], r[2]) for r in rows(trends.batch_preview(batch))] == [*[("f.txt", f"C{i}") for i in range(5)], ("g.txt", None)]


def test_pick_lists_and_repeated_keys(spark):
    store = spark.createDataFrame([("01", "Z", 2020, 1.0, 1), ("01", "É", 2020, 1.0, 1), ("01", "A", 2020, 1.0, 1), ("01", "A", 2020, 3.0, 1)], STORE)
    names = [r["commune"] for r in analytics.list_communes(store, "01").collect()]
    # Code-point order: accented capitals come after Z.
    assert names == ["A", "Z", "É"]
    assert [tuple(r)[:3] for r in analytics.store_duplicate_keys(store).collect()] == [("01", "A", 2020)]
