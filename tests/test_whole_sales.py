"""Whole sales, corrections, resales and confidence, on small made-up lines with known answers."""

import datetime as dt

import pytest

from price_trends.config import Rules
from price_trends.operators import whole_sales as sales
from price_trends.operators.cleaning import clean_transactions
from price_trends.operators.eligibility import eligible_sales, rejected_lines
from price_trends.operators.trends import growth_confidence, keys_spanning_files
from price_trends.schema import RAW_SCHEMA


def lines(spark, *rows):
    """Raw lines of a house sold in department 01, with the given fields changed."""
    usual = {"source_file": "a.txt", "date_mutation": "15/01/2020", "nature_mutation": "Vente", "valeur_fonciere": "200000,00",
             "no_voie": "1", "type_de_voie": "RUE", "voie": "HAUTE", "commune": "Brie", "code_departement": "01",
             "code_commune": "001", "type_local": "Maison", "surface_reelle_bati": "100"}
    return spark.createDataFrame([tuple({**usual, **row}.get(f.name) for f in RAW_SCHEMA.fields) for row in rows], RAW_SCHEMA)


def test_a_sale_over_several_lines_counts_once(spark):
    raw = lines(spark, {}, {}, {"surface_reelle_bati": "50"}, {"no_voie": None}, {"type_local": "Dépendance"})
    clean = clean_transactions(raw, keep=sales.STREET)
    assert [tuple(r) for r in sales.sales_by_disposition(eligible_sales(clean)).collect()] == [("01", "BRIE", 2020, 4, 2)]


def test_the_price_is_divided_by_all_living_area(spark):
    raw = lines(spark, {}, {"source_file": "b.txt"}, {"type_local": "Appartement", "surface_reelle_bati": "60"},
                {"type_local": "Dépendance", "surface_reelle_bati": None},
                {"no_voie": "2", "surface_reelle_bati": None}, {"no_voie": "2"})
    found = sales.whole_sales(raw).select("n_lignes", "n_maisons", "n_appartements", "surface_bati", "prix_m2").collect()
    # The second file repeats the first line; number 2 lacks an area.
    assert [tuple(r) for r in found] == [(3, 1, 1, 160.0, 1250.0)]


def test_corrections_replace_the_lines_they_publish_anew(spark):
    new = {"source_file": "rectificatif.txt", "valeur_fonciere": "250000,00"}
    raw = lines(spark, {}, {}, {"voie": "BASSE"}, new, new, {**new, "voie": "NEUVE"})
    found = sorted((r.source_file, r.voie, r.valeur_fonciere) for r in sales.apply_corrections(raw).collect())
    assert found == [("a.txt", "BASSE", "200000,00"), ("rectificatif.txt", "HAUTE", "250000,00"),
                     ("rectificatif.txt", "HAUTE", "250000,00"), ("rectificatif.txt", "NEUVE", "250000,00")]


def test_corrected_lines_are_found_by_a_number_first(spark):
    plan = sales.apply_corrections(lines(spark, {}))._jdf.queryExecution().optimizedPlan().toString()
    join = next(line for line in plan.splitlines() if "Join LeftAnti" in line)
    assert "xxhash64" in join and "coalesce" not in join and "<=>" not in join


def test_resales_pair_consecutive_dates_of_one_house(spark):
    raw = lines(spark, {}, {"date_mutation": "15/01/2022", "valeur_fonciere": "300000,00"},
                {"date_mutation": "15/01/2021", "valeur_fonciere": "1"},
                # Two prices on one day.
                {"date_mutation": "15/01/2023"}, {"date_mutation": "15/01/2023", "valeur_fonciere": "210000,00"},
                {"date_mutation": "15/01/2024", "valeur_fonciere": "150000,00"}, {"voie": None}, {"voie": None, "date_mutation": "15/01/2022"})
    found = sales.resold_houses(sales.whole_sales(raw)).orderBy("date_achat").collect()
    assert [(r.date_achat, r.date_revente, r.evolution) for r in found] == [
        (dt.date(2020, 1, 15), dt.date(2022, 1, 15), 50.0), (dt.date(2022, 1, 15), dt.date(2024, 1, 15), -50.0)]


def test_resales_need_one_shuffle_where_lines_of_a_house_are_together(spark):
    raw = lines(spark, {}, {"date_mutation": "15/01/2022", "valeur_fonciere": "300000,00"})
    found = sales.resold_houses(sales.whole_sales(raw, together=sales.HOUSE))
    assert [r.evolution for r in found.collect()] == [50.0]
    plan = sales.resold_houses(sales.whole_sales(raw, together=sales.HOUSE))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_growth_is_confident_only_with_enough_sales_apart(spark):
    def sold(commune, year, prices):
        return [("a.txt", "01", commune, year, float(p)) for p in prices]

    rows = (sold("A", 2020, range(1000, 1009)) + sold("A", 2024, range(2000, 2009)) + sold("B", 2020, range(2000, 2009))
            + sold("B", 2024, range(1000, 1009)) + sold("C", 2020, [1000]) + sold("C", 2024, [3000]) + sold("D", 2020, [1000]))
    found = growth_confidence(spark.createDataFrame(rows, "source_file string, code_departement string, commune string, annee int, prix_m2 double"))
    got = {r.commune: (r.n_start, r.low_start, r.high_start, r.verdict) for r in found.collect()}
    assert got == {"A": (9, 1000.0, 1008.0, "rise"), "B": (9, 2000.0, 2008.0, "fall"), "C": (1, None, None, "unclear")}


def test_keys_that_span_files(spark):
    raw = lines(spark, {}, {"source_file": "b.txt", "valeur_fonciere": "300000,00"}, {"commune": "Alone"},
                {"commune": None}, {"commune": None, "source_file": "b.txt"})
    found = keys_spanning_files(eligible_sales(clean_transactions(raw))).collect()
    assert sorted(map(str, map(tuple, found))) == ["('01', 'BRIE', 2020, 2, 2, 2500.0)", "('01', None, 2020, 2, 2, 2000.0)"]


@pytest.mark.parametrize("rules", [Rules(), Rules(min_surface=-1), Rules(min_value=-1, min_surface=-1, price_low=-1)])
def test_every_line_is_either_eligible_or_rejected(spark, rules):
    raw = lines(spark, {}, {"surface_reelle_bati": "0"}, {"surface_reelle_bati": "n.c."}, {"valeur_fonciere": None},
                {"valeur_fonciere": "0"}, {"date_mutation": "15/01/2020\n"}, {"type_local": None}, {"valeur_fonciere": "123,5\n"})
    assert eligible_sales(clean_transactions(raw, rules), rules).count() + rejected_lines(raw, rules).count() == raw.count()


def test_lines_of_a_sale_travel_once_and_differ_by_any_field(spark):
    others = {}, {"source_file": "b.txt"}, {"section": "A"}, {"no_plan": "A"}, {"section": ""}, {"valeur_fonciere": "400000,0"}
    raw = lines(spark, *({"valeur_fonciere": "400000,00", **fields} for fields in others))
    whole = sales.whole_sales(raw)
    assert [(r["n_lignes"], r["n_maisons"], r["surface_bati"]) for r in whole.collect()] == [(5, 5, 500.0)]
    plan = sales.whole_sales(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
