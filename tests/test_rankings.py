"""Rankings, statuses and histories over a small made-up trend store."""

import pytest

from price_trends.operators import analytics, selections

SCHEMA = "code_dept string, commune string, annee int, prix_median double, nb_ventes long"


@pytest.fixture(scope="module")
def store(spark):
    rows = []
    for i in range(1, 13):
        rows.append(("10", f"C{i:02d}", 2020, 1000.0, 1))
        rows.append(("10", f"C{i:02d}", 2024, 1300.0 if i == 2 else 1000.0 + 100 * i, 1))
    rows += [("20", "A", 2020, 2000.0, 1), ("20", "A", 2024, 1500.0, 1),
             ("30", "A", 2020, 1000.0, 1), ("30", "B", 2024, 1000.0, 1),
             ("40", "A", 2021, 1000.0, 1), ("40", "A", 2024, 1100.0, 1),
             ("50", None, 2020, 1000.0, 1), ("50", None, 2024, 2000.0, 1),
             ("60", "D", 2020, 1000.0, 1), ("60", "D", 2020, 3000.0, 1), ("60", "D", 2024, 3000.0, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_top_ten_with_tie_broken_by_name(store):
    got = [(r["rank"], r.commune) for r in analytics.top_growth(store, "10").orderBy("rank").collect()]
    assert [c for _, c in got] == [f"C{i:02d}" for i in range(12, 3, -1)] + ["C02"]
    assert [r for r, _ in got] == list(range(1, 11))


def test_falls_are_ranked(store):
    row = analytics.top_growth(store, "20").first()
    assert (row.commune, row.evolution) == ("A", -25.0)


def test_statuses(store):
    got = {r.code_dept: (r.status, r.n_comparable) for r in analytics.growth_status(store).collect()}
    assert got == {"10": ("ok", 12), "20": ("ok", 1), "30": ("no_comparable", 0),
                   "40": ("missing_year", 0), "50": ("missing_year", 0), "60": ("ok", 1)}


def test_duplicate_cells_are_averaged(store):
    row = analytics.comparable_communes(store).where("code_dept = '60'").first()
    assert (row.prix_start, row.prix_end, row.evolution) == (2000.0, 3000.0, 50.0)


def test_history_and_has_trend(store):
    hist = [(r.annee, r.prix_median) for r in analytics.commune_history(store, "40", "A").collect()]
    assert hist == [(2021, 1000.0), (2024, 1100.0)]
    flags = {(r.code_dept, r.commune): r.has_trend for r in analytics.has_trend(store).collect()}
    assert flags[("30", "A")] is False and flags[("30", "B")] is False and flags[("40", "A")] is True


def test_pick_lists(store):
    assert [r.code_dept for r in analytics.list_departments(store).orderBy("position").collect()] == \
        ["10", "20", "30", "40", "50", "60"]
    assert analytics.list_communes(store, "50").count() == 0
    assert analytics.list_communes(store, "99").count() == 0


def test_by_department_restricted_equals_single_department(store):
    every = analytics.top_growth_by_department(store)
    for dept in ("10", "20", "60"):
        assert sorted(every.where(f"code_dept = '{dept}'").collect()) == \
            sorted(analytics.top_growth(store, dept).collect())


def test_all_year_pairs_contain_the_two_year_comparison(store):
    pairs = analytics.growth_all_year_pairs(store).where("start_year = 2020 AND end_year = 2024")
    assert sorted((r.code_dept, r.commune, r.evolution) for r in pairs.collect()) == \
        sorted((r.code_dept, r.commune, r.evolution) for r in analytics.comparable_communes(store).collect())


def test_selection_answers(spark, store):
    log = spark.createDataFrame(
        [(1, "10", "C01"), (2, "10", None), (3, "99", "X"), (4, "40", "A"), (5, "40", "A")],
        "selection_id long, code_dept string, commune string")
    got = {r.selection_id: (r.status, r.n_history, r.has_trend)
           for r in selections.answer_selection_status(log, store).collect()}
    assert got == {1: ("ok", 2, True), 2: ("ok", None, None), 3: ("missing_year", 0, False),
                   4: ("missing_year", 2, True), 5: ("missing_year", 2, True)}
    assert selections.answer_selection_top_growth(log, store).where("selection_id = 2").count() == 10
    assert selections.answer_selection_history(log, store).where("selection_id = 4").count() == 2
