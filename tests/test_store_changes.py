"""Store comparisons and audits over small made-up stores."""

from price_trends.operators import analytics
from price_trends.operators.store_changes import refresh_diff, upsert_years
from price_trends.operators.trends import yearly_trends_by_commune_code

SCHEMA = "code_dept string, commune string, annee int, prix_median double, nb_ventes long"


def test_refresh_diff_classifies_every_key(spark):
    store = spark.createDataFrame(
        [("01", "A", 2020, 1000.0, 2), ("01", "A", 2020, 1001.0, 1),   # duplicate key, averaged
         ("01", "B", 2020, 2000.0, 3),                                  # same
         ("01", "C", 2020, 3000.0, 3),                                  # changed count
         ("01", None, 2021, 500.0, 1),                                  # removed, null commune
         (None, "D", 2022, 700.0, 1)],                                  # same, null department
        SCHEMA)
    new = spark.createDataFrame(
        [("01", "A", 2020, 1000.5, 3), ("01", "B", 2020, 2000.004, 3), ("01", "C", 2020, 3000.0, 4),
         ("01", "E", 2024, 100.0, 1), (None, "D", 2022, 700.0, 1)], SCHEMA)
    got = {(r.code_dept, r.commune, r.annee): (r.change, r.old_prix, r.old_nb)
           for r in refresh_diff(new, store).collect()}
    assert got == {
        ("01", "A", 2020): ("same", 1000.5, 3),
        ("01", "B", 2020): ("same", 2000.0, 3),
        ("01", "C", 2020): ("changed", 3000.0, 3),
        ("01", None, 2021): ("removed", 500.0, 1),
        ("01", "E", 2024): ("added", None, None),
        (None, "D", 2022): ("same", 700.0, 1),
    }


def test_upsert_replaces_whole_years_and_keeps_others(spark):
    store = spark.createDataFrame([("01", "A", 2019, 1.0, 1), ("01", "A", 2020, 2.0, 1),
                                   ("01", "Z", 2020, 9.0, 1), ("01", "A", 2019, 1.0, 1)], SCHEMA)
    new = spark.createDataFrame([("01", "A", 2020, 5.0, 2)], SCHEMA)
    got = sorted((r.commune, r.annee, r.prix_median) for r in upsert_years(store, new).collect())
    assert got == [("A", 2019, 1.0), ("A", 2019, 1.0), ("A", 2020, 5.0)]


def test_coverage_gaps(spark):
    store = spark.createDataFrame([("01", "A", 2019, 1.0, 1), ("01", "A", 2022, 1.0, 1),
                                   ("01", "A", 2022, 1.0, 1), ("01", "B", 2020, 1.0, 1),
                                   ("01", None, 2019, 1.0, 1), ("01", None, 2024, 1.0, 1)], SCHEMA)
    got = sorted((r.commune, r.missing_annee) for r in analytics.store_coverage_gaps(store).collect())
    assert got == [("A", 2020), ("A", 2021)]


def test_trends_by_commune_code_merge_spellings(spark):
    sales = spark.createDataFrame(
        [("01", "042", "ÉVRY", 2020, 1000.0), ("01", "042", "ÉVRY", 2020, 3000.0),
         ("01", "042", "EVRY", 2020, 2000.0), ("01", "043", "BRIE", 2020, 1500.0),
         ("01", None, "X", 2020, 900.0)],
        "code_departement string, code_commune string, commune string, annee int, prix_m2 double")
    got = {(r.code_dept, r.code_commune, r.annee): (r.commune, r.prix_median, r.nb_ventes)
           for r in yearly_trends_by_commune_code(sales).collect()}
    assert got == {("01", "042", 2020): ("ÉVRY", 2000.0, 3), ("01", "043", 2020): ("BRIE", 1500.0, 1),
                   ("01", None, 2020): ("X", 900.0, 1)}
