from pyspark.sql import functions as F

from price_trends.functions import (
    is_selected_path, normalize_name, parse_date, parse_decimal_comma, pct_change, round_price,
    sale_year, unit_price,
)


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("o")).first()["o"]


def test_normalize_name_trims_spaces_only_and_upper_cases(spark):
    assert _one(spark, normalize_name, "  évry ") == "ÉVRY"
    assert _one(spark, normalize_name, "Évry ") == "ÉVRY "
    assert _one(spark, normalize_name, "evry\t") == "EVRY\t"
    assert _one(spark, normalize_name, "   ") == ""
    assert _one(spark, normalize_name, None) is None


def test_parse_decimal_comma(spark):
    assert _one(spark, parse_decimal_comma, "62,5") == 62.5
    assert _one(spark, parse_decimal_comma, "200000,00") == 200000.0
    assert _one(spark, parse_decimal_comma, "1 250 000,00") is None
    assert _one(spark, parse_decimal_comma, "n.c.") is None
    assert _one(spark, parse_decimal_comma, "NaN") is None
    assert _one(spark, parse_decimal_comma, "1,2,3") is None
    assert _one(spark, parse_decimal_comma, None) is None


def test_parse_date_is_strict_day_first(spark):
    import datetime as dt

    assert _one(spark, parse_date, "29/02/2020") == dt.date(2020, 2, 29)
    for bad in ("5/3/2021", "2021-03-15", "31/02/2022", "05/03/20", "", None):
        assert _one(spark, parse_date, bad) is None


def test_sale_year_and_unit_price(spark):
    df = spark.createDataFrame([(100000.0, 50.0), (1.0, 0.0)], "v double, s double")
    got = [r[0] for r in df.select(unit_price("v", "s")).collect()]
    assert got == [2000.0, None]
    year = spark.range(1).select(sale_year(F.to_date(F.lit("2024-06-02")))).first()[0]
    assert year == 2024


def test_round_price_half_up(spark):
    assert _one(spark, round_price, 1000.125, "double") == 1000.13
    assert _one(spark, round_price, 1024.215, "double") == 1024.22
    assert _one(spark, round_price, 2.5, "double") == 2.5


def test_pct_change(spark):
    df = spark.createDataFrame([(2000.0, 2500.0), (0.0, 1.0), (None, 1.0)], "o double, n double")
    assert [r[0] for r in df.select(pct_change("o", "n")).collect()] == [25.0, None, None]


def test_is_selected_path(spark):
    names = ["a.txt", "c.TXT", "d.csv", ".hidden.txt", "_tmp.txt", "archives/e.txt", "x.txt.bak"]
    df = spark.createDataFrame([(n,) for n in names], "p string")
    got = {r["p"]: r["s"] for r in df.select("p", is_selected_path("p").alias("s")).collect()}
    assert got == {"a.txt": True, "c.TXT": False, "d.csv": False, ".hidden.txt": False,
                   "_tmp.txt": False, "archives/e.txt": False, "x.txt.bak": False}
