"""Jobs whose result is checked against the exact trends rather than SQL."""

import json

from pyspark.sql import functions as F

from price_trends.plans import jobs


def test_documents_round_trip_to_the_trend_rows(spark, odd_dir):
    docs = [json.loads(r.doc) for r in jobs.trend_documents(spark, odd_dir).collect()]
    assert all(set(d) == {"code_dept", "commune", "annee", "prix_median", "nb_ventes"} for d in docs)
    rows = sorted(map(str, jobs.yearly_trends(spark, odd_dir).collect()))
    back = spark.createDataFrame([tuple(d[k] for k in ("code_dept", "commune", "annee", "prix_median", "nb_ventes"))
                                  for d in docs],
                                 "code_dept string, commune string, annee int, prix_median double, nb_ventes long")
    assert sorted(map(str, back.collect())) == rows
    assert any(d["commune"] is None or d["code_dept"] is None for d in docs)


def test_approx_trends_bound_the_rank_error(spark, sf001):
    approx = jobs.approx_yearly_trends(spark, sf001).alias("a")
    exact = jobs.yearly_trends(spark, sf001)
    keys = ["code_dept", "commune", "annee"]
    assert approx.count() == exact.count()
    sales = jobs.eligible_sales(spark, sf001).select(
        F.col("code_departement").alias("code_dept"), "commune", "annee", "prix_m2")
    cond = [sales[k].eqNullSafe(approx[k]) for k in keys]
    checked = (sales.join(approx, cond).groupBy(*[approx[k] for k in keys], approx["prix_median"], approx["nb_ventes"])
               .agg(F.count_if(F.col("prix_m2") < F.col("prix_median") - 0.005).alias("below"),
                    F.count_if(F.col("prix_m2") > F.col("prix_median") + 0.005).alias("above"),
                    F.count(F.lit(1)).alias("n")))
    bad = checked.where((F.col("below") > 0.51 * F.col("n")) | (F.col("above") > 0.51 * F.col("n"))
                        | (F.col("n") != F.col("nb_ventes")))
    assert bad.count() == 0
