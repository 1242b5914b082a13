"""The valuation model on the project's tables: better than department medians, and reusable."""

import os

from pyspark.sql import functions as F

from price_trends.operators import valuation
from price_trends.plans import jobs

TRAINED_ON = "annee < 2024"


def _median_error(df, estimate):
    error = F.abs(F.col(estimate) - F.col("valeur_fonciere")) / F.col("valeur_fonciere")
    return df.select(F.median(error)).first()[0]


def test_estimates_beat_the_department_median(spark, sf001, workdir):
    model = os.path.join(workdir, "model")
    estimated = jobs.estimate_sale_values(spark, sf001, model=model)
    sales = jobs.eligible_sales(spark, sf001)
    assert estimated.count() == sales.where("annee = 2024").count()
    assert estimated.where("valeur_estimee IS NULL OR valeur_estimee <= 0").count() == 0
    old = sales.where(TRAINED_ON)
    overall = old.select(F.median("prix_m2")).first()[0]
    medians = old.groupBy(F.col("code_departement").alias("code_dept")).agg(F.median("prix_m2").alias("m2"))
    simple = estimated.join(medians, "code_dept", "left").withColumn("simple", F.coalesce("m2", F.lit(overall)) * F.col("surface_bati"))
    assert _median_error(estimated, "valeur_estimee") <= 0.9 * _median_error(simple, "simple")


def test_a_model_without_sales_estimates_nothing(spark, sf001, workdir):
    model = os.path.join(workdir, "model")
    sales = jobs.eligible_sales(spark, sf001).withColumns({"type_de_voie": F.lit("RUE"), "voie": F.lit("HAUTE")})
    valuation.train_valuation(sales.limit(0), model)
    assert valuation.estimate_values(sales, model).count() == 0


def test_training_keeps_all_sales_only_after_levels_with_many_groups(spark, sf001, workdir, monkeypatch):
    kept, keep = [], valuation.cut_lineage

    def watch(df):
        kept.append("total" in df.columns)
        return keep(df)

    monkeypatch.setattr(valuation, "cut_lineage", watch)
    jobs.estimate_sale_values(spark, sf001, model=os.path.join(workdir, "model"))
    assert sum(kept) == 3 and len(kept) == 3 + len(valuation.LEVELS)
