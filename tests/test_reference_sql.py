"""Every table job against its reference SQL, on the sf0.01 tables and on the
small tables with nulls, repeated rows and repeated keys."""

import pytest

from price_trends.plans import jobs, reference_sql, visits_sql, whole_sales_sql

from frames import assert_same_rows, duckdb_result

BY_JOB = reference_sql.BY_JOB | whole_sales_sql.BY_JOB | visits_sql.BY_JOB
ORDERED = {"commune_history": "annee", "raw_to_commune_history": "annee"}


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_reference_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001).toPandas()
    assert_same_rows(got, duckdb_result(sf001, BY_JOB[name]), ordered_by=ORDERED.get(name))


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    got = getattr(jobs, name)(spark, odd_dir).toPandas()
    assert_same_rows(got, duckdb_result(odd_dir, BY_JOB[name]), ordered_by=ORDERED.get(name))
