"""Physical plans: no Python in the hot path, filters and column pruning reach
the Parquet scan, top-k is limited per group before the shuffle."""

from price_trends.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_no_python_udfs(spark, sf001):
    for name in ("yearly_trends", "eligible_sales", "refresh_diff", "answer_selection_status",
                 "raw_to_top_growth_by_department"):
        plan = _formatted(getattr(jobs, name)(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_trends_scan_reads_only_needed_columns(spark, sf001):
    plan = _formatted(jobs.approx_yearly_trends(spark, sf001))
    scans = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert scans
    for line in scans:
        assert "voie" not in line and "section" not in line and "surface_terrain" not in line


def test_store_filters_are_pushed_down(spark, sf001):
    for df in (jobs.top_growth(spark, sf001), jobs.commune_history(spark, sf001)):
        plan = _formatted(df)
        pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
        assert any("code_dept" in line for line in pushed), plan


def test_ranking_limits_each_department_before_shuffle(spark, sf001):
    plan = _formatted(jobs.top_growth_by_department(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_median_keeps_whole_groups_out_of_one_buffer(spark, sf001):
    plan = _formatted(jobs.yearly_trends(spark, sf001))
    assert "median(" not in plan and "percentile" not in plan


def test_no_ranks_are_computed_where_only_keys_matter(spark, sf001):
    for job in (jobs.load_summary, jobs.raw_to_growth_status):
        assert "Window" not in _formatted(job(spark, sf001))
