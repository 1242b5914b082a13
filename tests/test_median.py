"""The distributed exact quantiles against brute force."""

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from price_trends.operators.median import approx_median, exact_median, exact_quantiles, values_at_ranks

values = st.one_of(st.integers(500, 600).map(float), st.floats(500.0, 20000.0, allow_nan=False))
keys = st.sampled_from(["a", "b", "c", None])
PROBS = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]


def _groups(rows):
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    return groups


def _brute(rows):
    return {k: (len(vs), float(statistics.median(vs))) for k, vs in _groups(rows).items()}


def _brute_quantile(values, p):
    s = sorted(values)
    pos = p * (len(s) - 1)
    lo, hi = int(pos // 1), int(-(-pos // 1))
    a, b = s[lo], s[hi]
    return a if a == b else a * (1 - (pos - lo)) + b * (pos - lo)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(keys, values), min_size=1, max_size=300), st.sampled_from([0.01, 1.0, 1e6]))
def test_exact_quantiles_match_brute_force_at_any_bin_width(spark, rows, bin_width):
    df = spark.createDataFrame(rows, "k string, v double").repartition(4)
    got = {(r.k, r.p): (r.n, r.value) for r in exact_quantiles(df, ["k"], "v", PROBS, bin_width).collect()}
    groups = _groups(rows)
    assert len(got) == len(groups) * len(PROBS)
    for k, vs in groups.items():
        for p in PROBS:
            n, value = got[(k, p)]
            want = _brute_quantile(vs, p)
            assert n == len(vs)
            assert abs(value - want) <= 1e-9 * abs(want), (k, p, value, want)


def test_hot_group_with_many_ties_and_split_partitions(spark):
    # One key holds most rows, with heavy ties; the rest are small groups.
    rows = [("hot", float(1000 + (i % 37))) for i in range(20000)]
    rows += [("hot", 5000.0)] * 3000 + [(f"k{i}", float(600 + i)) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(8)
    assert {r.k: (r.n, r.median) for r in exact_median(df, ["k"], "v").collect()} == _brute(rows)


def test_order_and_split_do_not_change_the_result(spark):
    rows = [("a", float(v)) for v in range(1000, 3000, 7)] + [("b", 1000.0), ("b", 2000.0)]
    one = spark.createDataFrame(rows, "k string, v double").coalesce(1)
    many = spark.createDataFrame(list(reversed(rows)), "k string, v double").repartition(7)
    assert sorted(exact_median(one, ["k"], "v").collect()) == sorted(exact_median(many, ["k"], "v").collect())


def test_ranks_outside_a_group_give_null_and_null_values_do_not_count(spark):
    df = spark.createDataFrame([("a", 3.0), ("a", 1.0), ("a", None), ("b", None)], "k string, v double")
    got = values_at_ranks(df, ["k"], "v", [lambda n: n - 1, lambda n: n]).collect()
    assert [(r.k, r.n, r["values"]) for r in got] == [("a", 2, [3.0, None])]


def test_approx_median_rank_error(spark):
    rows = [("a", float(v)) for v in range(10000)]
    n = len(rows)
    m = approx_median(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").first().median
    below = sum(1 for _, v in rows if v < m - 0.005)
    above = sum(1 for _, v in rows if v > m + 0.005)
    assert below <= 0.51 * n and above <= 0.51 * n


def test_values_are_sent_to_their_bin_only_once(spark):
    df = spark.range(1000).selectExpr("id % 7 AS k", "double(id) AS v")
    plan = exact_median(df, ["k"], "v")._jdf.queryExecution().executedPlan().toString()
    sent = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # The values (shown for both steps, which share them), the sizes of bins and what is found in them.
    assert len(sent) <= 5, plan
    assert not any("_v" in line.split("hashpartitioning")[1] for line in sent), plan
