"""Approximate queries against exact answers computed independently in DuckDB."""

import pytest

from adtrail import jobs
from compare import duckdb_rows
from conftest import sf_dir


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.01")


def _within(est, exact, rel=0.05):
    return abs(est - exact) <= rel * exact


def test_daily_distinct_buyers(spark, folder):
    got = {r.dia: (r.compradores, r.logins) for r in jobs.approx_daily_distinct_buyers(spark, folder).collect()}
    _, exact = duckdb_rows(folder, "SELECT CAST(event_time AS DATE), count(DISTINCT user_id), "
                                   "count(DISTINCT customer_user_id) FROM order_events GROUP BY 1")
    assert len(got) == len(exact)
    good = sum(_within(got[d][0], u) and _within(got[d][1], c) for d, u, c in exact)
    assert good >= 0.95 * len(exact)


def test_distinct_devices_by_site(spark, folder):
    got = {r.site_id: r.dispositivos for r in jobs.approx_distinct_devices_by_site(spark, folder).collect()}
    _, exact = duckdb_rows(folder, "SELECT site_id, count(DISTINCT user_id) FROM order_events GROUP BY 1")
    assert set(got) == {s for s, _ in exact}
    assert all(_within(got[s], n) for s, n in exact)


def _rank_ok(values, v, q, slack):
    below = sum(x < v for x in values)
    at_most = sum(x <= v for x in values)
    target = q * len(values)
    return below - slack <= target <= at_most + slack and v in values


def test_time_gap_quantiles(spark, folder):
    rules = jobs._layers(spark, folder).event_rules
    rows = rules.where("time_zone_difference_min IS NOT NULL").selectExpr(
        "upper(trim(state)) AS state", "time_zone_difference_min AS d").collect()
    by_state = {}
    for r in rows:
        by_state.setdefault(r.state, []).append(r.d)
    for r in jobs.approx_time_gap_quantiles(spark, folder).collect():
        values = by_state[r.state]
        slack = 0.01 * len(values) + 1
        for q, v in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            assert _rank_ok(values, v, q, slack), (r.state, q, v)


def test_revenue_quantiles(spark, folder):
    flags = jobs._flags_with(jobs._layers(spark, folder), "event_revenue").where("event_revenue IS NOT NULL")
    by_platform = {}
    for r in flags.select("platform", "event_revenue").collect():
        by_platform.setdefault(r.platform, []).append(r.event_revenue)
    for r in jobs.approx_revenue_quantiles_by_platform(spark, folder).collect():
        values = by_platform[r.platform]
        slack = 0.01 * len(values) + 1
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert _rank_ok(values, v, q, slack), (r.platform, q, v)
