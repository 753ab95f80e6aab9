"""Plan shape: the core jobs stay in the JVM, prune their scans and shuffle the way intended."""

import pytest

from adtrail import jobs
from adtrail.plans import insights, silver
from adtrail.sources.exports import read_exports
from conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", ["campaign_kpis", "conversion_category_breakdown", "rule_outcome_distribution",
                                  "user_order_sessions", "bronze_key_profile"])
def test_core_jobs_run_no_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_events_are_numbered_by_minute(spark):
    events = jobs._layers(spark, sf_dir("sf0.001")).event_rules.selectExpr("*", "monotonically_increasing_id() AS _row")
    plan = silver.event_numbers(events)._jdf.queryExecution().executedPlan().toString().lower()
    assert "hashpartitioning(_seq_minute" in plan


def test_scan_reads_only_needed_columns(spark):
    df = jobs.invoice_duplicate_keys(spark, sf_dir("sf0.001"))
    scans = [line for line in _plan(df).splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<order_id:string>" in s for s in scans)


def test_calendar_is_broadcast(spark):
    plan = jobs.weekday_order_validity(spark, sf_dir("sf0.001"))._jdf.queryExecution().toString()
    assert "BroadcastExchange" in plan or "broadcast" in plan.lower()


def test_each_payload_is_parsed_once(spark):
    events = read_exports(spark, sf_dir("sf0.001")).events
    for rows in (silver.split_events(events).events, silver.split_events(events).quarantine, insights.event_previews(events)):
        assert rows._jdf.queryExecution().executedPlan().toString().count("from_json(") == 1


@pytest.mark.parametrize("name, joined", [
    ("campaign_kpis", "crm_invoices"), ("platform_kpis", "crm_invoices"), ("campaign_performance_report", "dim_usuario")])
def test_reports_count_stored_flags(spark, name, joined):
    read = getattr(jobs, name)(spark, sf_dir("sf0.001")).inputFiles()
    assert read and not [f for f in read if joined in f]
