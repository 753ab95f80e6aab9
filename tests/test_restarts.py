"""Results must follow the exports they are made from: across sessions, and when files change."""

import os

import pyarrow.parquet as pq
import pytest

from adtrail import jobs
from adtrail.plans import reports
from adtrail.plans.audit import AuditLayers
from adtrail.sources.layers import LayerStore
from compare import diff_rows
from conftest import sf_dir

STREAMS = {
    "stream_event_rules": lambda spark, folder: jobs.silver_event_rules(spark, folder),
    "stream_install_dedup": lambda spark, folder: jobs.silver_installs(spark, folder),
    "stream_first_order_events": lambda spark, folder: jobs.silver_order_events(spark, folder).where(
        "order_event_seq = 1").drop("event_id", "validate_event", "clean_event", "order_event_seq"),
    "stream_order_bursts": lambda spark, folder: jobs.hourly_order_bursts(spark, folder),
}
EXPORTS = ("order_events", "app_installs", "crm_invoices")


def _deliver(folder, name, part, of=2):
    table = pq.read_table(os.path.join(sf_dir("sf0.001"), f"{name}.parquet"))
    size = -(-table.num_rows // of)
    os.makedirs(folder / f"{name}.parquet", exist_ok=True)
    pq.write_table(table.slice(part * size, size), folder / f"{name}.parquet" / f"part-{part}.parquet")


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_a_stream_goes_on_in_a_new_session(spark, tmp_path, name):
    for export in EXPORTS:
        _deliver(tmp_path, export, 0)
    getattr(jobs, name)(spark, str(tmp_path)).count()
    for export in EXPORTS:
        _deliver(tmp_path, export, 1)
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))  # as a new session does
    got = getattr(jobs, name)(spark, str(tmp_path)).collect()
    assert not diff_rows(got, STREAMS[name](spark, str(tmp_path)).collect())


def test_a_replaced_export_changes_the_next_result(spark, tmp_path):
    for export in EXPORTS:
        _deliver(tmp_path, export, 0, of=1)
    whole = jobs.rule_outcome_distribution(spark, str(tmp_path)).collect()
    table = pq.read_table(tmp_path / "order_events.parquet" / "part-0.parquet")
    pq.write_table(table.slice(0, 300), tmp_path / "order_events.parquet" / "part-0.parquet")
    assert diff_rows(whole, jobs.rule_outcome_distribution(spark, str(tmp_path)).collect())


def test_reports_read_the_layers_of_the_last_refresh(spark):
    expected = jobs.campaign_audit_refresh(spark, sf_dir("sf0.001")).collect()
    stored = AuditLayers.from_store(spark, LayerStore(spark))
    assert not diff_rows(reports.campaign_kpis(stored.install_flags, stored.order_flags).collect(), expected)
