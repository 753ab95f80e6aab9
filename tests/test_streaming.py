"""Streaming jobs fed in arrival order as several files, stopped and restarted, must end
with the same result as their batch counterparts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from adtrail import jobs
from adtrail.streaming import jobs as streaming
from compare import diff_rows
from conftest import sf_dir

PARTS = 4


def _split(table_path: str, out_dir: str, name: str, parts: int) -> list[str]:
    """Cut an export into ``parts`` files in stored (arrival) order."""
    table = pq.read_table(table_path)
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(out_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    return files


@pytest.fixture(scope="module")
def arrivals(tmp_path_factory):
    """Two arrival folders: the first half of the files, then all of them (a restart)."""
    src = sf_dir("sf0.01")
    staging = str(tmp_path_factory.mktemp("arrivals"))
    out = {}
    for name in ("order_events", "app_installs"):
        files = _split(os.path.join(src, f"{name}.parquet"), staging, name, PARTS)
        out[name] = files
    return out


def _feed(files, upto, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)


def _run_in_two_phases(spark, files, name, runner):
    root = tempfile.mkdtemp(prefix="stream-test-")
    inbox = os.path.join(root, "inbox")
    paths = streaming.StreamPaths(os.path.join(root, "sink"), os.path.join(root, "checkpoint"))
    _feed(files, PARTS // 2, inbox)
    runner(streaming.stream_export(spark, inbox, name, max_files_per_trigger=1), paths).count()
    _feed(files, PARTS, inbox)
    result = runner(streaming.stream_export(spark, inbox, name, max_files_per_trigger=1), paths).collect()
    again = runner(streaming.stream_export(spark, inbox, name, max_files_per_trigger=1), paths).collect()
    assert not diff_rows(result, again), "a rerun with nothing new changed the result"
    return result


def test_event_rules_stream_equals_batch(spark, arrivals):
    got = _run_in_two_phases(spark, arrivals["order_events"], "order_events",
                             lambda s, p: streaming.run_event_rules(spark, s, p))
    expected = jobs.silver_event_rules(spark, sf_dir("sf0.01")).collect()
    assert not diff_rows(got, expected)


def test_install_dedup_stream_equals_batch(spark, arrivals):
    got = _run_in_two_phases(spark, arrivals["app_installs"], "app_installs",
                             lambda s, p: streaming.run_install_dedup(spark, s, p))
    expected = jobs.silver_installs(spark, sf_dir("sf0.01")).collect()
    assert not diff_rows(got, expected)


def test_first_order_events_stream_equals_batch(spark, arrivals):
    got = _run_in_two_phases(spark, arrivals["order_events"], "order_events",
                             lambda s, p: streaming.run_first_order_events(spark, s, p))
    first = jobs.silver_order_events(spark, sf_dir("sf0.01")).where("order_event_seq = 1")
    expected = first.drop("event_id", "validate_event", "clean_event", "order_event_seq").collect()
    assert not diff_rows(got, expected)


def test_daily_kpis_stream_equals_batch(spark, arrivals):
    got = _run_in_two_phases(spark, arrivals["order_events"], "order_events",
                             lambda s, p: streaming.run_daily_order_kpis(spark, s, p))
    first = jobs.silver_order_events(spark, sf_dir("sf0.01")).where("order_event_seq = 1")
    expected = streaming.daily_order_kpis(first).collect()
    assert not diff_rows(got, expected)


def test_bursts_stream_equals_batch(spark, arrivals):
    got = _run_in_two_phases(spark, arrivals["order_events"], "order_events",
                             lambda s, p: streaming.run_order_bursts(spark, s, p, threshold=3))
    from adtrail.plans.insights import hourly_order_bursts

    expected = hourly_order_bursts(jobs.silver_order_events(spark, sf_dir("sf0.01")), threshold=3).collect()
    assert len(expected) > 0
    assert not diff_rows(got, expected)


def test_crm_match_stream_equals_batch(spark, arrivals):
    invoices = jobs._layers(spark, sf_dir("sf0.01")).silver_invoices
    got = _run_in_two_phases(spark, arrivals["order_events"], "order_events",
                             lambda s, p: streaming.run_crm_match(spark, s, invoices, p))
    report = jobs._layers(spark, sf_dir("sf0.01")).conversion_report
    expected = report.select("af_order_id", "faturada", "status_faturamento", "validate_client",
                             "categoria_conversao").collect()
    assert not diff_rows(got, expected)


def test_invoices_count_whenever_they_arrive(spark, arrivals, tmp_path):
    """Events first, then invoices: the stored orders are matched again without new events."""
    report = jobs._layers(spark, sf_dir("sf0.01")).conversion_report
    expected = report.select("af_order_id", "faturada", "status_faturamento", "validate_client", "categoria_conversao").collect()
    invoices = jobs._layers(spark, sf_dir("sf0.01")).silver_invoices
    paths = streaming.StreamPaths(str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    _feed(arrivals["order_events"], PARTS, str(tmp_path / "inbox"))

    def match(crm):
        events = streaming.stream_export(spark, str(tmp_path / "inbox"), "order_events")
        return streaming.run_crm_match(spark, events, crm, paths).collect()

    assert {r.faturada for r in match(invoices.limit(0))} == {"No"}
    assert not diff_rows(match(invoices), expected)


@pytest.mark.parametrize("order", [("crm_invoices", "order_events", "app_installs"), ("app_installs", "order_events", "crm_invoices")])
def test_campaign_funnel_follows_all_three_streams(spark, tmp_path, order):
    paths = streaming.StreamPaths(str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    files = {name: _split(os.path.join(sf_dir("sf0.001"), f"{name}.parquet"), str(tmp_path), name, 2) for name in order}
    for name in order:
        os.makedirs(tmp_path / "in" / name)

    def funnel():
        streams = [streaming.stream_export(spark, str(tmp_path / "in" / n), n, max_files_per_trigger=1)
                   for n in ("app_installs", "order_events", "crm_invoices")]
        return streaming.run_campaign_funnel(spark, *streams, paths).collect()

    for upto in (1, 2):
        for name in order:
            _feed(files[name], upto, str(tmp_path / "in" / name))
            got = funnel()
    assert not diff_rows(got, jobs.daily_conversion_funnel(spark, sf_dir("sf0.001")).collect())
    assert not diff_rows(got, funnel())
