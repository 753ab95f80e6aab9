"""Attribution checks against plain Python over whole tables, and the stored reports."""

import datetime as dt
import re
from bisect import bisect_right
from collections import defaultdict

import pytest

from adtrail import jobs
from adtrail.plans import attribution
from adtrail.plans.reports import campaign_kpis
from conftest import sf_dir

T = dt.datetime
FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, spark):
    layers = jobs._layers(spark, sf_dir(request.param))
    return layers, layers.silver_installs.collect(), layers.conversion_report.collect()


def test_touch_to_install_quantiles(tables):
    layers, installs, _ = tables
    gaps, sizes = defaultdict(list), defaultdict(int)
    for r in installs:
        sizes[r.site_id] += 1
        if r.attributed_touch_time is not None:
            gaps[r.site_id].append((r.install_time - r.attributed_touch_time) / dt.timedelta(minutes=1))
    got = attribution.site_touch_to_install(layers.silver_installs).collect()
    assert len(got) == len(sizes)
    for r in got:
        values = sorted(gaps[r.site_id])
        assert (r.instalacoes, r.com_toque, r.toque_depois) == (sizes[r.site_id], len(values), sum(v < 0 for v in values))
        for p, value in ((5, r.p05), (50, r.p50), (95, r.p95)):
            expected = values[-(-len(values) * p // 100) - 1] if values else None
            assert value == (pytest.approx(expected) if values else None)


def test_orders_go_to_the_current_install(spark):
    # Made-up devices: u1 installs twice on one day and once later, u2 never.
    installs = spark.createDataFrame(
        [("u1", T(2026, 3, 1, 10)), ("u1", T(2026, 3, 1, 12)), ("u1", T(2026, 3, 5, 8))], "user_id string, install_time timestamp_ntz")
    times = [("u1", T(2026, 3, 1, 9)), ("u1", T(2026, 3, 1, 12)), ("u1", T(2026, 3, 5, 7)), ("u1", T(2026, 3, 9, 0)),
             ("u1", T(2026, 2, 1, 0)), ("u2", T(2026, 3, 1, 0))]
    orders = spark.createDataFrame([(*t, "OK", "OK", 10.0, "BRL") for t in times],
                                   "user_id string, event_time timestamp_ntz, validate_event string, "
                                   "validate_client string, event_revenue double, event_revenue_currency string")
    got = {(r.user_id, r.install_time): (r.instalacao_num, r.pedidos, r.receita)
           for r in attribution.reinstall_order_attribution(orders, installs).collect()}
    assert got == {("u1", T(2026, 3, 1, 10)): (1, 0, 0.0), ("u1", T(2026, 3, 1, 12)): (2, 2, 20.0),
                   ("u1", T(2026, 3, 5, 8)): (3, 1, 10.0), ("u1", None): (None, 2, 20.0), ("u2", None): (None, 1, 10.0)}


def test_every_order_is_credited_once(tables):
    layers, installs, orders = tables
    times, expected = defaultdict(list), defaultdict(int)
    for r in installs:
        times[r.user_id].append(r.install_time)
        expected[r.user_id, r.install_time] = 0
    for r in orders:
        known = sorted(times[r.user_id])
        at = bisect_right(known, r.event_time)
        expected[r.user_id, known[at - 1] if at else None] += 1
    got = attribution.reinstall_order_attribution(layers.conversion_report, layers.silver_installs).collect()
    assert {(r.user_id, r.install_time): r.pedidos for r in got} == expected and len(got) == len(expected)


def test_conflicts_with_the_install_report(tables):
    layers, installs, orders = tables
    reported = {(r.user_id, r.install_time): (r.attributed_touch_time, r.site_id) for r in installs}
    devices = {r.user_id for r in installs}
    expected = sorted(((r.user_id, r.event_time, (r.user_id, r.install_time) in reported) for r in orders
                       if r.user_id in devices
                       and reported.get((r.user_id, r.install_time)) != (r.attributed_touch_time, r.site_id)), key=str)
    got = attribution.attribution_conflicts(layers.conversion_report, layers.silver_installs).collect()
    assert sorted(((r.user_id, r.event_time, r.instalacao_encontrada) for r in got), key=str) == expected


def test_misspelled_order_ids_find_their_invoice(tables):
    layers, _, orders = tables
    sent = {r.af_order_id for r in layers.event_json.select("af_order_id").collect()}
    by_digits = defaultdict(list)
    for r in layers.silver_invoices.collect():
        if r.order_id not in sent:
            by_digits[re.sub("[^0-9]", "", r.order_id or "")].append(r.order_id)
    by_digits.pop("", None)
    expected = sorted((r.af_order_id, i) for r in orders if r.faturada == "No" and r.af_order_id is not None
                      for i in by_digits.get(re.sub("[^0-9]", "", r.af_order_id), []))
    unmatched = jobs.insights.crm_orders_without_events(layers.silver_invoices, layers.event_json)
    got = attribution.crm_order_id_recovery(layers.conversion_report, unmatched).collect()
    assert sorted((r.af_order_id, r.order_id) for r in got) == expected


def test_silver_refresh_accounts_for_every_row(spark):
    rows = jobs.silver_layer_refresh(spark, sf_dir("odd")).collect()
    assert [r.table for r in rows] == ["install", "faturadas", "event_json", "event_regras", "event_pedidos"]
    for r in rows:
        assert r.linhas_lidas == r.linhas_gravadas + r.repetidas + r.quarentena > 0


def test_performance_report_reads_stored_tables(spark):
    folder = sf_dir("sf0.001")
    report = jobs.campaign_performance_report(spark, folder)
    rows = {(r.secao, r.item, r.medida): r.valor for r in report.collect()}
    layers = jobs._layers(spark, folder)
    for r in campaign_kpis(layers.install_flags, layers.order_flags).collect():
        assert rows["kpis", r.metric, "valor"] == r.value
    sections = [s for s, _, _ in rows]
    assert {s: sections.count(s) for s in set(sections)} == {"kpis": 12, "plataforma": 18, "categoria": 8, "motivo": 14}
