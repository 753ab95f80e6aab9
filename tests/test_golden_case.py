"""A hand-built campaign of 4 installs, 6 invoices and 15 events with results worked out by hand.

All ids and values are made up for the test.
"""

import datetime as dt
import json

import pytest

from adtrail import jobs
from adtrail.plans import insights, reports, silver
from adtrail.plans.audit import AuditLayers
from adtrail.sources.exports import EVENT_SCHEMA, INSTALL_SCHEMA, INVOICE_SCHEMA, Exports
from compare import diff_rows

T = dt.datetime
TOUCH = T(2026, 3, 1, 9, 0)
INSTALL = T(2026, 3, 1, 10, 0)


def _install(user, platform, touch=TOUCH):
    return (user, None, "pub_1", touch, INSTALL, INSTALL, platform, "BR", "SP", "São Paulo", "AM", "pt-BR",
            "phone", "M1", "17", "VIVO", "VIVO")


def _invoice(order, status):
    return (order, None, status, dt.date(2026, 3, 1), dt.date(2026, 3, 2), "BR", 100.0, 12.5, 100.0, "BRL", 12.5)


def _event(i, user, **over):
    event_time = T(2026, 3, 2, 12, 0) + dt.timedelta(minutes=i)
    gap = over.pop("gap", dt.timedelta(minutes=180))
    payload = over.pop("payload", None)
    if payload is None:
        body = {
            "af_order_id": over.pop("order", f"ABR{i}"),
            "af_currency": over.pop("af_currency", "BRL"),
            "event::country": "BR",
            "profile::countryselected": over.pop("profile", "BR"),
            "time::local": (event_time - gap).isoformat(sep=" "),
        }
        if "content" in over:
            body["af_content_type"] = over.pop("content")
        payload = json.dumps(body)
    row = {
        "user_id": user, "customer_user_id": None, "site_id": "pub_1",
        "attributed_touch_time": over.pop("touch", TOUCH), "install_time": over.pop("install", INSTALL),
        "event_time": event_time, "event_name": "af_purchase", "event_value": payload,
        "event_revenue": over.pop("revenue", 100.0), "event_revenue_eur": 12.5, "event_revenue_currency": "BRL",
        "is_primary_attribution": over.pop("primary", True), "country_code": over.pop("country", " br "),
        "platform": "iOS" if user == "u1" else "Android", "state": "SP", "city": "São Paulo", "region": "AM",
        "language": "pt-BR", "device_category": "phone", "device_model": "M1",
    }
    assert not over, over
    return tuple(row[f.name] for f in EVENT_SCHEMA.fields)


EVENTS = [
    _event(1, "u1"),
    _event(2, "u1", order="ABR1"),
    _event(3, "u1", gap=dt.timedelta(minutes=179)),
    _event(4, "u2", gap=dt.timedelta(minutes=421)),
    _event(5, "u2", gap=dt.timedelta(minutes=178, seconds=59)),
    _event(6, "u2", order="XBR6"),
    _event(7, "u4", country="US"),
    _event(8, "u4", profile="br", revenue=50.0),
    _event(9, "u1", af_currency="USD"),
    _event(10, "u1", content="PurchaseCLE"),
    _event(11, "u1", touch=None, install=T(2025, 5, 7, 23, 59, 59)),
    _event(12, "u1", primary=None),
    _event(13, "u4", payload="{}"),
    _event(14, "u4", payload="{}"),
    _event(15, "u2", touch=T(2025, 5, 8, 0, 0, 0)),
]


@pytest.fixture(scope="module")
def layers(spark):
    installs = spark.createDataFrame(
        [_install("u1", "iOS"), _install("u1", "iOS"), _install("u2", "Android"),
         _install("u3", "Android", touch=T(2025, 5, 7, 12, 0))], INSTALL_SCHEMA)
    invoices = spark.createDataFrame(
        [_invoice("ABR1", "Approved"), _invoice("ABR1", "Approved"), _invoice("ABR5", "Approved"),
         _invoice("ABR8", "Approved"), _invoice("ABR99", "Approved"), _invoice("ABR3", "Cancelled")], INVOICE_SCHEMA)
    events = spark.createDataFrame(EVENTS, EVENT_SCHEMA)
    return AuditLayers(spark, Exports(installs, events, invoices))


def test_layer_sizes(layers):
    assert layers.silver_installs.count() == 3
    assert layers.silver_invoices.count() == 5
    assert layers.order_events.count() == 15
    assert layers.user_dim.count() == 4
    assert layers.date_dim.count() == 365
    assert layers.install_fact.count() == 3
    assert layers.conversion_fact.count() == 14
    assert layers.install_report.count() == 11
    assert layers.conversion_report.count() == 14


def test_event_ids_follow_time(layers):
    rows = layers.order_events.select("event_id", "event_time").orderBy("event_id").collect()
    assert [r.event_id for r in rows] == list(range(1, 16))
    assert [r.event_time for r in rows] == sorted(r.event_time for r in rows)


def test_verdicts(layers):
    got = {r.event_id: (r.validate_event, r.clean_event)
           for r in layers.order_events.select("event_id", "validate_event", "clean_event").collect()}
    ok = {1, 2, 3, 4, 8, 15}
    clean = {1, 2, 3, 4, 11, 12, 15}
    for i in range(1, 16):
        assert got[i] == ("OK" if i in ok else "Not OK", "Yes" if i in clean else "No"), i


def test_campaign_kpis(layers):
    rows = reports.campaign_kpis(layers.install_flags, layers.order_flags).collect()
    assert [r.value for r in rows] == [3, 14, 5, 4, 2, 35.7, 40.0, 14.3, 150.0, 75.0, 66.7, 33.3]


def test_platform_kpis(layers):
    rows = {r.platform: tuple(r)[1:] for r in reports.platform_kpis(layers.install_flags, layers.order_flags).collect()}
    assert rows["iOS"] == (1, 1, 6, 2, 1, 100.0, 33.3, 100.0, 100.0)
    assert rows["Android"] == (2, 1, 8, 3, 1, 50.0, 37.5, 50.0, 50.0)


def test_category_breakdown(layers):
    rows = [tuple(r) for r in reports.category_breakdown(layers.conversion_fact).collect()]
    assert rows == [
        ("Inválida e não faturada", 8, 57.1), ("Válida e faturada", 3, 21.4),
        ("Válida e não faturada", 2, 14.3), ("Inválida e faturada", 1, 7.1),
    ]


def test_rejection_breakdown(layers):
    rows = {r.motivo: r.pedidos for r in reports.rejection_breakdown(layers.conversion_fact).collect()}
    assert rows == {
        "Fuso horário fora da janela": 4, "Moeda divergente": 4, "Pedido fora do padrão ABR": 3,
        "País divergente": 3, "Atribuição não primária": 1, "Data de atribuição anterior a 08/05/2025": 1,
        "Artigo inválido": 1,
    }


def test_payload_quarantine(spark):
    # Made-up payloads: whitespace around an object is fine; empty, blank, cut-off text,
    # a top-level array and an unreadable local time are set aside.
    from adtrail.plans.silver import split_events

    base = list(_event(1, "u1"))
    idx = [f.name for f in EVENT_SCHEMA.fields].index("event_value")
    payloads = ['\n\t{"af_order_id": "ABR1"} \r\n', "", "   ", '{"af_order_id": "AB', "[1, 2]",
                '{"time::local": "not a time"}', '{"time::local": "2026-03-02T09:00:00.5-03:00"}', None]
    rows = []
    for p in payloads:
        r = list(base)
        r[idx] = p
        rows.append(tuple(r))
    parts = split_events(spark.createDataFrame(rows, EVENT_SCHEMA))
    kept = parts.events.select("event_value", "af_order_id", "time_local").collect()
    reasons = sorted((r.event_value, r.reason) for r in parts.quarantine.collect())
    assert sorted(r.event_value or "" for r in kept) == sorted(["", payloads[0], payloads[6]])
    assert reasons == sorted([("", "payload"), ("   ", "payload"), ('{"af_order_id": "AB', "payload"),
                              ("[1, 2]", "payload"), ('{"time::local": "not a time"}', "local_time")])
    assert {r.time_local for r in kept if r.time_local} == {T(2026, 3, 2, 9, 0, 0, 500000)}


def test_install_report_reasons(layers):
    report = layers.install_report
    e11 = report.where("af_order_id = 'ABR11'").first()
    assert e11.validate_event == "Not OK" and e11.motivo_reprovacao is None
    u3 = report.where("user_id = 'u3'").first()
    assert u3.gerou_pedido == "No" and u3.motivo_reprovacao == "Data de atribuição anterior a 08/05/2025"
    keys = {r.pk_instalacao for r in layers.install_fact.collect()}
    assert "u12026-03-01 10:00:00" in keys


def test_reports_agree_on_shared_columns(layers):
    fact = layers.conversion_fact.select("pk_conversao", "faturada", "validate_client", "categoria_conversao")
    flat = layers.conversion_report.select(
        layers.conversion_report.event_id.alias("pk_conversao"), "faturada", "validate_client", "categoria_conversao")
    assert sorted(map(tuple, fact.collect())) == sorted(map(tuple, flat.collect()))


MARCH, FIRST, SECOND = dt.date(2026, 3, 1), T(2026, 3, 2, 12, 1), T(2026, 3, 2, 12, 2)
# Worked out by hand from the events, installs and invoices above.
REPORTS = {
    "state_order_breakdown": [("SP", 14, 5, 2, 150.0)],
    "platform_month_kpis": [("iOS", MARCH, 6, 1, 100.0), ("Android", MARCH, 8, 1, 50.0)],
    "monthly_crm_reconciliation": [(MARCH, 5, 4, 4, 3, 500.0)],
    "revenue_discrepancies": [(8, "ABR8", 50.0, 100.0, 100.0, 50.0)],
    "order_resend_summary": [("ABR1", 2, FIRST, SECOND, "OK", True)],
    "install_to_first_order": [("u12026-03-01 10:00:00", "u1", 1561.0), ("u22026-03-01 10:00:00", "u2", 1564.0)],
    "user_identity_changes": [],
    "rule_cutoff_what_if": [
        ("default", 14, 5), ("cutoff_2025_01_01", 14, 6), ("window_150_450", 14, 6), ("window_180_240", 14, 3),
        ("any_prefix", 14, 6), ("blocked_voucher", 14, 6)],
    "site_quality_scorecard": [("pub_1", 3, 14, 5, 4, 2, 150.0, 5 / 14)],
    "site_rejection_reasons": [("pub_1", reason, n, 100 * n / 14) for reason, n in (
        ("Fuso horário fora da janela", 4), ("Moeda divergente", 4), ("Pedido fora do padrão ABR", 3), ("País divergente", 3),
        ("Atribuição não primária", 1), ("Data de atribuição anterior a 08/05/2025", 1), ("Artigo inválido", 1))],
    "top_sites_invalid_orders": [(1, "pub_1", 9, 14)],
    "top_users_by_orders": [(1, "u1", 6, 2), (2, "u2", 4, 2), (3, "u4", 4, 1)],
    "local_offset_by_state": [("SP", 180, 10, 1), ("SP", 179, 2, 1), ("SP", 421, 1, 0)],
    "weekday_order_validity": [(1, "Segunda", 14, 5, 5 / 14)],
    "daily_conversion_funnel": [(MARCH, 3, 0, 0, 0, 0, 0.0), (dt.date(2026, 3, 2), 0, 14, 5, 4, 2, 150.0)],
    "platform_kpis_by_metric": [
        ("instalacoes", 2.0, 1.0), ("instalacoes_com_pedido", 1.0, 1.0), ("pedidos", 8.0, 6.0), ("pedidos_validos", 3.0, 2.0),
        ("pedidos_validos_faturados", 1.0, 1.0), ("receita_faturada_valida", 50.0, 100.0), ("taxa_validacao_pct", 37.5, 33.3),
        ("ticket_medio", 50.0, 100.0), ("instalacoes_com_pedido_pct", 50.0, 100.0)],
    "install_cohort_conversion": [(dt.date(2026, 2, 23), 3, 2, 2, 1)],
    "silver_key_profile": [("install", 3, 3), ("faturadas", 5, 5)],
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_rows(spark, layers, monkeypatch, name):
    monkeypatch.setattr(jobs, "_layers", lambda *_, **__: layers)
    rows = getattr(jobs, name)(spark, "")
    if name == "daily_conversion_funnel":
        assert rows.count() == 365
        rows = rows.where("instalacoes + pedidos > 0")
    assert not diff_rows(rows.collect(), REPORTS[name])


def test_cleaned_tables_keep_the_first_copy(spark):
    base = dict(zip(INSTALL_SCHEMA.fieldNames(), _install("u1", " IOS "), strict=True))
    rows = [base | {"customer_user_id": None}, base | {"customer_user_id": "c2", "carrier": "a"},
            base | {"customer_user_id": "c2", "carrier": " Tim "}, base | {"user_id": "u2", "country_code": " br", "state": None}]
    kept = {r.user_id: r for r in silver.clean_installs(spark.createDataFrame(
        [tuple(r[c] for c in INSTALL_SCHEMA.fieldNames()) for r in rows], INSTALL_SCHEMA)).collect()}
    assert (kept["u1"].customer_user_id, kept["u1"].carrier, kept["u1"].platform) == ("c2", "TIM", "ios")
    assert (kept["u2"].country_code, kept["u2"].state, kept["u2"].install_date) == ("BR", None, INSTALL)

    first = dict(zip(INVOICE_SCHEMA.fieldNames(), _invoice("A1", " Approved"), strict=True))
    rows = [first | {"status": "Pending"}, first, first | {"ctry_delivery": " br "}, first | {"order_id": "A2", "ctry_delivery": " br "}]
    kept = {r.order_id: r for r in silver.clean_invoices(spark.createDataFrame(
        [tuple(r[c] for c in INVOICE_SCHEMA.fieldNames()) for r in rows], INVOICE_SCHEMA)).collect()}
    assert (kept["A1"].status, kept["A1"].mes_referencia, kept["A2"].ctry_delivery) == (" Approved", MARCH, "BR")


def test_devices_with_several_logins(spark):
    rows = [(i, "u1", login, T(2026, 3, 1, i)) for i, login in enumerate(["a", None, "b", "a", "b"], 1)] + [(9, "u2", "a", FIRST)]
    events = spark.createDataFrame(rows, "event_id long, user_id string, customer_user_id string, event_time timestamp_ntz")
    assert [tuple(r) for r in insights.user_identity_changes(events).collect()] == [("u1", 2, "b")]


def test_reach_merges_the_sketches_of_days(spark):
    rows = [(f"u{i % 50}", "c" if i % 2 else None, T(2026, 1, 1) + dt.timedelta(days=i % 60)) for i in range(600)]
    events = spark.createDataFrame(rows, "user_id string, customer_user_id string, event_time timestamp_ntz")
    got = {(r.periodo, r.inicio): (r.dispositivos, r.logins) for r in insights.reach_by_period(insights.daily_reach(events)).collect()}
    assert got["total", dt.date(2026, 1, 1)] == (50, 1) == got["trimestre", dt.date(2026, 1, 1)]
    january = {u for u, _, t in rows if t.month == 1}
    assert got["mes", dt.date(2026, 1, 1)] == (len(january), 1)
    week = {u for u, _, t in rows if dt.date(2026, 1, 5) <= t.date() < dt.date(2026, 1, 12)}
    assert got["semana", dt.date(2026, 1, 5)] == (len(week), 1)
    assert len(got) == 1 + 1 + 3 + 9
