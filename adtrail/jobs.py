"""Runnable audit jobs: each takes a session and the folder holding the three exports.

Every job reads ``app_installs``, ``order_events`` and/or ``crm_invoices`` from
``source_dir`` and returns its result as a DataFrame. Jobs that build a layer table also
replace that table in the session's warehouse (see ``LayerStore``) and return the stored
table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from adtrail.config import AuditConfig, DEFAULT_CONFIG
from adtrail.plans import attribution, deliveries, drift, insights, models, quality, refresh, releases, reports
from adtrail.operators import shaping
from adtrail.plans.audit import AuditLayers
from adtrail.sources.exports import read_export, read_exports
from adtrail.session import warehouse_dir
from adtrail.sources.layers import LayerStore
from adtrail.streaming import jobs as streaming


def _layers(spark: SparkSession, source_dir: str, *materialize: str, cfg: AuditConfig = DEFAULT_CONFIG) -> AuditLayers:
    store = LayerStore(spark) if materialize else None
    return AuditLayers.from_dir(spark, source_dir, cfg, store=store, materialize=materialize)


# ---------------------------------------------------------------- silver layer

def silver_installs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the install export into ``silver.install``: one row per device and install time."""
    return _layers(spark, source_dir, "silver_installs").silver_installs


def silver_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the CRM export into ``silver.faturadas``: one row per order id."""
    return _layers(spark, source_dir, "silver_invoices").silver_invoices


def silver_event_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten the order events' payloads; unreadable rows go to ``silver.event_quarentena``."""
    layers = _layers(spark, source_dir, "event_quarantine")
    layers.event_quarantine
    return layers.event_json


def event_payload_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order events set aside because their payload or local time is unreadable."""
    return _layers(spark, source_dir, "event_quarantine").event_quarantine


def silver_event_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every readable event with its rule flags, stored as ``silver.event_regras``."""
    layers = _layers(spark, source_dir, "event_quarantine", "event_rules")
    layers.event_quarantine
    return layers.event_rules


def silver_order_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbered events with verdicts and resend numbers, stored as ``silver.event_pedidos``."""
    return _layers(spark, source_dir, "order_events").order_events


# ------------------------------------------------------------------ gold layer

def gold_user_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every device seen in installs or order events, stored as ``gold.dim_usuario``."""
    return _layers(spark, source_dir, "user_dim").user_dim


def gold_date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The campaign calendar, stored as ``gold.dim_data``."""
    return _layers(spark, source_dir, "date_dim").date_dim


def gold_install_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per cleaned install, stored as ``gold.ft_instalacao``."""
    return _layers(spark, source_dir, "install_fact").install_fact


def gold_conversion_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order with verdicts, install and CRM match, stored as ``gold.ft_conversao``."""
    return _layers(spark, source_dir, "conversion_fact").conversion_fact


def install_order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each install with each of its orders, stored as ``gold.relatorio_instalacoes``."""
    return _layers(spark, source_dir, "install_report").install_report


def order_crm_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-to-CRM reconciliation from silver, stored as ``gold.conversao_final``."""
    return _layers(spark, source_dir, "conversion_report").conversion_report


# ------------------------------------------------------------------- reports

def install_funnel_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every install flagged by whether it led to an order and to a valid invoiced one."""
    return _layers(spark, source_dir).install_flags


def order_funnel_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order flagged valid / invoiced / valid-approved-invoiced, with its revenue."""
    return _layers(spark, source_dir).order_flags


def campaign_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve headline KPIs from installs to valid invoiced revenue."""
    return reports.campaign_kpis(*_layers(spark, source_dir).both_flags())


def platform_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """iOS against Android on the funnel's measures."""
    return reports.platform_kpis(*_layers(spark, source_dir).both_flags())


def conversion_category_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per conversion category with their share, largest first."""
    return reports.category_breakdown(_layers(spark, source_dir).conversion_fact)


def rejection_reason_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders failing each of the seven rejection reasons, with their share of all orders."""
    return reports.rejection_breakdown(_layers(spark, source_dir).conversion_fact)


# ------------------------------------------------------------- quality checks

def bronze_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts beside distinct id counts of the three raw exports."""
    ex = read_exports(spark, source_dir)
    return quality.bronze_key_profile(ex.installs, ex.events, ex.invoices)


def silver_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver row counts beside distinct keys."""
    layers = _layers(spark, source_dir)
    return quality.silver_key_profile(layers.silver_installs, layers.silver_invoices)


def invoice_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM order ids on more than one invoice row, ordered by order id."""
    inv = read_export(spark, source_dir, "crm_invoices")
    return quality.duplicate_keys(inv, ["order_id"]).orderBy("order_id")


def install_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """(device, install time) pairs on more than one raw install row."""
    return quality.duplicate_keys(read_export(spark, source_dir, "app_installs"), ["user_id", "install_time"])


def invoice_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw invoice row whose order id repeats, sorted by order id."""
    return quality.duplicate_rows(read_export(spark, source_dir, "crm_invoices"), "order_id")


def event_crm_join_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joined rows and matched events of raw events against raw invoices."""
    ex = read_exports(spark, source_dir)
    return quality.join_coverage(ex.events, ex.invoices)


def rule_outcome_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome counts of each event rule over all flattened events."""
    return quality.rule_distribution(_layers(spark, source_dir).event_rules)


def time_gap_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of event time minus local time in whole minutes."""
    return quality.time_gap_histogram(_layers(spark, source_dir).event_json)


def gold_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold table sizes and repeated keys; fails if any key repeats."""
    layers = _layers(spark, source_dir)
    return quality.gold_key_check(layers.user_dim, layers.install_fact, layers.conversion_fact)


# ------------------------------------------------------------------ analyses

def _flags_with(layers: AuditLayers, *cols: str) -> DataFrame:
    return reports.order_flags(layers.conversion_fact, layers.user_dim, layers.cfg, keep=cols)


def state_order_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, validity and valid revenue per device state."""
    return insights.state_order_breakdown(_flags_with(_layers(spark, source_dir), "state"))


def platform_month_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, valid-invoiced orders and revenue per display platform."""
    return insights.platform_month_kpis(_flags_with(_layers(spark, source_dir), "event_time"))


def monthly_crm_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per CRM month: invoices, those matched to an app order, approved ones, billed value."""
    layers = _layers(spark, source_dir)
    return insights.monthly_crm_reconciliation(layers.silver_invoices, layers.first_events)


def crm_orders_without_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned invoices whose order never appears as an app order event."""
    layers = _layers(spark, source_dir)
    return insights.crm_orders_without_events(layers.silver_invoices, layers.event_json)


def revenue_discrepancies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoiced orders whose app revenue differs from the CRM's."""
    return insights.revenue_discrepancies(_layers(spark, source_dir).conversion_fact)


def order_resend_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders sent more than once and whether a later send would have passed."""
    return insights.order_resend_summary(_layers(spark, source_dir).order_events)


def install_to_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes from each install to its device's first order."""
    layers = _layers(spark, source_dir)
    return insights.install_to_first_order(layers.install_fact, layers.conversion_fact)


def user_identity_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Devices whose order events carry more than one shop login."""
    return insights.user_identity_changes(_layers(spark, source_dir).order_events)


def shared_customer_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shop logins used from several devices."""
    ex = read_exports(spark, source_dir)
    return insights.shared_customer_devices(ex.installs, ex.events)


def rule_cutoff_what_if(spark: SparkSession, source_dir: str,
                        settings: Sequence[AuditConfig] = insights.WHAT_IF_SETTINGS) -> DataFrame:
    """Order validity recounted under each of the given rule settings."""
    return insights.rule_cutoff_what_if(_layers(spark, source_dir).first_events, settings)


def daily_conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The campaign funnel per calendar day."""
    layers = _layers(spark, source_dir)
    return insights.daily_conversion_funnel(layers.date_dim, layers.install_fact, _flags_with(layers, "event_time"))


def site_quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installs, orders, validity, invoicing and revenue per publisher site."""
    layers = _layers(spark, source_dir)
    return insights.site_quality_scorecard(layers.install_fact, _flags_with(layers, "site_id"))


def site_rejection_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders failing each rejection reason per publisher site."""
    return insights.site_rejection_reasons(_layers(spark, source_dir).conversion_fact)


def top_sites_invalid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty sites with the most invalid orders."""
    return insights.top_sites_invalid_orders(_layers(spark, source_dir).conversion_fact)


def top_users_by_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten devices with the most orders."""
    return insights.top_users_by_orders(_layers(spark, source_dir).first_events)


def currency_mismatch_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per (revenue currency, payload currency) pair."""
    return insights.currency_mismatch_matrix(_layers(spark, source_dir).event_json)


def weekday_order_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and valid-order share per weekday."""
    layers = _layers(spark, source_dir)
    return insights.weekday_order_validity(layers.conversion_fact, layers.date_dim)


def local_offset_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Local-time gap distribution per state, with time-zone failures."""
    return insights.local_offset_by_state(_layers(spark, source_dir).event_rules)


def user_order_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each device's order events grouped into sessions split by 30 idle minutes."""
    return insights.user_order_sessions(_layers(spark, source_dir).order_events)


def hourly_order_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Devices with ten or more order events in one clock hour."""
    return insights.hourly_order_bursts(_layers(spark, source_dir).order_events)


def approx_daily_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying devices and logins per day."""
    return insights.approx_daily_distinct_buyers(read_export(spark, source_dir, "order_events"))


def approx_distinct_devices_by_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering devices per publisher site."""
    return insights.approx_distinct_devices_by_site(read_export(spark, source_dir, "order_events"))


def reach_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ordering devices and logins per week, month, quarter and overall, from one stored
    summary per day (``gold.alcance_diario``)."""
    daily = insights.daily_reach(read_export(spark, source_dir, "order_events"))
    return insights.reach_by_period(LayerStore(spark).replace(daily, "gold", "alcance_diario"))


def export_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month of the three exports compared with all earlier months, column by column."""
    months = {"app_installs": "install_time", "order_events": "event_time", "crm_invoices": "month"}
    return reduce(DataFrame.unionByName, [
        drift.export_drift(read_export(spark, source_dir, name), name, month) for name, month in months.items()])


def approx_revenue_quantiles_by_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated order revenue quartiles and 99th percentile per display platform."""
    return insights.approx_revenue_quantiles_by_platform(_flags_with(_layers(spark, source_dir), "event_revenue"))


def approx_time_gap_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and tails of the local-time gap per state."""
    return insights.approx_time_gap_quantiles(_layers(spark, source_dir).event_rules)


def event_previews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five raw events with the payload's order id and local time text."""
    return insights.event_previews(read_export(spark, source_dir, "order_events"))


# --------------------------------------------------------- attribution checks

def site_touch_to_install(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes from ad touch to install per publisher site: exact 5th, 50th and 95th percentile."""
    return attribution.site_touch_to_install(_layers(spark, source_dir).silver_installs)


def attribution_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose touch time or site contradicts the install report."""
    layers = _layers(spark, source_dir)
    return attribution.attribution_conflicts(layers.conversion_report, layers.silver_installs, layers.cfg)


def reinstall_order_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order credited to the install that was current when it was placed."""
    layers = _layers(spark, source_dir)
    return attribution.reinstall_order_attribution(layers.conversion_report, layers.silver_installs, layers.cfg)


def crm_order_id_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices that orders missed only because their order id was sent misspelled."""
    layers = _layers(spark, source_dir)
    unmatched = insights.crm_orders_without_events(layers.silver_invoices, layers.event_json)
    return attribution.crm_order_id_recovery(layers.conversion_report, unmatched)


# ----------------------------------------------------------------- streaming

def _stream_paths(spark: SparkSession, name: str, source_dir: str) -> streaming.StreamPaths:
    """Sink and checkpoint folders of a streaming job, distinct per source folder.

    Both lie in the warehouse at paths that stay the same from session to session: a
    checkpoint that a new session couldn't find would start the stream anew beside a sink
    that already holds its batches.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    folder = f"{warehouse_dir(spark)}/streams/{name}/{tag}"
    return streaming.StreamPaths(sink=f"{folder}/sink", checkpoint=f"{folder}/checkpoint")


def stream_event_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule flags applied continuously to arriving order events; bad payloads quarantined."""
    events = streaming.stream_export(spark, source_dir, "order_events")
    return streaming.run_event_rules(spark, events, _stream_paths(spark, "stream_event_rules", source_dir))


def stream_install_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installs cleaned continuously, one row per device and install time."""
    installs = streaming.stream_export(spark, source_dir, "app_installs")
    return streaming.run_install_dedup(spark, installs, _stream_paths(spark, "stream_install_dedup", source_dir))


def stream_first_order_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's earliest event kept as events stream in."""
    events = streaming.stream_export(spark, source_dir, "order_events")
    return streaming.run_first_order_events(spark, events, _stream_paths(spark, "stream_first_order_events", source_dir))


def stream_daily_order_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-day order and validity counts maintained as events stream in."""
    events = streaming.stream_export(spark, source_dir, "order_events")
    return streaming.run_daily_order_kpis(spark, events, _stream_paths(spark, "stream_daily_order_kpis", source_dir))


def stream_order_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Burst alerts from the event stream: ten or more events by a device in a clock hour."""
    events = streaming.stream_export(spark, source_dir, "order_events")
    return streaming.run_order_bursts(spark, events, _stream_paths(spark, "stream_order_bursts", source_dir))


def stream_crm_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming order events matched against the current CRM invoice table."""
    events = streaming.stream_export(spark, source_dir, "order_events")
    invoices = _layers(spark, source_dir, "silver_invoices").silver_invoices
    return streaming.run_crm_match(spark, events, invoices, _stream_paths(spark, "stream_crm_match", source_dir))


def stream_campaign_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily campaign funnel kept current while all three exports stream in."""
    installs, events, invoices = (
        streaming.stream_export(spark, source_dir, name) for name in ("app_installs", "order_events", "crm_invoices"))
    return streaming.run_campaign_funnel(
        spark, installs, events, invoices, _stream_paths(spark, "stream_campaign_funnel", source_dir))


# ------------------------------------------------------------ whole-audit runs

def _raw_exports(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_export(spark, source_dir, name) for name in refresh.BRONZE_TABLES}


def bronze_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the three exports into bronze and report rows read against rows stored."""
    return refresh.load_bronze(spark, _raw_exports(spark, source_dir), LayerStore(spark))


def campaign_audit_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every layer from the exports, with the stop conditions; returns the KPIs."""
    return refresh.refresh_audit(spark, _raw_exports(spark, source_dir), LayerStore(spark))


def campaign_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take in the exports month by month and report the KPIs as known after each delivery.

    The tables lie in a store of their own for each source folder, so that months taken in by an
    earlier run need not be read again."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    store = LayerStore(spark, f"{warehouse_dir(spark)}/deliveries/{tag}")
    return deliveries.take_in_months(spark, _raw_exports(spark, source_dir), store)


def audit_release_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the order audit month by month; list published orders whose CRM outcome has changed."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    store = LayerStore(spark, f"{warehouse_dir(spark)}/releases/{tag}")
    return releases.release_changes(releases.publish_releases(spark, read_exports(spark, source_dir), store))


def silver_layer_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and store the silver layer; account for every export row."""
    return refresh.refresh_silver(spark, read_exports(spark, source_dir), LayerStore(spark))


def campaign_performance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the gold tables, then build the whole campaign report from them alone."""
    layers = _layers(spark, source_dir, "user_dim", "install_fact", "conversion_fact")
    layers.user_dim, layers.install_fact, layers.conversion_fact
    return refresh.stored_performance_report(LayerStore(spark))


# -------------------------------------------------------------- learned views

def device_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Devices linked through shared shop logins, grouped into identity clusters."""
    ex = read_exports(spark, source_dir)
    return models.device_identity_clusters(ex.installs, ex.events)


def order_approval_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out orders with the learned probability of ending valid, approved and invoiced."""
    return models.order_approval_model(_layers(spark, source_dir).conversion_fact)


def site_fraud_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publisher sites clustered by rejection-reason and invoicing profile."""
    return models.site_fraud_clusters(_layers(spark, source_dir).conversion_fact)


def order_invoice_forecast(spark: SparkSession, source_dir: str,
                           inicio: dt.date = dt.date(2026, 10, 1)) -> DataFrame:
    """Valid invoiced orders and revenue forecast from ``inicio`` to the end of the campaign."""
    return models.order_invoice_forecast(daily_conversion_funnel(spark, source_dir), inicio)


# Display platforms of the reports, as produced by ``display_platform``.
DISPLAY_PLATFORMS = ("Android", "iOS")


def platform_kpis_by_metric(spark: SparkSession, source_dir: str) -> DataFrame:
    """The platform comparison transposed: one row per measure, one column per platform."""
    return shaping.transpose_summary(platform_kpis(spark, source_dir), "platform", DISPLAY_PLATFORMS)


def install_cohort_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly install cohorts with 7- and 30-day order conversion and valid invoiced orders."""
    layers = _layers(spark, source_dir)
    return insights.install_cohort_conversion(layers.install_fact, layers.conversion_fact)
