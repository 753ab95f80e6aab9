"""Releases of the order audit: one for each monthly delivery, and what has changed between them.

A release is the order-to-CRM report over all events and invoices delivered by then. Releases are
stored side by side and never written again, so an earlier one can still be read after an invoice
has changed the outcome of its orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.config import AuditConfig, DEFAULT_CONFIG
from adtrail.operators.dedup import first_so_far
from adtrail.operators.joins import left_join_nullable_key
from adtrail.plans.audit import AuditLayers
from adtrail.plans.deliveries import delivered_content, delivery_month
from adtrail.plans.gold import CONVERSION_REPORT_COLUMNS, reconciled
from adtrail.plans.reports import outcome_flags
from adtrail.session import written_table
from adtrail.sources.exports import EXPORT_SCHEMAS, Exports
from adtrail.sources.layers import LayerStore

RELEASES = ("gold", "publicacoes")
CONTENT = ("bronze", "publicacoes")  # what had been delivered for each release


def publish_releases(spark: SparkSession, exports: Exports, store: LayerStore, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store a release for each month with events or invoices that has none yet, and return all.

    If what an earlier release was made from has changed since, all are published anew.
    """
    found: dict[str, set] = {}
    for month, *content in delivered_content({"order_events": exports.events, "crm_invoices": exports.invoices}).collect():
        found.setdefault(month, set()).add(tuple(content))
    known: dict[str, set] = {}
    done = store.parts(*RELEASES)
    for month, *content in store.read(*CONTENT, done).collect() if done else ():
        known.setdefault(month, set()).add(tuple(content))
    if done != sorted(found)[:len(done)] or any(known.get(m) != found[m] for m in done):
        store.clear(*RELEASES)
        done = []
    months = sorted(set(found) - set(done))
    orders = _orders_with_history(AuditLayers(spark, exports, cfg).first_events, exports.invoices) if months else None
    for month in months:
        content = [(month, *c) for c in sorted(found[month])]
        store.replace_parts({month: spark.createDataFrame(content, "mes string, tabela string, linhas long, codigo string")}, *CONTENT)
        report = reconciled(_as_of(month, orders), cfg)
        store.replace_parts({month: report.withColumn("entrega", F.lit(month).cast("date"))}, *RELEASES)
    return store.read(*RELEASES)


def _orders_with_history(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Orders with the invoice kept after each delivery that had one for them, as ``_history``.

    Orders and invoices thus meet once, not for every release. A history has at most one entry
    for each delivery."""
    kept = first_so_far(invoices.select(*EXPORT_SCHEMAS["crm_invoices"].fieldNames(), delivery_month("crm_invoices").alias("_since"))
                        .where(F.col("_since").isNotNull()), "order_id", "_since")
    history = kept.groupBy(F.col("order_id").alias("_order")).agg(F.collect_list(F.struct(
        "_since", F.col("order_id").alias("_crm_order_id"), F.col("status").alias("status_faturamento"),
        F.col("event_revenue").alias("receita_crm"), F.col("event_revenue_eur").alias("receita_crm_eur"))).alias("_history"))
    needed = [c for c in orders.columns if c in CONVERSION_REPORT_COLUMNS or c == "country_code"]
    return written_table(left_join_nullable_key(orders.select(*needed), history, "af_order_id", "_order", "event_id"))


def _as_of(month: str, orders: DataFrame) -> DataFrame:
    """Orders placed by the end of a delivery's month, with the invoice that they had then."""
    known = F.array_max(F.filter("_history", lambda invoice: invoice["_since"] <= month))
    return orders.where(delivery_month("order_events") <= month).withColumn("_known", known).select("*", "_known.*")


def release_changes(releases: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders whose invoice or its status differs from the release before, as they were and as they
    are, and the revenue that counts now less what counted then."""
    compared = ["faturada", "status_faturamento", "validate_client"]
    rows = outcome_flags(releases.where(F.col("af_order_id").isNotNull()), cfg, ("entrega", "af_order_id", "event_time", *compared))
    before = F.lag(F.struct("receita", *compared)).over(Window.partitionBy("af_order_id").orderBy("entrega"))
    rows = rows.withColumn("_before", before).where(F.col("_before").isNotNull())
    changed = [~F.col(c).eqNullSafe(F.col(f"_before.{c}")) for c in compared[:2]]
    pairs = [column for c in compared for column in (F.col(f"_before.{c}").alias(f"{c}_antes"), F.col(c).alias(f"{c}_depois"))]
    return rows.where(changed[0] | changed[1]).select(
        "entrega", "af_order_id", "event_time", *pairs, (F.col("receita") - F.col("_before.receita")).alias("receita_diferenca"))
