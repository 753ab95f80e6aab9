"""Checks of the ad attribution: touch-to-install times, orders that contradict the install
report, orders credited to the right one of several installs, and invoices that a
misspelled order id kept from their order.

Cleaned installs may hold several install times per device here. Windows run over one hour
of one site's times or one day of one device, never over a whole site or device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.config import AuditConfig, DEFAULT_CONFIG
from adtrail.functions.columns import exact_sum
from adtrail.plans.rules import attribution_date_flag

MICROS_PER_MINUTE = 60_000_000
QUANTILES = {"p05": 5, "p50": 50, "p95": 95}


def site_touch_to_install(installs: DataFrame) -> DataFrame:
    """Per publisher site (NULL is one site): installs, those with a touch, those touched
    after the install, and exact quantiles of the minutes from touch to install.

    A quantile is the least value with at least that share of values at or below it. Values
    are counted first, then ranked within the hour they fall in, on top of the number of
    values in earlier hours, so one busy site isn't sorted in one task.
    """
    gap = F.timestamp_diff("MICROSECOND", F.col("attributed_touch_time"), F.col("install_time"))
    rows = installs.select("site_id", gap.alias("_gap"))
    sites = rows.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("instalacoes"), F.count("_gap").alias("com_toque"),
        F.count_if(F.col("_gap") < 0).alias("toque_depois"))
    values = rows.where(F.col("_gap").isNotNull()).groupBy(
        "site_id", F.floor(F.col("_gap") / (60 * MICROS_PER_MINUTE)).alias("_hour"), "_gap",
    ).agg(F.count(F.lit(1)).alias("_n"))
    by_site = Window.partitionBy("_site")
    hours = values.groupBy(F.col("site_id").alias("_site"), F.col("_hour").alias("_h")).agg(F.sum("_n").alias("_in_hour"))
    hours = hours.select(
        "_site", "_h", F.sum("_in_hour").over(by_site).alias("_total"),
        (F.sum("_in_hour").over(by_site.orderBy("_h")) - F.col("_in_hour")).alias("_before"))
    in_hour = Window.partitionBy("site_id", "_hour").orderBy("_gap")
    ranked = values.join(hours, F.col("site_id").eqNullSafe(F.col("_site")) & (F.col("_hour") == F.col("_h"))).withColumn(
        "_upto", F.col("_before") + F.sum("_n").over(in_hour))
    quantiles = ranked.groupBy(F.col("site_id").alias("_site")).agg(*[
        (F.min(F.when(F.col("_upto") * 100 >= F.col("_total") * p, F.col("_gap"))) / MICROS_PER_MINUTE).alias(name)
        for name, p in QUANTILES.items()])
    return sites.join(quantiles, F.col("site_id").eqNullSafe(F.col("_site")), "left").drop("_site")


def attribution_conflicts(orders: DataFrame, installs: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders of installed devices without an install of the order's install time, or whose
    touch time or site differs from that install's (NULL differs from a value)."""
    reported = installs.select(
        F.col("user_id").alias("_user"), F.col("install_time").alias("_install"),
        F.col("attributed_touch_time").alias("toque_instalacao"), F.col("site_id").alias("site_instalacao"),
        attribution_date_flag(cfg).alias("data_ok_instalacao"))
    known = orders.join(installs.select("user_id").distinct(), "user_id", "left_semi")
    rows = known.join(
        reported, (F.col("user_id") == F.col("_user")) & F.col("install_time").eqNullSafe(F.col("_install")), "left")
    found = F.col("_user").isNotNull()
    agrees = (F.col("attributed_touch_time").eqNullSafe(F.col("toque_instalacao"))
              & F.col("site_id").eqNullSafe(F.col("site_instalacao")))
    return rows.where(~(found & agrees)).select(
        "af_order_id", "user_id", "event_time", "install_time", found.alias("instalacao_encontrada"),
        F.col("attributed_touch_time").alias("toque_pedido"), "toque_instalacao",
        F.col("site_id").alias("site_pedido"), "site_instalacao",
        F.col("validacao_data_atribuicao").alias("data_ok_pedido"), "data_ok_instalacao")


def credit_latest(orders: DataFrame, installs: DataFrame) -> DataFrame:
    """Append ``install_credited``: the device's latest install at or before the event.

    Each day of a device is searched by itself; days without an earlier install of their own
    take the last one of the days before.
    """
    marks = installs.select("user_id", F.col("install_time").alias("_at"), F.col("install_time").alias("_install"))
    both = orders.withColumns({"_at": F.col("event_time"), "_order": F.lit(True)}).unionByName(
        marks, allowMissingColumns=True).withColumn("_day", F.to_date("_at"))
    # At the same time, an install comes before an order.
    so_far = Window.partitionBy("user_id", "_day").orderBy("_at", F.col("_order").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same_day = both.withColumn("_same_day", F.max("_install").over(so_far)).where(F.col("_order"))
    install_days = marks.groupBy("user_id", F.to_date("_at").alias("_day")).agg(F.max("_install").alias("_last"))
    order_days = orders.select("user_id", F.to_date("event_time").alias("_day")).distinct()
    earlier = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = order_days.join(install_days, ["user_id", "_day"], "full").withColumn("_earlier", F.max("_last").over(earlier))
    return same_day.join(days.select("user_id", "_day", "_earlier"), ["user_id", "_day"], "left").select(
        *orders.columns, F.coalesce("_same_day", "_earlier").alias("install_credited"))


def reinstall_order_attribution(orders: DataFrame, installs: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders, valid orders, valid invoiced orders and their revenue per install, with the
    installs of a device numbered by time. A row without an install time holds the device's
    orders from before its first install."""
    invoiced = F.col("validate_client") == F.lit("OK")
    in_currency = F.col("event_revenue_currency") == F.lit(cfg.currency)
    credited = credit_latest(
        orders.select("user_id", "event_time", "validate_event", "validate_client", "event_revenue",
                      "event_revenue_currency"), installs)
    totals = credited.groupBy("user_id", F.col("install_credited").alias("install_time")).agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.count_if(F.col("validate_event") == F.lit("OK")).alias("pedidos_validos"),
        F.count_if(invoiced).alias("pedidos_validos_faturados"),
        exact_sum(F.when(invoiced & in_currency, F.col("event_revenue"))).alias("receita"))
    numbered = installs.select(
        "user_id", "install_time",
        F.row_number().over(Window.partitionBy("user_id").orderBy("install_time")).cast("long").alias("instalacao_num"))
    rows = numbered.join(totals, ["user_id", "install_time"], "full")
    return rows.select("user_id", "install_time", "instalacao_num", *[
        F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
        for c, kind in (("pedidos", "long"), ("pedidos_validos", "long"), ("pedidos_validos_faturados", "long"),
                        ("receita", "double"))])


def crm_order_id_recovery(orders: DataFrame, unmatched_invoices: DataFrame) -> DataFrame:
    """Orders outside the CRM beside invoices without an order whose ids hold the same digits
    in the same sequence. Ids without a digit match nothing."""
    def digits(c: str):
        return F.nullif(F.regexp_replace(F.col(c), "[^0-9]", ""), F.lit(""))

    missed = orders.where((F.col("faturada") == F.lit("No")) & F.col("af_order_id").isNotNull()).select(
        "af_order_id", "user_id", "event_time", "event_revenue", digits("af_order_id").alias("_digits"))
    invoices = unmatched_invoices.select(
        "order_id", F.col("user_id").alias("_crm_user"), "status", "demand_value_lcy", digits("order_id").alias("_digits"))
    return missed.join(invoices, "_digits").select(
        "af_order_id", "order_id", "user_id", "event_time", "event_revenue", "status", "demand_value_lcy",
        F.when(F.col("_crm_user").isNotNull(), F.col("user_id").eqNullSafe(F.col("_crm_user"))).alias("mesmo_usuario"))
