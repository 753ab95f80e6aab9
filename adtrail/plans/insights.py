"""Campaign analyses beyond the headline report.

Publisher-site quality, devices and logins, resends, sessions and bursts, monthly and
daily funnels, the CRM side of the reconciliation, approximate distinct counts and
quantiles, and what-if recounts under other rule settings. All of them are grouped
aggregations with partial (map-side) combining; top-k reports sort only their
aggregated groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.config import AuditConfig
from adtrail.functions.columns import exact_sum, minutes_between, normalize_upper, ratio, round_half_away
from adtrail.functions.payload import payload_field, payload_is_readable, with_payload
from adtrail.operators.joins import exists_flag
from adtrail.operators.sessions import sessionize
from adtrail.plans.rules import RULE_COLUMNS, apply_rules, order_reasons, validate_event


def _order_measures() -> list:
    return [
        F.count(F.lit(1)).alias("pedidos"),
        F.count_if("valido").alias("pedidos_validos"),
        F.count_if("valido_faturado").alias("pedidos_validos_faturados"),
        exact_sum("receita").alias("receita"),
    ]


def state_order_breakdown(order_flags_with_state: DataFrame) -> DataFrame:
    """Orders, validity and valid revenue per device state (trimmed, upper-cased)."""
    return (
        order_flags_with_state.withColumn("state", normalize_upper("state"))
        .groupBy("state")
        .agg(*_order_measures())
    )


def platform_month_kpis(order_flags_with_time: DataFrame) -> DataFrame:
    """Monthly orders, valid-invoiced orders and valid revenue per display platform."""
    return (
        order_flags_with_time.groupBy("platform", F.trunc(F.col("event_time"), "month").alias("mes"))
        .agg(
            F.count(F.lit(1)).alias("pedidos"),
            F.count_if("valido_faturado").alias("pedidos_validos_faturados"),
            exact_sum("receita").alias("receita"),
        )
    )


def monthly_crm_reconciliation(invoices: DataFrame, orders: DataFrame) -> DataFrame:
    """Per CRM reference month: invoices, those matched to an app order, approved ones
    and billed local value."""
    flagged = exists_flag(invoices, orders, "order_id", "af_order_id", "_com_pedido")
    approved = F.col("status") == F.lit("Approved")
    return flagged.groupBy("mes_referencia").agg(
        F.count(F.lit(1)).alias("faturas"),
        F.count_if("_com_pedido").alias("com_pedido"),
        F.count_if(approved).alias("aprovadas"),
        F.count_if(approved & F.col("_com_pedido")).alias("aprovadas_com_pedido"),
        exact_sum("demand_value_lcy").alias("valor_lcy"),
    )


def crm_orders_without_events(invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Cleaned invoices whose order id equals no event's order id (resends included)."""
    keys = events.where(F.col("af_order_id").isNotNull()).select(F.col("af_order_id").alias("_k")).distinct()
    return invoices.join(keys, F.col("order_id") == F.col("_k"), "left_anti")


def revenue_discrepancies(conversion_fact: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Invoiced orders whose app revenue differs from the CRM's billed or recorded revenue."""
    app = F.col("event_revenue")

    def differs(other: str):
        o = F.col(other)
        return (app.isNull() != o.isNull()) | (F.abs(app - o) > F.lit(tolerance))

    return conversion_fact.where(
        (F.col("faturada") == F.lit("Yes")) & (differs("crm_demand_value_lcy") | differs("crm_event_revenue"))
    ).select(
        "pk_conversao", "af_order_id", "event_revenue", "crm_demand_value_lcy", "crm_event_revenue",
        (F.col("crm_demand_value_lcy") - app).alias("diff_lcy"),
    )


def order_resend_summary(order_events: DataFrame) -> DataFrame:
    """Orders sent more than once: sends, first and last send time, the first send's
    verdict, and whether any send would have passed."""
    return (
        order_events.where(F.col("af_order_id").isNotNull())
        .groupBy("af_order_id")
        .agg(
            F.count(F.lit(1)).alias("envios"),
            F.min("event_time").alias("primeiro_envio"),
            F.max("event_time").alias("ultimo_envio"),
            F.max(F.when(F.col("order_event_seq") == 1, F.col("validate_event"))).alias("veredito_primeiro"),
            F.max(F.col("validate_event") == F.lit("OK")).alias("algum_ok"),
        )
        .where(F.col("envios") >= 2)
    )


def install_to_first_order(install_fact: DataFrame, conversion_fact: DataFrame) -> DataFrame:
    """Minutes from each install to its device's first order (negative if the order came first)."""
    first = conversion_fact.groupBy(F.col("fk_user").alias("_u")).agg(F.min("event_time").alias("_first"))
    return install_fact.join(first, F.col("fk_user") == F.col("_u"), "inner").select(
        "pk_instalacao", "fk_user", minutes_between("install_time", "_first").alias("minutos")
    )


def user_identity_changes(order_events: DataFrame) -> DataFrame:
    """Devices whose events carry two or more shop logins, with the latest login."""
    with_login = F.when(F.col("customer_user_id").isNotNull(),
                        F.struct("event_time", "event_id", "customer_user_id"))
    return (
        order_events.groupBy("user_id")
        .agg(F.count_distinct("customer_user_id").alias("logins"), F.max(with_login).alias("_last"))
        .where(F.col("logins") >= 2)
        .select("user_id", "logins", F.col("_last.customer_user_id").alias("ultimo_login"))
    )


def shared_customer_devices(installs: DataFrame, events: DataFrame) -> DataFrame:
    """Shop logins seen with two or more devices, with the number of order events using them."""
    pairs = (
        installs.select("customer_user_id", "user_id")
        .unionByName(events.select("customer_user_id", "user_id"))
        .where(F.col("customer_user_id").isNotNull())
    )
    devices = pairs.groupBy("customer_user_id").agg(F.count_distinct("user_id").alias("dispositivos")).where(
        F.col("dispositivos") >= 2
    )
    orders = events.where(F.col("customer_user_id").isNotNull()).groupBy("customer_user_id").agg(
        F.count(F.lit(1)).alias("pedidos")
    )
    return devices.join(orders, "customer_user_id", "left").select(
        "customer_user_id", "dispositivos", F.coalesce(F.col("pedidos"), F.lit(0)).cast("long").alias("pedidos")
    )


def rule_cutoff_what_if(first_events: DataFrame, settings: Sequence[AuditConfig]) -> DataFrame:
    """Order counts and valid orders under each setting, all settings in one scan.

    Each setting recomputes the rule flags and the verdict of every order (each order's
    first event) and counts the valid ones.
    """
    rule_cols = [c for c in RULE_COLUMNS] + ["validate_event"]
    scored = first_events.select(*[c for c in first_events.columns if c not in rule_cols])
    for i, cfg in enumerate(settings):
        scored = apply_rules(scored, cfg)
        scored = scored.withColumn(f"_valid_{i}", validate_event(cfg) == F.lit("OK")).drop(*RULE_COLUMNS)
    totals = scored.agg(
        F.count(F.lit(1)).alias("pedidos"), *[F.count_if(f"_valid_{i}").alias(f"v{i}") for i in range(len(settings))]
    )
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(cfg.name).alias("setting"), F.col("pedidos"), F.col(f"v{i}").alias("pedidos_validos"))
        for i, cfg in enumerate(settings)
    ])).alias("_s")).select("_s.*")


def daily_conversion_funnel(date_dim: DataFrame, install_fact: DataFrame, order_flags_with_time: DataFrame) -> DataFrame:
    """One row per calendar day: installs, orders, valid, invoiced and valid-approved
    orders, and revenue. Days are joined to per-day aggregates, whose size is bounded by
    the calendar."""
    installs = install_fact.groupBy(F.to_date("install_time").alias("data")).agg(
        F.count(F.lit(1)).alias("instalacoes")
    )
    orders = order_flags_with_time.groupBy(F.to_date("event_time").alias("data")).agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.count_if("valido").alias("pedidos_validos"),
        F.count_if("faturado").alias("pedidos_faturados"),
        F.count_if("valido_faturado").alias("pedidos_validos_faturados"),
        exact_sum("receita").alias("receita"),
    )
    days = date_dim.select("data").join(installs, "data", "left").join(orders, "data", "left")
    zero = F.lit(0).cast("long")
    return days.select(
        "data",
        F.coalesce("instalacoes", zero).alias("instalacoes"),
        F.coalesce("pedidos", zero).alias("pedidos"),
        F.coalesce("pedidos_validos", zero).alias("pedidos_validos"),
        F.coalesce("pedidos_faturados", zero).alias("pedidos_faturados"),
        F.coalesce("pedidos_validos_faturados", zero).alias("pedidos_validos_faturados"),
        F.coalesce("receita", F.lit(0.0)).alias("receita"),
    )


def site_quality_scorecard(install_fact: DataFrame, order_flags_with_site: DataFrame) -> DataFrame:
    """Per publisher site (NULL is one site): installs, orders, validity, invoicing,
    revenue and validation rate. Installs and orders are stacked and grouped once."""
    zero = F.lit(0).cast("long")
    inst = install_fact.select(
        "site_id", F.lit(1).cast("long").alias("_i"), zero.alias("_o"), zero.alias("_v"), zero.alias("_f"),
        zero.alias("_vf"), F.lit(0.0).alias("_r"),
    )
    orders = order_flags_with_site.select(
        "site_id", zero.alias("_i"), F.lit(1).cast("long").alias("_o"), F.col("valido").cast("long").alias("_v"),
        F.col("faturado").cast("long").alias("_f"), F.col("valido_faturado").cast("long").alias("_vf"),
        F.col("receita").alias("_r"),
    )
    agg = inst.unionByName(orders).groupBy("site_id").agg(
        F.sum("_i").alias("instalacoes"), F.sum("_o").alias("pedidos"), F.sum("_v").alias("pedidos_validos"),
        F.sum("_f").alias("pedidos_faturados"), F.sum("_vf").alias("pedidos_validos_faturados"),
        exact_sum("_r").alias("receita"),
    )
    return agg.withColumn("taxa_validacao", ratio("pedidos_validos", F.when(F.col("pedidos") > 0, F.col("pedidos"))))


def site_rejection_reasons(conversion_fact: DataFrame) -> DataFrame:
    """Orders failing each rejection reason per site, with the share of the site's orders."""
    reasons = order_reasons()
    per_site = conversion_fact.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("_orders"), *[F.count_if(r.fails).alias(f"r{i}") for i, r in enumerate(reasons)]
    )
    rows = per_site.select("site_id", "_orders", F.explode(F.array(*[
        F.struct(F.lit(r.label).alias("motivo"), F.col(f"r{i}").alias("pedidos")) for i, r in enumerate(reasons)
    ])).alias("_r")).select("site_id", "_orders", "_r.*")
    return rows.where(F.col("pedidos") > 0).select(
        "site_id", "motivo", "pedidos", (F.col("pedidos") / F.col("_orders") * F.lit(100.0)).alias("pct")
    )


def top_sites_invalid_orders(conversion_fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sites with the most invalid orders (ties by site id), with all their orders."""
    per_site = conversion_fact.where(F.col("site_id").isNotNull()).groupBy("site_id").agg(
        F.count_if(F.col("validate_event") == F.lit("Not OK")).alias("pedidos_invalidos"),
        F.count(F.lit(1)).alias("pedidos"),
    ).where(F.col("pedidos_invalidos") > 0)
    return _ranked(per_site, [F.col("pedidos_invalidos").desc(), F.col("site_id").asc()], k,
                   ["site_id", "pedidos_invalidos", "pedidos"])


def top_users_by_orders(first_events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most orders (ties by user id), with their valid orders."""
    per_user = first_events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.count_if(F.col("validate_event") == F.lit("OK")).alias("pedidos_validos"),
    )
    return _ranked(per_user, [F.col("pedidos").desc(), F.col("user_id").asc_nulls_last()], k,
                   ["user_id", "pedidos", "pedidos_validos"])


def _ranked(groups: DataFrame, order, k: int, cols: list[str]) -> DataFrame:
    """Top ``k`` aggregated groups with their rank 1..k (the window runs over k rows only)."""
    top = groups.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def currency_mismatch_matrix(event_json: DataFrame) -> DataFrame:
    """Events per (revenue currency, payload currency) pair, exact text, NULL as its own value."""
    return event_json.groupBy("event_revenue_currency", "af_currency").agg(F.count(F.lit(1)).alias("eventos"))


def weekday_order_validity(conversion_fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Orders and valid-order share per ISO weekday, through the (broadcast) calendar."""
    cal = F.broadcast(date_dim.select("sk_data", "dia_semana", "nome_dia"))
    joined = conversion_fact.where(F.col("fk_data_evento").isNotNull()).join(
        cal, F.col("fk_data_evento") == F.col("sk_data"), "inner"
    )
    return joined.groupBy("dia_semana", "nome_dia").agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.count_if(F.col("validate_event") == F.lit("OK")).alias("pedidos_validos"),
    ).withColumn("taxa", ratio("pedidos_validos", "pedidos"))


def local_offset_by_state(event_rules: DataFrame) -> DataFrame:
    """Events and time-zone failures per (state, gap rounded to whole minutes)."""
    rows = event_rules.where(F.col("time_zone_difference_min").isNotNull())
    return rows.groupBy(
        normalize_upper("state").alias("state"),
        round_half_away("time_zone_difference_min", 0).cast("long").alias("diff_min"),
    ).agg(
        F.count(F.lit(1)).alias("eventos"),
        F.count_if(F.col("validacao_time_zone") == F.lit("No")).alias("reprovados"),
    )


def user_order_sessions(order_events: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Each device's events grouped into sessions split by more than ``gap_minutes`` of inactivity."""
    rows = sessionize(order_events.select("user_id", "event_time", "event_id", "af_order_id"),
                      "user_id", "event_time", gap_minutes, tiebreak="event_id")
    return rows.groupBy("user_id", "session_no").agg(
        F.min("event_time").alias("inicio"), F.max("event_time").alias("fim"),
        F.count(F.lit(1)).alias("eventos"), F.count_distinct("af_order_id").alias("pedidos_distintos"),
    ).drop("session_no")


def hourly_order_bursts(order_events: DataFrame, threshold: int = 10) -> DataFrame:
    """Devices with at least ``threshold`` events in one clock hour."""
    return (
        order_events.groupBy("user_id", F.date_trunc("hour", F.col("event_time")).alias("hora"))
        .agg(F.count(F.lit(1)).alias("eventos"), F.count_distinct("af_order_id").alias("pedidos_distintos"))
        .where(F.col("eventos") >= threshold)
    )


def approx_daily_distinct_buyers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices and logins per event day (HyperLogLog++ sketches)."""
    return events.groupBy(F.to_date("event_time").alias("dia")).agg(
        F.approx_count_distinct("user_id", rsd).alias("compradores"),
        F.approx_count_distinct("customer_user_id", rsd).alias("logins"),
    )


def approx_distinct_devices_by_site(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering devices per site, from mergeable HyperLogLog++ sketches."""
    return events.groupBy("site_id").agg(F.approx_count_distinct("user_id", rsd).alias("dispositivos"))


PERIODS = {"semana": "week", "mes": "month", "trimestre": "quarter"}
SKETCH_BITS = 14  # of a sketch's size: estimates are within 2% of the exact count, nearly always


def daily_reach(events: DataFrame) -> DataFrame:
    """For each day with events, sketches of its distinct devices and logins."""
    return events.groupBy(F.to_date("event_time").alias("data")).agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("dispositivos"),
        F.hll_sketch_agg("customer_user_id", SKETCH_BITS).alias("logins"))


def reach_by_period(daily: DataFrame) -> DataFrame:
    """Estimated distinct devices and logins per week, month, quarter and overall. Sketches of
    days are merged, so that whoever was seen on several days counts once."""
    starts = [F.struct(F.lit(name).alias("periodo"), F.date_trunc(unit, "data").cast("date").alias("inicio"))
              for name, unit in PERIODS.items()]
    starts.append(F.struct(F.lit("total").alias("periodo"), F.lit(None).cast("date").alias("inicio")))
    rows = daily.select("*", F.explode(F.array(*starts)).alias("_start")).select("data", "dispositivos", "logins", "_start.*")
    return rows.groupBy("periodo", "inicio").agg(
        F.min("data").alias("_first"),
        *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("dispositivos", "logins")],
    ).select("periodo", F.coalesce("inicio", "_first").alias("inicio"), "dispositivos", "logins")


def approx_revenue_quantiles_by_platform(order_flags_with_revenue: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate revenue quartiles and 99th percentile per display platform."""
    rows = order_flags_with_revenue.where(F.col("event_revenue").isNotNull())
    q = F.percentile_approx("event_revenue", [0.25, 0.5, 0.75, 0.99], accuracy)
    return rows.groupBy("platform").agg(q.alias("_q")).select(
        "platform", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])]
    )


def approx_time_gap_quantiles(event_rules: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile of the local-time gap per state."""
    rows = event_rules.where(F.col("time_zone_difference_min").isNotNull())
    q = F.percentile_approx("time_zone_difference_min", [0.01, 0.5, 0.99], accuracy)
    return rows.groupBy(normalize_upper("state").alias("state")).agg(q.alias("_q")).select(
        "state", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p01", "p50", "p99"])]
    )


def event_previews(events: DataFrame, n: int = 5) -> DataFrame:
    """``n`` rows of the raw event export (payload NULL or a JSON object), with the
    payload's order id and local time text. Which rows is open, so that only a few are read."""
    parsed = with_payload(events, "_p").where(payload_is_readable("event_value", "_p"))
    return parsed.select(
        "user_id", "event_time", "event_value",
        payload_field("_p", "af_order_id").alias("af_order_id"),
        payload_field("_p", "time::local").alias("time_local_text"),
    ).limit(n)


# Alternative rule settings recounted by ``rule_cutoff_what_if`` beside the default.
WHAT_IF_SETTINGS = (
    AuditConfig(name="default"),
    AuditConfig(name="cutoff_2025_01_01", attribution_cutoff=dt.datetime(2025, 1, 1)),
    AuditConfig(name="window_150_450", tz_window_min=150.0, tz_window_max=450.0),
    AuditConfig(name="window_180_240", tz_window_min=180.0, tz_window_max=240.0),
    AuditConfig(name="any_prefix", order_prefix=""),
    AuditConfig(name="blocked_voucher", blocked_token="voucher"),
)


def install_cohort_conversion(install_fact: DataFrame, conversion_fact: DataFrame) -> DataFrame:
    """Weekly install cohorts (week of the install time, Monday start): installs, installs
    whose first order came within 7 and within 30 days after the install, and installs with
    a valid, approved, invoiced order. Orders are reduced to one row per install first."""
    per_install = conversion_fact.where(F.col("fk_instalacao").isNotNull()).groupBy("fk_instalacao").agg(
        F.min("event_time").alias("_first"),
        F.max(F.col("validate_client") == F.lit("OK")).alias("_valid"),
    )
    rows = install_fact.join(per_install, F.col("pk_instalacao") == F.col("fk_instalacao"), "left")
    gap = minutes_between("install_time", "_first")
    week, month = (gap >= 0) & (gap <= 7 * 1440), (gap >= 0) & (gap <= 30 * 1440)
    return rows.groupBy(F.to_date(F.date_trunc("week", "install_time")).alias("semana")).agg(
        F.count(F.lit(1)).alias("instalacoes"),
        F.count_if(week).alias("com_pedido_7d"),
        F.count_if(month).alias("com_pedido_30d"),
        F.count_if(F.coalesce(F.col("_valid"), F.lit(False))).alias("com_pedido_valido"),
    )
