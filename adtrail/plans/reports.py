"""Campaign reports: funnel flags, headline KPIs, per-platform comparison and breakdowns.

Aggregates are partial on the map side; only summary rows (a handful per report) reach
the driver. Percentages are 100 x ratio rounded half-to-even to one decimal, money to
two; a zero denominator gives NULL and an empty sum 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail import config as C
from adtrail.config import AuditConfig, DEFAULT_CONFIG
from adtrail.functions.columns import display_platform, exact_sum, percent, round_half_even
from adtrail.operators.joins import align_groups
from adtrail.operators.shaping import metrics_to_rows, value_shares
from adtrail.plans.rules import order_reasons


# What ``install_flags`` and ``order_flags`` need of the order fact.
OUTCOME_COLUMNS = ("pk_conversao", "fk_instalacao", "fk_user", "validate_event", "faturada", "validate_client",
                   "event_revenue", "event_revenue_currency")


def _user_platform(user_dim: DataFrame) -> DataFrame:
    return user_dim.select(F.col("user_id").alias("_p_user"), display_platform("platform").alias("platform"))


def install_flags(install_fact_df: DataFrame, conversion_fact_df: DataFrame, user_dim: DataFrame) -> DataFrame:
    """Every install with its display platform and whether it led to any order and to a
    valid, approved, invoiced order. Orders are first reduced to one row per install key."""
    per_install = (
        conversion_fact_df.where(F.col("fk_instalacao").isNotNull())
        .groupBy("fk_instalacao")
        .agg(F.max(F.col("validate_client") == F.lit("OK")).alias("_valid_invoiced"))
    )
    flagged = (
        install_fact_df.select("pk_instalacao", "fk_user")
        .join(_user_platform(user_dim), F.col("fk_user") == F.col("_p_user"), "left")
        .join(per_install, F.col("pk_instalacao") == F.col("fk_instalacao"), "left")
    )
    return flagged.select(
        "pk_instalacao", "platform",
        F.col("fk_instalacao").isNotNull().alias("gerou_pedido"),
        F.coalesce(F.col("_valid_invoiced"), F.lit(False)).alias("gerou_pedido_valido_faturado"),
    )


def outcome_flags(orders: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG, keep: tuple[str, ...] = ("event_time",)) -> DataFrame:
    """Validity, invoicing and valid-approved-invoiced flags of orders with verdicts, and the
    revenue each counts toward (app revenue in the campaign currency, else 0)."""
    valid_invoiced = F.col("validate_client") == F.lit("OK")
    receita = F.when(
        valid_invoiced & (F.col("event_revenue_currency") == F.lit(cfg.currency)),
        F.coalesce(F.col("event_revenue"), F.lit(0.0)),
    ).otherwise(F.lit(0.0))
    return orders.select(
        (F.col("validate_event") == F.lit("OK")).alias("valido"),
        (F.col("faturada") == F.lit("Yes")).alias("faturado"),
        valid_invoiced.alias("valido_faturado"),
        receita.alias("receita"),
        *keep,
    )


def order_flags(conversion_fact_df: DataFrame, user_dim: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Every order with its display platform and the columns of ``outcome_flags``."""
    joined = conversion_fact_df.join(_user_platform(user_dim), F.col("fk_user") == F.col("_p_user"), "left")
    flags = outcome_flags(joined, cfg, ("pk_conversao", "platform", *keep))
    return flags.select("pk_conversao", "platform", "valido", "faturado", "valido_faturado", "receita", *keep)


def _order_totals(orders: DataFrame) -> list:
    return [
        F.count(F.lit(1)).alias("pedidos"),
        F.count_if("valido").alias("pedidos_validos"),
        F.count_if("faturado").alias("pedidos_faturados"),
        F.count_if("valido_faturado").alias("pedidos_validos_faturados"),
        exact_sum("receita").alias("receita"),
    ]


def campaign_kpis(installs_flagged: DataFrame, orders_flagged: DataFrame) -> DataFrame:
    """The twelve headline KPIs as (metric, value) rows, in report order."""
    inst = installs_flagged.agg(
        F.count(F.lit(1)).alias("instalacoes"),
        F.avg(F.col("gerou_pedido").cast("double")).alias("_share_order"),
        F.avg(F.col("gerou_pedido_valido_faturado").cast("double")).alias("_share_valid"),
    )
    orders = orders_flagged.agg(*_order_totals(orders_flagged))
    both = inst.crossJoin(orders)  # two one-row aggregates
    values = both.select(
        F.col("instalacoes").cast("double").alias("m1"),
        F.col("pedidos").cast("double").alias("m2"),
        F.col("pedidos_validos").cast("double").alias("m3"),
        F.col("pedidos_faturados").cast("double").alias("m4"),
        F.col("pedidos_validos_faturados").cast("double").alias("m5"),
        percent("pedidos_validos", "pedidos").alias("m6"),
        percent("pedidos_validos_faturados", "pedidos_validos").alias("m7"),
        percent("pedidos_validos_faturados", "pedidos").alias("m8"),
        round_half_even("receita", 2).alias("m9"),
        round_half_even(F.try_divide(F.col("receita"), F.col("pedidos_validos_faturados").cast("double")), 2).alias("m10"),
        round_half_even(F.col("_share_order") * 100.0, 1).alias("m11"),
        round_half_even(F.col("_share_valid") * 100.0, 1).alias("m12"),
    )
    labels = [
        C.KPI_INSTALLS, C.KPI_ORDERS, C.KPI_VALID, C.KPI_INVOICED, C.KPI_VALID_INVOICED, C.KPI_VALIDATION_RATE,
        C.KPI_INVOICED_OF_VALID, C.KPI_FINAL_CONVERSION, C.KPI_REVENUE, C.KPI_TICKET, C.KPI_INSTALLS_WITH_ORDER,
        C.KPI_INSTALLS_WITH_VALID_ORDER,
    ]
    return metrics_to_rows(values, [(label, f"m{i + 1}") for i, label in enumerate(labels)])


def platform_kpis(installs_flagged: DataFrame, orders_flagged: DataFrame) -> DataFrame:
    """iOS against Android: installs, orders, validity, revenue, ticket and install-to-order rate.

    NULL platforms are dropped; a platform present on only one side has NULL measures
    for the other.
    """
    inst = installs_flagged.where(F.col("platform").isNotNull()).groupBy("platform").agg(
        F.count(F.lit(1)).alias("instalacoes"),
        F.count_if("gerou_pedido").alias("instalacoes_com_pedido"),
    )
    orders = orders_flagged.where(F.col("platform").isNotNull()).groupBy("platform").agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.count_if("valido").alias("pedidos_validos"),
        F.count_if("valido_faturado").alias("pedidos_validos_faturados"),
        round_half_even(exact_sum("receita"), 2).alias("receita_faturada_valida"),
    )
    both = align_groups(inst, orders, "platform")
    return both.select(
        "platform", "instalacoes", "instalacoes_com_pedido", "pedidos", "pedidos_validos",
        "pedidos_validos_faturados", "receita_faturada_valida",
        percent("pedidos_validos", "pedidos").alias("taxa_validacao_pct"),
        round_half_even(F.try_divide(F.col("receita_faturada_valida"),
                                     F.col("pedidos_validos_faturados").cast("double")), 2).alias("ticket_medio"),
        percent("instalacoes_com_pedido", "instalacoes").alias("instalacoes_com_pedido_pct"),
    )


def category_breakdown(conversion_fact_df: DataFrame) -> DataFrame:
    """Orders per conversion category with each one's share of all orders, largest first."""
    return value_shares(conversion_fact_df, "categoria_conversao", "pedidos", "pct", digits=1)


def rejection_breakdown(conversion_fact_df: DataFrame) -> DataFrame:
    """Orders failing each of the seven rejection reasons, with each count's share of all
    orders, largest first. An order can count under several reasons."""
    reasons = order_reasons()
    totals = conversion_fact_df.agg(
        F.count(F.lit(1)).alias("_orders"),
        *[F.count_if(r.fails).alias(f"r{i}") for i, r in enumerate(reasons)],
    )
    rows = totals.select(
        "_orders",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("_pos"), F.lit(r.label).alias("motivo"), F.col(f"r{i}").alias("pedidos"))
            for i, r in enumerate(reasons)
        ])).alias("_r"),
    ).select("_orders", "_r.*")
    return rows.select(
        "motivo", "pedidos", percent("pedidos", "_orders").alias("pct_pedidos"), "_pos",
    ).orderBy(F.col("pedidos").desc(), "_pos").drop("_pos")


def _long(section: str, df: DataFrame, item: str, measures: list[str]) -> DataFrame:
    values = df.select(F.lit(section).alias("secao"), F.col(item).alias("item"),
                       *[F.col(m).cast("double").alias("valor" if m == "value" else m) for m in measures])
    names = ["valor" if m == "value" else m for m in measures]
    return values.unpivot(["secao", "item"], names, "medida", "valor")


def performance_report(installs_flagged: DataFrame, orders_flagged: DataFrame, conversion_fact_df: DataFrame) -> DataFrame:
    """KPIs, platforms, categories and rejection reasons as one table of
    (``secao``, ``item``, ``medida``, ``valor``) rows; missing values keep their row."""
    platforms = platform_kpis(installs_flagged, orders_flagged)
    parts = [
        _long("kpis", campaign_kpis(installs_flagged, orders_flagged), "metric", ["value"]),
        _long("plataforma", platforms, "platform", [c for c in platforms.columns if c != "platform"]),
        _long("categoria", category_breakdown(conversion_fact_df), "categoria_conversao", ["pedidos", "pct"]),
        _long("motivo", rejection_breakdown(conversion_fact_df), "motivo", ["pedidos", "pct_pedidos"]),
    ]
    return reduce(DataFrame.unionByName, parts)
