"""Gold layer: the campaign's star schema and its two row-level reports.

* ``user_dimension``: every device seen in installs or order events.
* ``date_dimension``: the campaign calendar.
* ``install_fact``: one row per cleaned install.
* ``conversion_fact``: one row per order (its first event) with its install and CRM match.
* ``install_report``: each install with each of its orders, or alone.
* ``conversion_report``: the flat order-to-CRM reconciliation straight from silver.

Date keys are computed from the date and the calendar's bounds, which gives the same key
as looking the date up in the calendar dimension without a join. Joins by device and by
order id are shuffle joins sized at runtime by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.config import AuditConfig, DEFAULT_CONFIG
from adtrail.functions.columns import (
    concat_key, date_from_key, date_key, date_key_in_range, iso_weekday, month_name, weekday_name, yes_no,
)
from adtrail.operators.dedup import latest_per_key
from adtrail.operators.joins import left_join_nullable_key
from adtrail.plans.rules import attribution_date_flag, conversion_category, order_reasons, rejection_reasons, validate_client
from adtrail.plans.silver import ROW, first_events
from adtrail.session import written_table


class RepeatedInstallError(ValueError):
    """Raised when a device has more than one install row; the gold joins link by device."""


SHOWN = 100  # device ids in the message; the table it names has all of them


def check_single_install(installs: DataFrame) -> None:
    """Stop with an error if devices have more than one install row.

    Gold links orders to installs by device alone, so a device with n installs would
    multiply its fact rows. All such devices are written to a table that the error names.
    """
    repeated = installs.groupBy("user_id").count().where(F.col("count") > 1)
    if repeated.isEmpty():
        return
    repeated = written_table(repeated)
    total = repeated.count()
    ids = [str(r["user_id"]) for r in repeated.orderBy("user_id").limit(SHOWN).collect()]
    raise RepeatedInstallError(
        f"{total} user_id values have more than one install row, all listed in {repeated.inputFiles()[0].rpartition('/')[0]}: "
        + ", ".join(ids) + (", ..." if total > SHOWN else ""))


def user_dimension(installs: DataFrame, order_events_df: DataFrame, check: bool = True) -> DataFrame:
    """One row per device seen in the cleaned installs or the order events.

    The latest event (greatest event_time, ties to the greater event_id; resends count)
    gives customer_user_id, falling back to the install's. Platform, region and country
    come from the install, falling back to the latest event; OS, operator and carrier
    only from the install.
    """
    if check:
        check_single_install(installs)
    latest = latest_per_key(
        order_events_df, "user_id", ["event_time", "event_id"],
        carry=["customer_user_id", "platform", "region", "country_code"],
    ).select(
        "user_id",
        F.col("customer_user_id").alias("_e_customer"), F.col("platform").alias("_e_platform"),
        F.col("region").alias("_e_region"), F.col("country_code").alias("_e_country"),
    )
    inst = installs.select(
        "user_id", F.col("customer_user_id").alias("_i_customer"), F.col("platform").alias("_i_platform"),
        "os_version", "operator", "carrier", F.col("region").alias("_i_region"),
        F.col("country_code").alias("_i_country"), F.lit(True).alias("_installed"),
    )
    both = inst.join(latest, "user_id", "full")
    return both.select(
        "user_id",
        F.coalesce("_e_customer", "_i_customer").alias("customer_user_id"),
        F.coalesce("_i_platform", "_e_platform").alias("platform"),
        "os_version", "operator", "carrier",
        F.coalesce("_i_region", "_e_region").alias("region"),
        F.coalesce("_i_country", "_e_country").alias("country_code"),
        yes_no(F.col("_installed").isNotNull()).alias("instalou_no_periodo"),
    )


def date_dimension(spark: SparkSession, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per calendar day, both ends included, with keys, parts and Portuguese names."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(cfg.calendar_start), F.lit(cfg.calendar_end), F.expr("INTERVAL 1 DAY"))).alias("data")
    )
    d = F.col("data")
    return days.select(
        date_key(d).alias("sk_data"), d.alias("data"),
        F.year(d).cast("int").alias("ano"), F.quarter(d).cast("int").alias("trimestre"),
        F.month(d).cast("int").alias("mes"), month_name(d).alias("nome_mes"),
        F.dayofmonth(d).cast("int").alias("dia"), F.weekofyear(d).cast("int").alias("semana_iso"),
        iso_weekday(d).alias("dia_semana"), weekday_name(d).alias("nome_dia"),
        yes_no(iso_weekday(d).isin(6, 7)).alias("fim_de_semana"),
    )


def install_fact(installs: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per cleaned install, keyed by device id followed by the install time's text."""
    return installs.select(
        concat_key("user_id", "install_time").alias("pk_instalacao"),
        F.col("user_id").alias("fk_user"),
        "site_id",
        date_key_in_range(F.to_date("install_time"), cfg.calendar_start, cfg.calendar_end).alias("fk_data_instalacao"),
        "attributed_touch_time", "install_time", "event_time", "state", "city", "language",
        "device_category", "device_model",
        attribution_date_flag(cfg).alias("validacao_data_atribuicao"),
    )


def _crm_columns(invoices: DataFrame) -> DataFrame:
    return invoices.select(
        F.col("order_id").alias("_crm_order_id"), F.col("status").alias("crm_status"),
        F.col("mes_referencia").alias("crm_mes_referencia"), F.col("order_date").alias("_crm_order_date"),
        F.col("ctry_delivery").alias("crm_ctry_delivery"),
        F.col("demand_value_lcy").alias("crm_demand_value_lcy"),
        F.col("demand_value_eur").alias("crm_demand_value_eur"),
        F.col("event_revenue").alias("crm_event_revenue"),
        F.col("event_revenue_currency").alias("crm_event_revenue_currency"),
        F.col("event_revenue_eur").alias("crm_event_revenue_eur"),
    )


CONVERSION_FACT_COLUMNS = (
    "pk_conversao", "fk_instalacao", "fk_user", "site_id", "fk_data_evento", "fk_data_pedido", "af_order_id",
    "event_name", "event_value", "attributed_touch_time", "install_time", "event_time", "time_local", "state",
    "city", "language", "device_category", "device_model", "is_primary_attribution", "event_revenue",
    "event_revenue_currency", "event_revenue_eur", "validacao_data_atribuicao", "validacao_axx", "validacao_geo",
    "expected_currency", "currency_validation", "validacao_article", "time_zone_difference_min",
    "validacao_time_zone", "validate_event", "clean_event", "faturada", "crm_status", "crm_mes_referencia",
    "crm_ctry_delivery", "crm_demand_value_lcy", "crm_demand_value_eur", "crm_event_revenue",
    "crm_event_revenue_currency", "crm_event_revenue_eur", "validate_client", "categoria_conversao",
)


def _with_matches(orders: DataFrame, match, keys: list[str], whole: bool) -> DataFrame:
    """``match`` adds columns to orders by joins on ``keys``.

    If ``whole`` orders are wanted, payload included, it joins their keys alone, and the orders then
    get what was found by their own number, so that they move once instead of with every join.
    """
    if not whole:
        return match(orders)
    row = ROW if ROW in orders.columns else "event_id"
    found = match(orders.select(*dict.fromkeys([row, "event_id", *keys])))
    return orders.join(found.drop(*({"event_id", *keys} - {row})), row)


def conversion_fact(
    order_events_df: DataFrame,
    install_fact_df: DataFrame,
    invoices: DataFrame,
    cfg: AuditConfig = DEFAULT_CONFIG,
    whole: bool = False,
) -> DataFrame:
    """One row per order: its first event, the device's install, and the CRM row whose
    order id equals the event's exactly.

    Requires at most one install per device (see ``check_single_install``). Events
    without an order id are routed around the CRM join's shuffle. ``whole`` suits a result that is
    stored with all its columns; the rows are the same.
    """
    orders = first_events(order_events_df)
    installs = install_fact_df.select(F.col("fk_user").alias("_i_user"), F.col("pk_instalacao").alias("fk_instalacao"))

    def match(df: DataFrame) -> DataFrame:
        with_install = df.join(installs, F.col("user_id") == F.col("_i_user"), "left").drop("_i_user")
        return left_join_nullable_key(with_install, _crm_columns(invoices), "af_order_id", "_crm_order_id", "event_id")

    with_crm = _with_matches(orders, match, ["user_id", "af_order_id"], whole)
    invoiced = F.col("_crm_order_id").isNotNull()
    out = with_crm.withColumns({
        "pk_conversao": F.col("event_id"),
        "fk_user": F.col("user_id"),
        "fk_data_evento": date_key_in_range(F.to_date("event_time"), cfg.calendar_start, cfg.calendar_end),
        "fk_data_pedido": date_key_in_range(F.col("_crm_order_date"), cfg.calendar_start, cfg.calendar_end),
        "faturada": yes_no(invoiced),
        "validate_client": validate_client("crm_status", cfg),
        "categoria_conversao": conversion_category(invoiced),
    })
    return out.select(*CONVERSION_FACT_COLUMNS)


INSTALL_REPORT_COLUMNS = (
    "pk_instalacao", "user_id", "install_time", "platform", "attributed_touch_time", "site_id", "country_code",
    "validacao_data_atribuicao", "gerou_pedido", "af_order_id", "pedido_time", "pedido_receita", "pedido_moeda",
    "validate_event", "motivo_reprovacao", "faturada", "crm_status", "crm_data_pedido", "crm_receita",
    "validate_client", "categoria_conversao",
)


def install_report(install_fact_df: DataFrame, conversion_fact_df: DataFrame, user_dim: DataFrame) -> DataFrame:
    """Each install with each of its orders, or one row with ``gerou_pedido`` 'No'.

    Orders without an install are absent. Installs and their orders meet in an inner
    join (whose skewed partitions adaptive execution can split on either side); installs
    without orders come from an anti join against the distinct install keys of orders.
    """
    users = user_dim.select(F.col("user_id").alias("_u_user"), "user_id", "platform", "country_code")
    inst = install_fact_df.join(users, F.col("fk_user") == F.col("_u_user"), "left").select(
        "pk_instalacao", "user_id", "install_time", "platform", "attributed_touch_time",
        F.col("site_id").alias("_i_site"), "country_code",
        F.col("validacao_data_atribuicao").alias("_i_attr"),
    )
    orders = conversion_fact_df.where(F.col("fk_instalacao").isNotNull()).select(
        "fk_instalacao", F.col("site_id").alias("_o_site"), "af_order_id",
        F.col("event_time").alias("pedido_time"), F.col("event_revenue").alias("pedido_receita"),
        F.col("event_revenue_currency").alias("pedido_moeda"), "validate_event", "is_primary_attribution",
        "validacao_time_zone", "validacao_axx", "validacao_geo", "currency_validation", "validacao_article",
        "faturada", "crm_status", "fk_data_pedido", F.col("crm_event_revenue").alias("crm_receita"),
        "validate_client", "categoria_conversao", F.lit(True).alias("_has_order"),
    )
    with_orders = inst.join(orders, F.col("pk_instalacao") == F.col("fk_instalacao"), "inner")
    order_keys = orders.select("fk_instalacao").distinct()
    without = inst.join(order_keys, F.col("pk_instalacao") == F.col("fk_instalacao"), "left_anti")
    missing = [F.lit(None).cast(orders.schema[c].dataType).alias(c) for c in orders.columns]
    without = without.select(*inst.columns, *missing)
    rows = with_orders.unionByName(without)
    reasons = order_reasons(attribution_flag="_i_attr", order_present=F.col("_has_order").isNotNull())
    return rows.select(
        "pk_instalacao", "user_id", "install_time", "platform", "attributed_touch_time",
        F.coalesce("_i_site", "_o_site").alias("site_id"), "country_code",
        F.col("_i_attr").alias("validacao_data_atribuicao"),
        yes_no(F.col("_has_order").isNotNull()).alias("gerou_pedido"),
        "af_order_id", "pedido_time", "pedido_receita", "pedido_moeda", "validate_event",
        rejection_reasons(reasons).alias("motivo_reprovacao"),
        "faturada", "crm_status", date_from_key("fk_data_pedido").alias("crm_data_pedido"), "crm_receita",
        "validate_client", "categoria_conversao",
    )


CONVERSION_REPORT_COLUMNS = (
    "event_id", "af_order_id", "user_id", "customer_user_id", "event_time", "event_date", "platform", "state",
    "city", "site_id", "attributed_touch_time", "install_time", "is_primary_attribution", "event_revenue",
    "event_revenue_currency", "event_revenue_eur", "validacao_data_atribuicao", "validacao_axx", "validacao_geo",
    "currency_validation", "validacao_article", "validacao_time_zone", "validate_event", "clean_event", "faturada",
    "status_faturamento", "receita_crm", "receita_crm_eur", "validate_client", "categoria_conversao",
)


def conversion_report(order_events_df: DataFrame, invoices: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG,
                      whole: bool = False) -> DataFrame:
    """First event of each order beside its CRM row; CRM rows without an event are absent.
    ``whole`` is used as in ``conversion_fact``."""
    orders = first_events(order_events_df)
    crm = invoices.select(
        F.col("order_id").alias("_crm_order_id"), F.col("status").alias("status_faturamento"),
        F.col("event_revenue").alias("receita_crm"), F.col("event_revenue_eur").alias("receita_crm_eur"),
    )
    joined = _with_matches(
        orders, lambda df: left_join_nullable_key(df, crm, "af_order_id", "_crm_order_id", "event_id"), ["af_order_id"], whole)
    return reconciled(joined, cfg)


def reconciled(joined: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The columns of ``conversion_report`` from first events that have their CRM columns beside them."""
    invoiced = F.col("_crm_order_id").isNotNull()
    out = joined.withColumns({
        "event_date": F.to_date("event_time"),
        "faturada": yes_no(invoiced),
        "validate_client": validate_client("status_faturamento", cfg),
        "categoria_conversao": conversion_category(invoiced),
    })
    return out.select(*CONVERSION_REPORT_COLUMNS)
