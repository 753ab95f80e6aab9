"""The campaign's order validation rules, each declared once.

Every rule is a column expression over flattened events, whose ``country_code`` is
already trimmed and upper-cased. Flags are 'Yes'/'No' and never NULL: an unknown
condition takes the rule's default side. The same declarations feed the rule columns,
the overall verdict, the rejection reasons and the rule outcome distribution.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail import config as C
from adtrail.config import AuditConfig, DEFAULT_CONFIG
from adtrail.functions.columns import equals_exactly, is_true, minutes_between, no_when, normalize_upper, ok_when, yes_no


def _in_country(cfg: AuditConfig) -> Column:
    return F.col("country_code") == F.lit(cfg.country)


def attribution_date_flag(cfg: AuditConfig = DEFAULT_CONFIG, country: str = "country_code") -> Column:
    """'No' when in the campaign country and the touch (or install, when the touch is
    missing) happened strictly before the attribution cutoff."""
    touch = F.coalesce(F.col("attributed_touch_time"), F.col("install_time"))
    return no_when((F.col(country) == F.lit(cfg.country)) & (touch < F.lit(cfg.attribution_cutoff)))


def order_prefix_flag(cfg: AuditConfig = DEFAULT_CONFIG) -> Column:
    """'No' when in the campaign country and the order id is missing or lacks the prefix (case-sensitive)."""
    return no_when(_in_country(cfg) & ~F.coalesce(F.col("af_order_id"), F.lit("")).startswith(cfg.order_prefix))


def geo_flag(cfg: AuditConfig = DEFAULT_CONFIG) -> Column:
    """'Yes' only when in the campaign country and both payload countries equal it."""
    return yes_no(
        _in_country(cfg)
        & (normalize_upper("event_country") == F.lit(cfg.country))
        & (normalize_upper("profile_country") == F.lit(cfg.country))
    )


def expected_currency(cfg: AuditConfig = DEFAULT_CONFIG) -> Column:
    """The campaign currency for events in the campaign country, otherwise NULL."""
    return F.when(_in_country(cfg), F.lit(cfg.currency))


def article_flag(cfg: AuditConfig = DEFAULT_CONFIG) -> Column:
    """'No' when the raw payload contains the blocked token, in any case."""
    return no_when(F.lower(F.col("event_value")).contains(cfg.blocked_token.lower()))


def time_zone_gap() -> Column:
    """Event time minus the device's local time, in signed, unrounded minutes."""
    return minutes_between("time_local", "event_time")


def currency_flag() -> Column:
    """'Yes' only when the expected currency exists and both currencies equal it exactly."""
    exp = F.col("expected_currency")
    return yes_no(exp.isNotNull() & (F.col("event_revenue_currency") == exp) & (F.col("af_currency") == exp))


def time_zone_flag(cfg: AuditConfig = DEFAULT_CONFIG) -> Column:
    """'Yes' only for a non-empty payload with a local time, in the campaign country,
    whose gap lies inside the inclusive window."""
    return yes_no(
        (F.trim(F.col("event_value")) != F.lit("{}"))
        & F.col("time_local").isNotNull()
        & _in_country(cfg)
        & F.col("time_zone_difference_min").between(F.lit(cfg.tz_window_min), F.lit(cfg.tz_window_max))
    )


# Rule flag columns in the order they are appended to the flattened events.
RULE_COLUMNS = (
    "validacao_data_atribuicao", "validacao_axx", "validacao_geo", "expected_currency",
    "validacao_article", "time_zone_difference_min", "currency_validation", "validacao_time_zone",
)

# Yes/No rule flags, as listed in the rule outcome distribution.
FLAG_RULES = (
    "validacao_data_atribuicao", "validacao_axx", "validacao_geo",
    "currency_validation", "validacao_article", "validacao_time_zone",
)


def apply_rules(event_json: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Append the eight rule columns to every flattened event; no row is dropped."""
    first = event_json.withColumns({
        "validacao_data_atribuicao": attribution_date_flag(cfg),
        "validacao_axx": order_prefix_flag(cfg),
        "validacao_geo": geo_flag(cfg),
        "expected_currency": expected_currency(cfg),
        "validacao_article": article_flag(cfg),
        "time_zone_difference_min": time_zone_gap(),
    })
    return first.withColumns({
        "currency_validation": currency_flag(),
        "validacao_time_zone": time_zone_flag(cfg),
    })


def validate_event(cfg: AuditConfig = DEFAULT_CONFIG) -> Column:
    """'OK' when every rule flag passes and the attribution is primary (NULL fails)."""
    passes = F.lit(True)
    for flag in FLAG_RULES:
        passes = passes & (F.col(flag) == F.lit("Yes"))
    return ok_when(passes & is_true("is_primary_attribution"))


def clean_event(cfg: AuditConfig = DEFAULT_CONFIG) -> Column:
    """'Yes' when article, time-zone and prefix flags pass, both currencies are exactly the
    campaign currency, and the country and the raw profile country are exactly the
    campaign country. It ignores the attribution date, the event country and primary
    attribution. NULL fails."""
    passes = (
        (F.col("validacao_article") == F.lit("Yes"))
        & (F.col("validacao_time_zone") == F.lit("Yes"))
        & (F.col("validacao_axx") == F.lit("Yes"))
        & equals_exactly("event_revenue_currency", cfg.currency)
        & equals_exactly("af_currency", cfg.currency)
        & equals_exactly("country_code", cfg.country)
        & equals_exactly("profile_country", cfg.country)
    )
    return yes_no(passes)


def is_invoiced(crm_key: str = "_crm_order_id") -> Column:
    return yes_no(F.col(crm_key).isNotNull())


def validate_client(status_col: str, cfg: AuditConfig = DEFAULT_CONFIG) -> Column:
    """'OK' when the event is valid, the CRM status is exactly the approved one, and the
    order is in the campaign country."""
    return ok_when(
        (F.col("validate_event") == F.lit("OK"))
        & equals_exactly(status_col, cfg.approved_status)
        & equals_exactly("country_code", cfg.country)
    )


def conversion_category(invoiced: Column) -> Column:
    valid = F.col("validate_event") == F.lit("OK")
    return (
        F.when(valid & invoiced, F.lit(C.CATEGORY_VALID_INVOICED))
        .when(valid & ~invoiced, F.lit(C.CATEGORY_VALID_NOT_INVOICED))
        .when(~valid & invoiced, F.lit(C.CATEGORY_INVALID_INVOICED))
        .otherwise(F.lit(C.CATEGORY_INVALID_NOT_INVOICED))
    )


@dataclass(frozen=True)
class Reason:
    label: str
    fails: Column


def order_reasons(attribution_flag: str = "validacao_data_atribuicao", order_present: Column | None = None) -> list[Reason]:
    """The seven rejection reasons, in report order.

    ``attribution_flag`` names the attribution-date flag to read: the order's own, or the
    install's in the install report. ``order_present`` restricts the primary-attribution
    reason to rows that carry an order.
    """
    not_primary = ~is_true("is_primary_attribution")
    if order_present is not None:
        not_primary = order_present & not_primary
    return [
        Reason(C.REASON_NOT_PRIMARY, not_primary),
        Reason(C.REASON_ATTRIBUTION_DATE, F.col(attribution_flag) == F.lit("No")),
        Reason(C.REASON_TIME_ZONE, F.col("validacao_time_zone") == F.lit("No")),
        Reason(C.REASON_ORDER_PREFIX, F.col("validacao_axx") == F.lit("No")),
        Reason(C.REASON_COUNTRY, F.col("validacao_geo") == F.lit("No")),
        Reason(C.REASON_CURRENCY, F.col("currency_validation") == F.lit("No")),
        Reason(C.REASON_ARTICLE, F.col("validacao_article") == F.lit("No")),
    ]


def rejection_reasons(reasons: list[Reason]) -> Column:
    """The labels of the failed reasons joined by ', ', NULL when none failed."""
    return F.nullif(F.concat_ws(", ", *[F.when(r.fails, F.lit(r.label)) for r in reasons]), F.lit(""))
