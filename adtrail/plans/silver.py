"""Silver layer: cleaned, deduplicated and flattened exports, and the rule verdicts.

* ``clean_installs``: one row per (device, install time), text normalised.
* ``clean_invoices``: one row per CRM order id.
* ``split_events``: JSON payload flattened; unreadable payloads set aside in quarantine.
* ``rule_events``: the rule flags appended (``apply_rules``).
* ``order_events``: a gap-free event id, the overall and cleanliness verdicts, and the
  occurrence number that marks resends of the same order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.config import AuditConfig, DEFAULT_CONFIG
from adtrail.functions.columns import normalize_lower, normalize_upper
from adtrail.functions.payload import local_time, payload_field, quarantine_reason, with_payload
from adtrail.operators.dedup import dedup_by_key
from adtrail.operators.sequence import global_sequence, occurrence_seq
from adtrail.plans.rules import apply_rules, clean_event, validate_event
from adtrail.session import written_table

INSTALL_COLUMNS = (
    "user_id", "customer_user_id", "attributed_touch_time", "install_time", "install_date", "event_time",
    "platform", "country_code", "state", "city", "site_id", "device_category", "device_model",
    "os_version", "region", "operator", "carrier", "language",
)

INVOICE_COLUMNS = (
    "order_id", "status", "mes_referencia", "order_date", "ctry_delivery", "demand_value_lcy",
    "demand_value_eur", "event_revenue", "event_revenue_currency", "event_revenue_eur", "user_id",
)

EVENT_JSON_COLUMNS = (
    "attributed_touch_time", "install_time", "event_time", "event_name", "event_value", "event_revenue",
    "event_revenue_currency", "event_revenue_eur", "site_id", "country_code", "state", "city", "language",
    "region", "user_id", "customer_user_id", "device_category", "platform", "is_primary_attribution",
    "device_model", "af_order_id", "af_currency", "event_country", "profile_country", "time_local",
)

# Raw event export columns, in export order (the quarantine keeps them unchanged).
RAW_EVENT_COLUMNS = (
    "user_id", "customer_user_id", "site_id", "attributed_touch_time", "install_time", "event_time",
    "event_name", "event_value", "event_revenue", "event_revenue_eur", "event_revenue_currency",
    "is_primary_attribution", "country_code", "platform", "state", "city", "region", "language",
    "device_category", "device_model",
)

# Event numbering order; the remaining columns only order rows tied on all three.
EVENT_ORDER = ("event_time", "user_id", "af_order_id")
EVENT_TIEBREAK = (
    "event_value", "event_name", "customer_user_id", "site_id", "attributed_touch_time", "install_time",
    "event_revenue", "event_revenue_currency", "event_revenue_eur", "is_primary_attribution",
    "country_code", "platform", "state", "city", "language", "region", "device_category", "device_model",
)

ROW = "_row"  # number of a row within a stored table of events


def clean_installs(installs: DataFrame) -> DataFrame:
    """One row per distinct (user_id, install_time), from the first row by the other
    columns; platform lower-cased, country, state, operator and carrier upper-cased (all
    trimmed); ``install_date`` repeats the install timestamp."""
    kept = dedup_by_key(installs, ["user_id", "install_time"])
    return kept.select(
        "user_id", "customer_user_id", "attributed_touch_time", "install_time",
        F.col("install_time").alias("install_date"), "event_time",
        normalize_lower("platform").alias("platform"),
        normalize_upper("country_code").alias("country_code"),
        normalize_upper("state").alias("state"),
        "city", "site_id", "device_category", "device_model", "os_version", "region",
        normalize_upper("operator").alias("operator"),
        normalize_upper("carrier").alias("carrier"),
        "language",
    )


def clean_invoices(invoices: DataFrame) -> DataFrame:
    """One row per order_id, from the first row by the other columns in export order.

    Status is kept exactly as exported; the delivery country is trimmed and upper-cased.
    """
    kept = dedup_by_key(invoices, ["order_id"])
    return kept.select(
        "order_id", "status", F.col("month").alias("mes_referencia"), "order_date",
        normalize_upper("ctry_delivery").alias("ctry_delivery"),
        "demand_value_lcy", "demand_value_eur", "event_revenue", "event_revenue_currency",
        "event_revenue_eur", "user_id",
    )


@dataclass(frozen=True)
class FlattenedEvents:
    events: DataFrame
    quarantine: DataFrame


def _parsed_events(events: DataFrame) -> DataFrame:
    return with_payload(events, "_payload").withColumn("_reason", quarantine_reason("event_value", "_payload"))


def flatten_payload(parsed: DataFrame) -> DataFrame:
    """Project the flattened event columns from rows carrying the parsed ``_payload``."""
    p = "_payload"
    return parsed.select(
        "attributed_touch_time", "install_time", "event_time", "event_name", "event_value", "event_revenue",
        "event_revenue_currency", "event_revenue_eur", "site_id",
        normalize_upper("country_code").alias("country_code"),
        "state", "city", "language", "region", "user_id", "customer_user_id", "device_category",
        normalize_lower("platform").alias("platform"),
        "is_primary_attribution", "device_model",
        payload_field(p, "af_order_id").alias("af_order_id"),
        payload_field(p, "af_currency").alias("af_currency"),
        payload_field(p, "event::country").alias("event_country"),
        payload_field(p, "profile::countryselected").alias("profile_country"),
        local_time(payload_field(p, "time::local")).alias("time_local"),
    )


def split_events(events: DataFrame) -> FlattenedEvents:
    """Flatten the payload of every readable event and set the rest aside.

    A row is quarantined when its payload is text that is not one complete JSON object
    (empty, blank, cut off), or when its ``time::local`` is present but not a timestamp.
    NULL payloads are readable and give NULL fields. Both outputs together hold every
    input row exactly once.
    """
    parsed = _parsed_events(events)
    flattened = flatten_payload(parsed.where(F.col("_reason").isNull()))
    quarantine = parsed.where(F.col("_reason").isNotNull()).select(
        *RAW_EVENT_COLUMNS, F.col("_reason").alias("reason")
    )
    return FlattenedEvents(flattened, quarantine)


def flatten_events(events: DataFrame) -> DataFrame:
    return split_events(events).events


def rule_events(events: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flattened events with the eight rule columns."""
    return apply_rules(flatten_events(events), cfg)


def event_numbers(events: DataFrame, rows: int | None = None) -> DataFrame:
    """``event_id`` and ``order_event_seq`` of each row of a stored table of events, by its ``_row``.

    Only the columns that decide the order are sorted, never whole events with their payload.
    ``EVENT_TIEBREAK`` is taken along for rows alone that share time, device and order id with another.
    """
    key = F.xxhash64(*EVENT_ORDER)
    tied = written_table(events.groupBy(key.alias("_tied")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_tied"))
    if tied.isEmpty():
        keys = events.select(ROW, *EVENT_ORDER)
    else:
        keys = events.join(tied, key == F.col("_tied"), "left").select(
            ROW, *EVENT_ORDER, *[F.when(F.col("_tied").isNotNull(), F.col(c)).alias(c) for c in EVENT_TIEBREAK])
    tiebreak = [c for c in EVENT_TIEBREAK if c in keys.columns]
    numbered = global_sequence(keys, EVENT_ORDER, tiebreak, id_col="event_id", rows=rows).select(
        ROW, "event_id", "af_order_id")
    # Event ids follow the event time.
    placed = occurrence_seq(numbered, "af_order_id", ["event_id"], "order_event_seq", spread_by="event_id", rows=rows)
    return placed.select(ROW, "event_id", "order_event_seq")


def order_events(event_rules: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG, rows: int | None = None,
                 keep_row: bool = False) -> DataFrame:
    """Prepend ``event_id`` and append ``validate_event``, ``clean_event`` and ``order_event_seq``.

    ``event_id`` numbers all rows 1..n by (event_time, user_id, af_order_id), NULLs last.
    ``order_event_seq`` ranks an order's events by time (ties by event id); each event
    without an order id is its own order and gets 1. ``rows`` is an upper bound of the number
    of events, such as that of the export; with one, small tables need no search for crowded keys.

    Events and numbers are stored side by side and joined when they are read, so that a reader
    moves only the columns it needs. With ``keep_row`` the column they are joined by is the last one.
    """
    stored = written_table(event_rules.withColumn(ROW, F.monotonically_increasing_id()))
    verdicts = stored.withColumns({"validate_event": validate_event(cfg), "clean_event": clean_event(cfg)})
    return verdicts.join(written_table(event_numbers(stored, rows)), ROW).select(
        "event_id", *event_rules.columns, "validate_event", "clean_event", "order_event_seq", *([ROW] if keep_row else []))


def first_events(order_events_df: DataFrame) -> DataFrame:
    """Each order's first event (resends dropped)."""
    return order_events_df.where(F.col("order_event_seq") == 1)
