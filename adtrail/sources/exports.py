"""The three raw exports the audit receives, with declared schemas.

* ``app_installs``: the attribution tool's install report, one row per reported install.
* ``order_events``: its in-app order event report, one row per purchase event, with a
  JSON payload in ``event_value``.
* ``crm_invoices``: the shop's CRM invoice list, one row per invoice line.

Reading with a declared schema avoids inference scans and keeps types stable; Parquet
column pruning and filter pushdown still apply to whatever downstream plans need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, TS, D, DBL, B = T.StringType(), T.TimestampNTZType(), T.DateType(), T.DoubleType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INSTALL_SCHEMA = _schema(
    ("user_id", S), ("customer_user_id", S), ("site_id", S),
    ("attributed_touch_time", TS), ("install_time", TS), ("event_time", TS),
    ("platform", S), ("country_code", S), ("state", S), ("city", S), ("region", S),
    ("language", S), ("device_category", S), ("device_model", S), ("os_version", S),
    ("operator", S), ("carrier", S),
)

EVENT_SCHEMA = _schema(
    ("user_id", S), ("customer_user_id", S), ("site_id", S),
    ("attributed_touch_time", TS), ("install_time", TS), ("event_time", TS),
    ("event_name", S), ("event_value", S), ("event_revenue", DBL), ("event_revenue_eur", DBL),
    ("event_revenue_currency", S), ("is_primary_attribution", B),
    ("country_code", S), ("platform", S), ("state", S), ("city", S), ("region", S),
    ("language", S), ("device_category", S), ("device_model", S),
)

INVOICE_SCHEMA = _schema(
    ("order_id", S), ("user_id", S), ("status", S), ("month", D), ("order_date", D),
    ("ctry_delivery", S), ("demand_value_lcy", DBL), ("demand_value_eur", DBL),
    ("event_revenue", DBL), ("event_revenue_currency", S), ("event_revenue_eur", DBL),
)

EXPORT_SCHEMAS = {
    "app_installs": INSTALL_SCHEMA,
    "order_events": EVENT_SCHEMA,
    "crm_invoices": INVOICE_SCHEMA,
}


def export_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one export (a Parquet file or folder named ``<name>.parquet``) with its schema."""
    return spread_scan(spark.read.schema(EXPORT_SCHEMAS[name]).parquet(export_path(source_dir, name)))


SCAN_PARTITIONS = "adtrail.scan.partitions"


def spread_scan(df: DataFrame) -> DataFrame:
    """Deal the rows of an export out over as many partitions as the session setting
    ``adtrail.scan.partitions`` says; without it, the scan stays as it is.

    An export delivered as one file with a single row group is read by one task, and so is
    every row-wise step after it. The deal is round-robin, which needs no column, so column
    pruning still reaches the scan.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


@dataclass(frozen=True)
class Exports:
    installs: DataFrame
    events: DataFrame
    invoices: DataFrame


def read_exports(spark: SparkSession, source_dir: str) -> Exports:
    return Exports(
        installs=read_export(spark, source_dir, "app_installs"),
        events=read_export(spark, source_dir, "order_events"),
        invoices=read_export(spark, source_dir, "crm_invoices"),
    )
