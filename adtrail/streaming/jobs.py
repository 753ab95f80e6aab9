"""Structured Streaming versions of the audit's event and install cleaning.

Exports are read as file streams in arrival order. Every query keeps a checkpoint under
the shared checkpoint folder and writes to an exactly-once sink: a Parquet file sink for
appends, or ``foreachBatch`` into an idempotent keyed store (``KeyedStore``) or per-batch
partitions (``BatchPartitions``), so a query stopped at any point and started again
neither loses nor repeats rows. Each ``run_*`` function processes everything available
and returns the sink's content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.config import AuditConfig, DEFAULT_CONFIG
from adtrail.plans import silver
from adtrail.plans.rules import apply_rules, clean_event, validate_event
from adtrail.functions.columns import exact_sum
from adtrail.plans.gold import conversion_report, date_dimension
from adtrail.plans.insights import daily_conversion_funnel
from adtrail.plans.reports import outcome_flags
from adtrail.sources.exports import EXPORT_SCHEMAS
from adtrail.session import path_exists
from adtrail.sources.snapshots import BatchPartitions, KeyedStore

LATENESS = "10 days"
# Micro-batches between compactions of the keyed sinks.
COMPACT_EVERY = 16


def stream_export(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one export: ``source`` is a folder of export files named
    ``<name>.parquet`` or a folder holding a ``<name>.parquet`` file or folder."""
    reader = spark.readStream.schema(EXPORT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single = f"{source.rstrip('/')}/{name}.parquet"
    files = spark.read.parquet(single).inputFiles() if path_exists(spark, single) else []
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)
    if files:
        return reader.parquet(single)
    return reader.parquet(source)


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its sinks and checkpoints."""

    sink: str
    checkpoint: str

    def sub(self, name: str) -> "StreamPaths":
        return StreamPaths(f"{self.sink}/{name}", f"{self.checkpoint}/{name}")


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _parsed(stream: DataFrame) -> DataFrame:
    return silver._parsed_events(stream)


def run_event_rules(spark: SparkSession, events: DataFrame, paths: StreamPaths,
                    cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flag readable events with the rules (Parquet sink) and quarantine unreadable ones
    (second Parquet sink). Returns the flagged events written so far."""
    parsed = _parsed(events)
    flagged = apply_rules(silver.flatten_payload(parsed.where(F.col("_reason").isNull())), cfg)
    quarantine = parsed.where(F.col("_reason").isNotNull()).select(
        *silver.RAW_EVENT_COLUMNS, F.col("_reason").alias("reason"))
    rules_sink, quarantine_sink = paths.sub("event_regras"), paths.sub("event_quarentena")
    _run(flagged.writeStream.format("parquet").outputMode("append").option("path", rules_sink.sink),
         rules_sink.checkpoint)
    _run(quarantine.writeStream.format("parquet").outputMode("append").option("path", quarantine_sink.sink),
         quarantine_sink.checkpoint)
    return spark.read.parquet(rules_sink.sink)


def run_install_dedup(spark: SparkSession, installs: DataFrame, paths: StreamPaths) -> DataFrame:
    """Keep one cleaned row per (device, install time) as installs arrive.

    Each micro-batch is merged into a keyed store that keeps, per key, the first raw row
    by the remaining columns, the same rule as the batch cleaning, so the result does
    not depend on arrival order."""
    keys = ["user_id", "install_time"]
    rest = [c for c in installs.columns if c not in keys]
    store = KeyedStore(spark, paths.sink + "/raw_first", keys, rest, keep="first", compact_every=COMPACT_EVERY)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch, batch_id)

    _run(installs.writeStream.foreachBatch(merge), paths.checkpoint)
    kept = store.read()
    if kept is None:
        kept = spark.createDataFrame([], EXPORT_SCHEMAS["app_installs"])
    return silver.clean_installs(kept)


FIRST_EVENT_ORDER = ["event_time", "user_id"] + list(silver.EVENT_TIEBREAK)


class FirstEventSink:
    """Per order id, the event with the least event time; every event without an order id.

    Used by ``foreachBatch``: keyed rows go to a ``KeyedStore`` keeping the first row by
    time (a late, earlier event replaces a kept later one), id-less rows to per-batch
    partitions.
    """

    def __init__(self, spark: SparkSession, paths: StreamPaths, schema):
        self.spark = spark
        self.schema = schema
        self.keyed = KeyedStore(spark, paths.sink + "/by_order", ["af_order_id"], FIRST_EVENT_ORDER, keep="first",
                                compact_every=COMPACT_EVERY)
        self.loose = BatchPartitions(spark, paths.sink + "/without_order")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        self.loose.write(batch.where(F.col("af_order_id").isNull()), batch_id)
        self.keyed.upsert(batch.where(F.col("af_order_id").isNotNull()), batch_id)
        batch.unpersist()

    def read(self) -> DataFrame:
        keyed = self.keyed.read()
        loose = self.loose.read(self.schema)
        return loose if keyed is None else keyed.select(*self.schema.fieldNames()).unionByName(loose)


def run_first_order_events(spark: SparkSession, events: DataFrame, paths: StreamPaths,
                           cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each order's earliest event (plus every event without an order id) as events arrive."""
    flagged = apply_rules(silver.flatten_payload(_parsed(events).where(F.col("_reason").isNull())), cfg)
    sink = FirstEventSink(spark, paths, flagged.schema)
    _run(flagged.writeStream.foreachBatch(sink), paths.checkpoint)
    return sink.read()


def daily_order_kpis(first_events: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per event date: orders, valid orders and the app revenue of valid orders."""
    scored = first_events.withColumn("_valid", validate_event(cfg) == F.lit("OK"))
    return scored.groupBy(F.to_date("event_time").alias("data")).agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.count_if("_valid").alias("pedidos_validos"),
        exact_sum(F.when(F.col("_valid"), F.col("event_revenue"))).alias("receita_app"),
    )


def run_daily_order_kpis(spark: SparkSession, events: DataFrame, paths: StreamPaths,
                         cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-day order KPIs as events arrive, late (earlier) events included.

    Each micro-batch updates only the store of first events; days are counted from it when
    they are read. An order that a late event moves to another day thus leaves its old one."""
    return daily_order_kpis(run_first_order_events(spark, events, paths, cfg), cfg)


def run_order_bursts(spark: SparkSession, events: DataFrame, paths: StreamPaths, threshold: int = 10) -> DataFrame:
    """Devices with ``threshold`` or more events in a clock hour, counted with streaming
    state under a 10-day watermark. Counts per (device, hour, order id) are upserted into
    a keyed store; the final alert rows aggregate that store."""
    flat = silver.flatten_payload(_parsed(events).where(F.col("_reason").isNull()))
    counted = (
        flat.withColumn("_wm", F.col("event_time").cast("timestamp"))
        .withWatermark("_wm", LATENESS)
        .groupBy("user_id", F.window("_wm", "1 hour").alias("_w"), F.col("af_order_id"))
        .agg(F.count(F.lit(1)).alias("eventos"))
        .select("user_id", F.col("_w.start").cast("timestamp_ntz").alias("hora"), "af_order_id", "eventos")
    )
    store = KeyedStore(spark, paths.sink + "/counts", ["user_id", "hora", "af_order_id"], keep="latest",
                       compact_every=COMPACT_EVERY)
    _run(counted.writeStream.outputMode("update").foreachBatch(lambda b, i: store.upsert(b, i)), paths.checkpoint)
    counts = store.read()
    if counts is None:
        counts = spark.createDataFrame([], "user_id string, hora timestamp_ntz, af_order_id string, eventos long")
    return (
        counts.groupBy("user_id", "hora")
        .agg(F.sum("eventos").cast("long").alias("eventos"), F.count_distinct("af_order_id").alias("pedidos_distintos"))
        .where(F.col("eventos") >= threshold)
    )


def order_outcomes(first_events: DataFrame, invoices: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The order-to-CRM report of the orders and invoices that have arrived so far."""
    verdicts = first_events.withColumns({
        "validate_event": validate_event(cfg), "clean_event": clean_event(cfg),
        "event_id": F.xxhash64("event_time", "user_id", "event_value"), "order_event_seq": F.lit(1),
    })
    return conversion_report(verdicts, invoices, cfg)


def run_crm_match(spark: SparkSession, events: DataFrame, invoices: DataFrame, paths: StreamPaths,
                  cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each order's invoice outcome against the current CRM table.

    Micro-batches only update the store of first events. Orders meet invoices when the result
    is read, so an invoice that comes after its order, or replaces an earlier one, counts as
    soon as it is in the table, with or without new events."""
    first = run_first_order_events(spark, events, paths.sub("first_events"), cfg)
    return order_outcomes(first, invoices, cfg).select(
        "af_order_id", "faturada", "status_faturamento", "validate_client", "categoria_conversao")


def run_invoices(spark: SparkSession, invoices: DataFrame, paths: StreamPaths) -> DataFrame:
    """Keep one cleaned row per order id as CRM exports arrive, by the rule of the batch cleaning."""
    rest = [c for c in invoices.columns if c != "order_id"]
    store = KeyedStore(spark, paths.sink + "/raw_first", ["order_id"], rest, keep="first", compact_every=COMPACT_EVERY)
    _run(invoices.writeStream.foreachBatch(lambda batch, i: store.upsert(batch, i)), paths.checkpoint)
    kept = store.read()
    return silver.clean_invoices(spark.createDataFrame([], EXPORT_SCHEMAS["crm_invoices"]) if kept is None else kept)


def run_campaign_funnel(spark: SparkSession, installs: DataFrame, events: DataFrame, invoices: DataFrame,
                        paths: StreamPaths, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The campaign's funnel per calendar day while installs, events and invoices all stream in.

    Each stream keeps a store of its own, one row per install, order or invoice; days are counted
    from all three when the funnel is read. Whatever arrives late thus corrects the days it
    concerns, and neither the order of arrival nor the size of the batches matters."""
    clean = run_install_dedup(spark, installs, paths.sub("installs"))
    first = run_first_order_events(spark, events, paths.sub("orders"), cfg)
    crm = run_invoices(spark, invoices, paths.sub("invoices"))
    return daily_conversion_funnel(date_dimension(spark, cfg), clean, outcome_flags(order_outcomes(first, crm, cfg), cfg))
