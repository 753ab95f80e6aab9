"""The audit's layers over one set of exports, built lazily and at most once.

``AuditLayers`` wires the silver, gold and report builders together in dependency
order. Each attribute is built on first use. The user dimension, which most reports read several
times, is written once for each run and read back. With a ``LayerStore`` the layers named in ``materialize`` are written to it and read
back; ``from_store`` takes all layers from tables that an earlier refresh has written.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from adtrail.config import AuditConfig, DEFAULT_CONFIG
from adtrail.plans import gold, reports, silver
from adtrail.plans.rules import apply_rules
from adtrail.session import written_table
from adtrail.sources.exports import Exports, read_exports
from adtrail.sources.layers import LayerStore

# Where each materialised layer table is stored: attribute -> (layer, table).
TABLES = {
    "silver_installs": ("silver", "install"),
    "silver_invoices": ("silver", "faturadas"),
    "event_json": ("silver", "event_json"),
    "event_quarantine": ("silver", "event_quarentena"),
    "event_rules": ("silver", "event_regras"),
    "order_events": ("silver", "event_pedidos"),
    "user_dim": ("gold", "dim_usuario"),
    "date_dim": ("gold", "dim_data"),
    "install_fact": ("gold", "ft_instalacao"),
    "conversion_fact": ("gold", "ft_conversao"),
    "install_report": ("gold", "relatorio_instalacoes"),
    "conversion_report": ("gold", "conversao_final"),
}


class AuditLayers:
    def __init__(self, spark: SparkSession, exports: Exports, cfg: AuditConfig = DEFAULT_CONFIG,
                 store: LayerStore | None = None, materialize: tuple[str, ...] = ()):
        self.spark = spark
        self.exports = exports
        self.cfg = cfg
        self.store = store
        self.materialize = set(materialize)

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, **kw) -> "AuditLayers":
        return cls(spark, read_exports(spark, source_dir), cfg, **kw)

    @classmethod
    def from_store(cls, spark: SparkSession, store: LayerStore, cfg: AuditConfig = DEFAULT_CONFIG) -> "AuditLayers":
        """Layers as the last refresh stored them, without reading any export."""
        layers = cls(spark, None, cfg, store)
        layers.__dict__.update({name: store.read(*table) for name, table in TABLES.items()})
        layers.__dict__["_numbered"] = layers.order_events
        return layers

    def _stores(self, name: str) -> bool:
        return self.store is not None and name in self.materialize

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        if self._stores(name):
            layer, table = TABLES[name]
            return self.store.replace(df, layer, table)
        return df

    def _shared(self, name: str, df: DataFrame) -> DataFrame:
        """Write a layer that many steps read once: to the store if it belongs there, else to
        a table of this run."""
        return self._keep(name, df) if self._stores(name) else written_table(df)

    @cached_property
    def silver_installs(self) -> DataFrame:
        return self._keep("silver_installs", silver.clean_installs(self.exports.installs))

    @cached_property
    def silver_invoices(self) -> DataFrame:
        return self._keep("silver_invoices", silver.clean_invoices(self.exports.invoices))

    @cached_property
    def _flattened(self) -> silver.FlattenedEvents:
        return silver.split_events(self.exports.events)

    @cached_property
    def event_json(self) -> DataFrame:
        return self._keep("event_json", self._flattened.events)

    @cached_property
    def event_quarantine(self) -> DataFrame:
        return self._keep("event_quarantine", self._flattened.quarantine)

    @cached_property
    def event_rules(self) -> DataFrame:
        return self._keep("event_rules", apply_rules(self.event_json, self.cfg))

    @cached_property
    def _numbered(self) -> DataFrame:
        """The numbered events as they are stored, or with the column that their parts are joined by."""
        events = silver.order_events(self.event_rules, self.cfg, self.exports.events.count(), keep_row=not self._stores("order_events"))
        return self._keep("order_events", events)

    @cached_property
    def order_events(self) -> DataFrame:
        return self._numbered.drop(silver.ROW)

    @cached_property
    def first_events(self) -> DataFrame:
        return silver.first_events(self.order_events)

    @cached_property
    def user_dim(self) -> DataFrame:
        return self._shared("user_dim", gold.user_dimension(self.silver_installs, self.order_events))

    @cached_property
    def date_dim(self) -> DataFrame:
        return self._keep("date_dim", gold.date_dimension(self.spark, self.cfg))

    @cached_property
    def install_fact(self) -> DataFrame:
        self.user_dim  # the dimension checks that each device has one install
        return self._keep("install_fact", gold.install_fact(self.silver_installs, self.cfg))

    @cached_property
    def conversion_fact(self) -> DataFrame:
        return self._keep(
            "conversion_fact",
            gold.conversion_fact(self._numbered, self.install_fact, self.silver_invoices, self.cfg,
                                 whole=self._stores("conversion_fact")),
        )

    @cached_property
    def install_report(self) -> DataFrame:
        return self._keep("install_report", gold.install_report(self.install_fact, self.conversion_fact, self.user_dim))

    @cached_property
    def conversion_report(self) -> DataFrame:
        return self._keep("conversion_report", gold.conversion_report(
            self._numbered, self.silver_invoices, self.cfg, whole=self._stores("conversion_report")))

    def both_flags(self) -> tuple[DataFrame, DataFrame]:
        """``install_flags`` and ``order_flags`` for reports that count both. The outcomes of orders are
        worked out once and stored, instead of once for each."""
        orders = self.conversion_fact
        if not self._stores("conversion_fact"):
            orders = written_table(orders.select(*reports.OUTCOME_COLUMNS))
        return (reports.install_flags(self.install_fact, orders, self.user_dim),
                reports.order_flags(orders, self.user_dim, self.cfg))

    @cached_property
    def install_flags(self) -> DataFrame:
        return reports.install_flags(self.install_fact, self.conversion_fact, self.user_dim)

    @cached_property
    def order_flags(self) -> DataFrame:
        return reports.order_flags(self.conversion_fact, self.user_dim, self.cfg)
