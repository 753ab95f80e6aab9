"""Drift of an export: each month's columns compared with all earlier months.

A column whose nulls jump, whose values are suddenly all new, or whose values are spread
differently points to a broken or changed export before it distorts the audit.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG_TEXT = 64  # characters from which a text is told apart by its digest
EARLIER = (Window.unboundedPreceding, -1)
LAST_UNIT = 2**63 - 1  # of numbers that aren't a number, which sort last


def _compared(export: DataFrame) -> list[T.StructField]:
    """The columns that are compared: all but dates and times."""
    return [f for f in export.schema if not isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))]


def _month_totals(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and month: rows, nulls, values, and values of all earlier months."""
    months = rows.groupBy("mes").agg(F.count(F.lit(1)).alias("linhas"), *[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)])
    entries = [F.struct(F.lit(c).alias("coluna"), F.col(f"n{i}").alias("valores")) for i, c in enumerate(columns)]
    totals = months.select("mes", "linhas", F.inline(F.array(*entries)))
    before = F.sum("valores").over(Window.partitionBy("coluna").orderBy("mes").rowsBetween(*EARLIER))
    return totals.withColumns({"nulas": F.col("linhas") - F.col("valores"), "valores_antes": F.coalesce(before, F.lit(0))})


def _by_month(rows: DataFrame, columns: list[str], value: Callable[[str], Column]) -> DataFrame:
    """Per column and value: the rows that hold it in each month. Nulls are left out."""
    entries = [F.struct(F.lit(c).alias("coluna"), value(c).alias("valor")) for c in columns]
    values = rows.select("mes", F.inline(F.array(*entries))).where("valor IS NOT NULL")
    counts = values.groupBy("coluna", "valor", "mes").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("coluna", "valor").agg(F.collect_list(F.struct("mes", "n")).alias("meses"))


def _rows_in(months: Column) -> Column:
    return F.aggregate(months, F.lit(0).cast("long"), lambda total, x: total + x["n"])


def _rows_before() -> Column:
    return _rows_in(F.filter("meses", lambda x: x["mes"] < F.col("mes")))


def _new_rows() -> Column:
    return F.sum(F.when(F.col("antes") == 0, F.col("n")).otherwise(0))


def _text_changes(rows: DataFrame, columns: list[str], totals: DataFrame) -> DataFrame:
    """Half the sum of the differences between each value's shares. The shares of a month add up
    to one, as do the earlier ones, so what some values gain, others lose: the gains are enough."""
    def text(c: str) -> Column:
        value = F.col(c).cast("string")
        return F.when(F.length(value) > LONG_TEXT, F.sha2(value, 256)).otherwise(value)

    seen = _by_month(rows, columns, text).select("coluna", "meses", F.inline("meses")).select(
        "coluna", "mes", "n", _rows_before().alias("antes")).join(totals, ["coluna", "mes"])
    gain = F.greatest(F.col("n") / F.col("valores") - F.try_divide("antes", "valores_antes"), F.lit(0.0))
    return seen.groupBy("coluna", "mes").agg(
        _new_rows().alias("novas"), F.sum(F.when(F.col("valores_antes") > 0, gain)).alias("desvio"))


def _number_changes(rows: DataFrame, columns: list[str], totals: DataFrame) -> DataFrame:
    """The greatest difference between the shares of values at or below any number.

    Running totals are taken within each whole unit, and those of the units below are added,
    so that no task sorts all of a column's numbers.
    """
    group = ["coluna", "mes", "unidade"]
    unit = F.when(F.isnan("valor"), LAST_UNIT).otherwise(F.floor("valor"))
    # Every number counts in every month, as the shares may differ most at one that the month lacks.
    seen = _by_month(rows, columns, lambda c: F.col(c).cast("double")).join(totals, "coluna").select(
        "coluna", "mes", "valor", unit.alias("unidade"), "valores", "valores_antes", _rows_before().alias("antes"),
        _rows_in(F.filter("meses", lambda x: x["mes"] == F.col("mes"))).alias("n"))
    below = Window.partitionBy("coluna", "mes").orderBy("unidade").rowsBetween(*EARLIER)
    upto = Window.partitionBy(*group).orderBy("valor")
    units = seen.groupBy(*group).agg(F.sum("n").alias("n"), F.sum("antes").alias("antes")).select(
        *group, *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_abaixo") for c in ("n", "antes")])
    running = seen.withColumns({f"{c}_ate": F.sum(c).over(upto) for c in ("n", "antes")}).join(units, group)
    gap = (F.try_divide(F.col("n_abaixo") + F.col("n_ate"), "valores")
           - F.try_divide(F.col("antes_abaixo") + F.col("antes_ate"), "valores_antes"))
    return running.groupBy("coluna", "mes").agg(_new_rows().alias("novas"), F.max(F.abs(gap)).alias("desvio"))


def export_drift(export: DataFrame, table: str, month_of: str) -> DataFrame:
    """One row for each compared column of ``export`` and each month of its column ``month_of``.

    ``linhas_novas`` counts the rows whose value occurs in no earlier month. ``desvio`` lies
    between 0 (alike) and 1, and is null where the month or all earlier ones have no value.
    Rows without a month belong to none and are left out; repeated rows count each time.
    """
    fields = _compared(export)
    rows = export.select(F.trunc(month_of, "month").cast("date").alias("mes"), *[f.name for f in fields]).where("mes IS NOT NULL")
    # One row for each column and month, whatever the size of the export.
    totals = F.broadcast(_month_totals(rows, [f.name for f in fields]))
    numbers = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    texts = [f.name for f in fields if f.name not in numbers]
    kinds = [change(rows, columns, totals) for change, columns in ((_text_changes, texts), (_number_changes, numbers)) if columns]
    return totals.join(reduce(DataFrame.unionByName, kinds), ["coluna", "mes"], "left").select(
        F.lit(table).alias("tabela"), "coluna", "mes", "linhas", "nulas",
        F.coalesce("novas", F.lit(0)).cast("long").alias("linhas_novas"), F.when(F.col("desvio") > 1, 1.0).otherwise(F.col("desvio")).alias("desvio"))
