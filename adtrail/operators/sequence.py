"""Numbering rows: a gap-free global id, and an occurrence number within a key.

A global ``ROW_NUMBER() OVER (ORDER BY ...)`` runs in a single task in Spark. Instead rows are
numbered within each minute of the leading time column, and the number of rows in earlier
minutes is added. That number comes from small tables: rows for each minute, added up within its
day, and rows for each day. A row's minute depends only on its own value, so numbers are the
same however often tasks are rerun.

A minute or a key with more than ``CROWDED`` rows would still be sorted in one task. Such rows
are dealt out in sorted order over many parts, stored with the part that each belongs to, and
numbered within it; the rows of the parts before are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.session import reliable_checkpoint, written_table

CROWDED = 5_000_000  # rows of a minute or key from which it is numbered in parts
_MINUTE, _DAY = "_seq_minute", "_seq_day"
_LAST = 10**15  # the minute of rows without a time, after all others
_MINUTES_A_DAY = 1440


def _asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _minute(df: DataFrame, col: str) -> Column:
    """Whole minutes since 1970 of a timestamp column."""
    epoch = F.lit("1970-01-01 00:00:00").cast(df.schema[col].dataType)
    minutes = F.floor(F.timestamp_diff("MICROSECOND", epoch, F.col(col)) / 60_000_000)
    return F.coalesce(minutes, F.lit(_LAST)).cast(T.LongType())


def _place_in_group(df: DataFrame, group: str, order: Sequence[Column], place: str, crowded: DataFrame | None,
                    spread: Sequence[Column] = ()) -> DataFrame:
    """Number each group's rows 1, 2, ... by ``order``. ``crowded`` lists the groups, as
    ``_crowded``, that are too large for one task."""
    within = Window.partitionBy(group, *spread).orderBy(*order)
    if crowded is None or crowded.isEmpty():
        return df.withColumn(place, F.row_number().over(within).cast("long"))
    # At most one row for every CROWDED rows of the table.
    crowded = F.broadcast(crowded)
    belongs = F.col(group) == F.col("_crowded")
    others = df.join(crowded, belongs, "left_anti").withColumn(place, F.row_number().over(within).cast("long"))
    # Bounds of parts are sampled, so they may differ when a plan runs again: they must be stored.
    parts = written_table(df.join(crowded, belongs, "left_semi").repartitionByRange(group, *order).withColumn(
        "_part", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    in_part = F.row_number().over(Window.partitionBy("_part", group).orderBy(*order))
    # A row for each part, and one more for each group that begins within a part.
    placed = parts.withColumn("_in_part", in_part).join(F.broadcast(earlier), [group, "_part"])
    return others.unionByName(placed.select(*df.columns, (F.col("_before") + F.col("_in_part")).alias(place)))


def _crowded_groups(df: DataFrame, group: str, rows: int | None) -> DataFrame | None:
    """The groups with more than CROWDED rows. A table of no more ``rows`` has none."""
    if rows is not None and rows <= CROWDED:
        return None
    sizes = df.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("_crowded")).agg(F.count(F.lit(1)).alias("_rows"))
    return reliable_checkpoint(sizes.where(F.col("_rows") > CROWDED).select("_crowded"))


def global_sequence(df: DataFrame, order: Sequence[str], tiebreak: Sequence[str] = (), *,
                    id_col: str = "event_id", rows: int | None = None) -> DataFrame:
    """Prepend ``id_col`` numbering all rows 1..n in ascending ``order`` (NULLs last), whose
    first column is a timestamp.

    ``tiebreak`` columns order rows tied on ``order`` so the numbering is reproducible;
    rows tied on everything are interchangeable copies. If the table is known to have at most
    ``rows`` rows, and these are few, crowded minutes aren't looked for.
    """
    timed = df.withColumn(_MINUTE, _minute(df, order[0]))
    local = _place_in_group(timed, _MINUTE, _asc_nulls_last([*order, *tiebreak]), "_local", _crowded_groups(timed, _MINUTE, rows))

    minutes = timed.groupBy(_MINUTE).agg(F.count(F.lit(1)).alias("_rows")).withColumn(
        _DAY, F.floor(F.col(_MINUTE) / _MINUTES_A_DAY))
    days = minutes.groupBy(_DAY).agg(F.sum("_rows").alias("_rows"))
    before = (Window.unboundedPreceding, -1)
    in_day = minutes.withColumn("_in_day", F.sum("_rows").over(Window.partitionBy(_DAY).orderBy(_MINUTE).rowsBetween(*before)))
    # One row for each day: few enough for one task.
    earlier = days.select(_DAY, F.sum("_rows").over(Window.orderBy(_DAY).rowsBetween(*before)).alias("_earlier"))
    offsets = in_day.join(earlier, _DAY).select(
        _MINUTE, (F.coalesce("_in_day", F.lit(0)) + F.coalesce("_earlier", F.lit(0))).alias("_offset"))
    numbered = local.join(offsets, _MINUTE).withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("long"))
    return numbered.select(id_col, *df.columns)


def occurrence_seq(df: DataFrame, key: str, order: Sequence[str], seq_col: str, spread_by: str,
                   rows: int | None = None) -> DataFrame:
    """Number each key's rows 1, 2, ... by ``order``; every row with a NULL key gets 1.

    NULL-key rows are spread over separate window partitions by the unique column
    ``spread_by`` (each is then number 1), instead of all landing in one partition. ``rows``
    is used as in ``global_sequence``.
    """
    spread = F.when(F.col(key).isNull(), F.col(spread_by))
    return _place_in_group(df, key, _asc_nulls_last(order), seq_col, _crowded_groups(df, key, rows), [spread])
