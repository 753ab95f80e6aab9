"""Sessionisation that stays balanced when one key holds a large share of the rows.

A plain ``lag`` over ``PARTITION BY key ORDER BY ts`` puts every row of a key in one
task. Here rows are first split into (key, time bucket) partitions: the gap to the
previous row is computed inside each bucket, and only each bucket's first row looks
back, through a small per-(key, bucket) table, to the last row of the key's previous
non-empty bucket. Session numbers are a two-level running count: inside the bucket,
plus the session starts of all earlier buckets of the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, key: str, ts: str, gap_minutes: float, tiebreak: str,
               bucket: str = "1 day", session_col: str = "session_no") -> DataFrame:
    """Add ``session_col``: 1, 2, ... per key, a new session starting at the key's first
    row and whenever the time since the previous row exceeds ``gap_minutes``.

    ``tiebreak`` orders rows with equal ``ts`` (equal times never open a session).
    A NULL key is grouped like any other key value.
    """
    gap_us = int(round(gap_minutes * 60_000_000))
    b = "_sess_bucket"
    rows = df.withColumn(b, F.date_trunc("day" if bucket == "1 day" else "hour", F.col(ts)))
    in_bucket = Window.partitionBy(key, b).orderBy(F.col(ts), F.col(tiebreak))
    rows = rows.withColumn("_prev_ts", F.lag(ts).over(in_bucket))

    per_bucket = rows.groupBy(key, b).agg(F.max(ts).alias("_bucket_last"))
    by_bucket = Window.partitionBy(key).orderBy(b)
    per_bucket = per_bucket.withColumn("_prev_bucket_last", F.lag("_bucket_last").over(by_bucket)).select(
        key, b, "_prev_bucket_last"
    )
    rows = _join_on(rows, per_bucket, [key, b])
    prev = F.coalesce(F.col("_prev_ts"), F.col("_prev_bucket_last"))
    starts = prev.isNull() | (F.timestamp_diff("MICROSECOND", prev, F.col(ts)) > F.lit(gap_us))
    rows = rows.withColumn("_start", starts.cast("long"))

    local_no = F.sum("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_local_no", local_no)
    starts_per_bucket = rows.groupBy(key, b).agg(F.sum("_start").alias("_bucket_starts"))
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts_per_bucket.withColumn(
        "_starts_before", F.coalesce(F.sum("_bucket_starts").over(earlier), F.lit(0))
    ).select(key, b, "_starts_before")
    out = _join_on(rows, offsets, [key, b]).withColumn(
        session_col, (F.col("_starts_before") + F.col("_local_no")).cast("long")
    )
    return out.drop(b, "_prev_ts", "_prev_bucket_last", "_start", "_local_no", "_starts_before")


def _join_on(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` with NULL-safe equality, keeping the left side's key columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])
