"""Join operators that stay balanced when keys are NULL or hot.

Broadcasts are only requested for sides whose size is bounded by construction (the
calendar, per-partition offsets, a handful of report rows). Everything whose size grows
with the data is left to adaptive execution, which broadcasts at runtime only when the
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise keeps a
shuffle join, splitting skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_nullable_key(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    spread_by: str,
) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` where many left keys may be NULL.

    A NULL key never matches, but a plain shuffle join still hashes every NULL-key row to
    the same reducer. Here the join key is the pair (key is NULL, key or ``spread_by``):
    NULL-key rows are spread by the unique column ``spread_by`` and can never match,
    since the right side's pair always starts with false.
    """
    lk_null, lk_val, rk_null, rk_val = "_jk_null", "_jk_val", "_jk_rnull", "_jk_rval"
    l2 = left.withColumn(lk_null, F.col(left_key).isNull()).withColumn(
        lk_val, F.coalesce(F.col(left_key), F.col(spread_by).cast("string"))
    )
    r2 = right.where(F.col(right_key).isNotNull()).withColumn(rk_null, F.lit(False)).withColumn(
        rk_val, F.col(right_key)
    )
    cond = (F.col(lk_null) == F.col(rk_null)) & (F.col(lk_val) == F.col(rk_val))
    joined = l2.join(r2, cond, "left")
    return joined.drop(lk_null, lk_val, rk_null, rk_val)


def exists_flag(df: DataFrame, keys_df: DataFrame, df_key: str, other_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: does ``df_key`` occur among ``keys_df[other_key]``? NULL never matches.

    The other side is reduced to distinct keys first (a partial aggregation), so a key
    repeated many times there neither multiplies rows nor skews the join.
    """
    distinct_keys = (
        keys_df.where(F.col(other_key).isNotNull())
        .groupBy(F.col(other_key).alias("_exists_key"))
        .agg(F.lit(True).alias(flag))
    )
    joined = df.join(distinct_keys, F.col(df_key) == F.col("_exists_key"), "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop("_exists_key")


def lookup_recode(df: DataFrame, dim: DataFrame, on: str, attribute: str, mapping: dict, out: str) -> DataFrame:
    """Look up ``attribute`` in ``dim`` by ``on`` and recode it with ``mapping``; unmapped values become NULL."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    sub = dim.select(F.col(on).alias("_lk_key"), F.try_element_at(lookup, F.col(attribute)).alias(out))
    return df.join(sub, F.col(on) == F.col("_lk_key"), "left").drop("_lk_key")


def align_groups(a: DataFrame, b: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Put two grouped results side by side on the union of their keys (full outer join)."""
    return a.join(b, key if isinstance(key, list) else [key], "full")
