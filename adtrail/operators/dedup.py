"""One row per key, chosen by a total order, as a partial (map-side) aggregation.

``min``/``max`` of a struct is an ordinary aggregate, so Spark combines rows inside each
map task before the shuffle. A key, or a group of identical copies, holding a third of
all rows therefore reaches the reducer as one row per map task, not as one huge window
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _packed(order: Sequence[str], carry: Sequence[str], descending: bool) -> str:
    """SQL text of a struct that sorts by ``order`` (NULLs last), carrying ``carry``.

    Each ordering column becomes (is-NULL flag, value): under ``min`` the flag puts
    non-NULL values first; under ``max`` (``descending``) the inverted flag does the same
    for the greatest. Built as one expression to keep plan construction cheap.
    """
    parts = []
    for i, c in enumerate(order):
        flag = f"{_q(c)} IS NOT NULL" if descending else f"{_q(c)} IS NULL"
        parts.append(f"'_n{i}', {flag}, '_v{i}', {_q(c)}")
    parts += [f"'_c{i}', {_q(c)}" for i, c in enumerate(carry)]
    return f"named_struct({', '.join(parts)})"


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    latest: bool = False,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` ascending, NULLs last.

    With ``latest=True`` it keeps the greatest by ``order`` instead (NULLs last as well).
    Columns in ``carry`` (default: every other column) come from the chosen row. NULL keys
    form one group, as in SQL grouping. Output columns: keys, then the rest in input order.
    """
    keys = list(keys)
    order = list(order)
    carry = [c for c in (carry if carry is not None else df.columns) if c not in keys and c not in order]
    agg = "max" if latest else "min"
    picked = df.groupBy(*keys).agg(F.expr(f"{agg}({_packed(order, carry, latest)})").alias("_pick"))
    names = {k: _q(k) for k in keys}
    names.update({c: f"_pick._v{i} AS {_q(c)}" for i, c in enumerate(order)})
    names.update({c: f"_pick._c{i} AS {_q(c)}" for i, c in enumerate(carry)})
    return picked.selectExpr(*[names[c] for c in df.columns if c in names])


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the first when ordered by the remaining columns in input order.

    Ascending, NULLs last, text by code point, so the survivor is the same under any
    partitioning or row order. Rows that are exact copies collapse to one.
    """
    rest = [c for c in df.columns if c not in set(keys)]
    return pick_per_key(df, keys, rest)


def first_so_far(df: DataFrame, key: str, step: str) -> DataFrame:
    """For each step at which a key has rows: the row that ``dedup_by_key`` would keep of all that the
    key has up to then. The key's rows are reduced to one for each step first."""
    rest = [c for c in df.columns if c not in (key, step)]
    picked = df.groupBy(key, step).agg(F.expr(f"min({_packed(rest, [], False)})").alias("_pick"))
    kept = picked.withColumn("_pick", F.min("_pick").over(Window.partitionBy(key).orderBy(step)))
    return kept.selectExpr(_q(key), _q(step), *[f"_pick._v{i} AS {_q(c)}" for i, c in enumerate(rest)])


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Each key's row with the greatest ``order`` (e.g. event time, then event id)."""
    return pick_per_key(df, [key], order, latest=True, carry=carry)
