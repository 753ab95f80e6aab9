"""Rows dealt out to shards by a tree of weighted hash draws.

Shards stand in racks, and racks in regions, each with a weight. A row draws a number for each
region from a hash of its key and the region's name, scaled so that a region wins in proportion
to its weight; it then draws among the racks of that region, and among the shards of that rack.
A row's shard thus depends on its key and the tree alone. A changed weight changes no draw but that of
its own subtree: rows move only into it or out of it, and a new region takes rows from all others,
while none moves between those.

Rows also get a slot, a number within their shard that leaves no gaps. They are numbered within
the partition that they were read from, so that a key shared by many rows doesn't gather in
one task.

Rows with a null key draw like any other key, so all of them go to one shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.session import written_table

Rack = dict[int, float]  # weight of each shard


@dataclass(frozen=True)
class Region:
    name: str
    racks: dict[str, Rack]

    @property
    def weight(self) -> float:
        return sum(sum(rack.values()) for rack in self.racks.values())


def build_tree(shards: int, racks: int = 2, size: int = 4) -> list[Region]:
    """Shards 0, 1, ... of equal weight in regions of ``racks`` racks of ``size`` shards. Those
    left over stand in a region of their own each, so that one more takes rows only into itself
    (until they are enough to fill a region, which is then laid out anew)."""
    whole = shards // (racks * size)
    regions = [Region(f"region-{r}", {
        f"rack-{k}": {(r * racks + k) * size + s: 1.0 for s in range(size)} for k in range(racks)}) for r in range(whole)]
    return regions + [Region(f"single-{s}", {"rack-0": {s: 1.0}}) for s in range(whole * racks * size, shards)]


def _draw(key: Column, name: str, weight: float) -> Column:
    """The time until a clock rings that rings ``weight`` times as often as others."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def _winner(key: Column, children: dict[int, tuple[str, float]]) -> Column:
    """Number of the child whose clock rings first; the lower number wins a tie."""
    weighted = {number: child for number, child in children.items() if child[1] > 0}
    if len(weighted) == 1:
        return F.lit(next(iter(weighted)))
    return F.least(*[F.struct(_draw(key, name, weight).alias("at"), F.lit(number).alias("child"))
                     for number, (name, weight) in weighted.items()])["child"]


def with_shard(df: DataFrame, key: str, tree: Sequence[Region], shard: str = "shard") -> DataFrame:
    """Add the shard that each row's key leads to. Some shard must have a weight."""
    regions = dict(enumerate(tree))
    racks: dict[int, dict[int, tuple[str, float]]] = {r: {} for r in regions}
    shards: dict[int, dict[int, tuple[str, float]]] = {}
    for r, region in regions.items():
        for name, members in region.racks.items():
            racks[r][len(shards)] = f"{region.name}/{name}", sum(members.values())
            shards[len(shards)] = {s: (f"{region.name}/{name}/{s}", weight) for s, weight in members.items()}
    out = df.withColumn("_region", _winner(F.col(key), {r: (region.name, region.weight) for r, region in regions.items()}))
    out = out.withColumn("_rack", _descend("_region", key, racks))
    return out.withColumn(shard, _descend("_rack", key, shards)).drop("_region", "_rack")


def _descend(reached: str, key: str, children: dict[int, dict[int, tuple[str, float]]]) -> Column:
    """The winner among the children of the node that a row has reached."""
    cases = [(F.col(reached) == node, _winner(F.col(key), below)) for node, below in children.items()
             if any(weight > 0 for _, weight in below.values())]
    return reduce(lambda chosen, case: chosen.when(*case), cases[1:], F.when(*cases[0]))


def with_slot(df: DataFrame, shard: str, slot: str = "slot") -> DataFrame:
    """Add a number from 0 to each row of a shard, without gaps.

    The rows are written first, each with its place in the partition that it was read from.
    Numbers are given within those partitions, and the rows of earlier ones are added.
    """
    part, place = "_part", "_place"
    placed = df.withColumn(place, F.monotonically_increasing_id())
    rows = written_table(placed.withColumn(part, F.shiftright(place, 33)))
    earlier = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(shard, part).count().select(
        shard, part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_earlier"))
    within = F.row_number().over(Window.partitionBy(shard, part).orderBy(place))
    return rows.withColumn("_within", within).join(counts, [shard, part]).select(
        *df.columns, (F.col("_earlier") + F.col("_within") - 1).alias(slot))


def write_shards(df: DataFrame, shard: str, path: str) -> None:
    """Write a folder of Parquet files for each shard."""
    df.write.partitionBy(shard).parquet(path)
