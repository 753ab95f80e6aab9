"""Near-copies of embeddings, found by an epsilon grid order join.

Vectors of length one with a cosine of at least c lie at most epsilon = sqrt(2 - 2c) apart, and
no further apart along any axes. Vectors are therefore sorted by the cells, epsilon wide, of a
grid over their leading principal axes. The sorted sequence is cut into intervals; pairs of
intervals are split into ever shorter ones, leaving out those whose boxes in the grid are
more than epsilon apart. What remains is compared exactly, in double precision.

The upper levels of that recursion are joins of small tables of boxes, the lower ones run in
tasks that each compare two long intervals of bounded size. Each such pair is sent its vectors
once, so the longer the intervals, the less is sent. A task returns one row for each linked
vector (how many links, and the least vector it is connected with), never pairs. Exact copies
are joined beforehand and count as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.links import connect
from adtrail.operators.graph import star_components
from adtrail.session import reliable_checkpoint

AXES = 6  # leading principal axes of the grid
PIECE = 2048  # vectors that a task puts in one row while it cuts up its part of the sequence
INTERVAL_BYTES = 8 << 20  # vectors of an interval, which is made of neighbouring pieces
LEAF = 256  # vectors of the shortest intervals, which are compared outright
FAN = 16  # shorter intervals that one of the next level holds
SLACK = 1e-6  # added to epsilon for rounding
CONTENT = "size int, low array<double>, high array<double>, nodes binary, weights binary, vectors binary, cells binary"


def _usable(vector: str) -> Column:
    """Not null, and with finite numbers that aren't all zero."""
    return (F.col(vector).isNotNull()
            & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(math.inf)))
            & F.exists(vector, lambda x: x != 0))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, positions and unit vectors of the rows of each vector length."""
    column = batch.column("vector")
    ends = column.offsets.to_numpy()
    sizes = np.diff(ends)
    flat = column.values.to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield int(size), rows, _unit(flat[ends[rows][:, None] + np.arange(size)])


def _principal_axes(copies: DataFrame) -> dict[int, np.ndarray]:
    """Leading axes of the vectors of each length, from the second moments of all of them."""
    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, unit in _by_size(batch):
                sums[size] = sums.get(size, 0) + unit.T @ unit
        for size, total in sums.items():
            i, j = np.triu_indices(size)
            yield pa.record_batch({"size": np.full(len(i), size, np.int32), "i": i.astype(np.int32),
                                   "j": j.astype(np.int32), "value": total[i, j]})

    totals = copies.select("vector").mapInArrow(moments, "size int, i int, j int, value double")
    axes: dict[int, np.ndarray] = {}
    # One number for each pair of components.
    for size, i, j, value in totals.groupBy("size", "i", "j").agg(F.sum("value")).collect():
        axes.setdefault(size, np.zeros((size, size)))[[i, j], [j, i]] = value
    return {size: np.linalg.eigh(total)[1][:, ::-1][:, :AXES] for size, total in axes.items()}


def _pieces(copies: DataFrame, axes: dict[int, np.ndarray], epsilon: float) -> DataFrame:
    """Rows of up to PIECE vectors in grid order, with their boxes. ``start`` counts the
    vectors of the same length that the same task has put in earlier rows."""
    @F.arrow_udf("array<long>")
    def cell(vectors: pa.Array) -> pa.Array:
        cells = np.empty(len(vectors), object)
        for size, rows, unit in _by_size(pa.record_batch({"vector": vectors})):
            found = np.floor(unit @ axes[size] / epsilon).astype(np.int64)
            for row, values in zip(rows, found, strict=True):
                cells[row] = values
        return pa.array(cells, pa.list_(pa.int64()))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held: dict[int, list] = {}
        done: dict[int, int] = {}

        def piece(size: int) -> pa.RecordBatch:
            nodes, weights, unit = map(np.concatenate, zip(*held.pop(size)))
            places = unit @ axes[size]
            start = done.get(size, 0)
            done[size] = start + len(nodes)
            row = {"part": part, "start": start, "length": len(nodes), "size": size, "low": places.min(axis=0).tolist(),
                   "high": places.max(axis=0).tolist(), "nodes": nodes.tobytes(), "weights": weights.tobytes(),
                   "vectors": unit.tobytes(), "cells": places.tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            nodes, weights = batch.column("node").to_numpy(), batch.column("weight").to_numpy()
            for size, rows, unit in _by_size(batch):
                for i in range(0, len(rows), PIECE):
                    some = rows[i:i + PIECE]
                    held.setdefault(size, []).append((nodes[some], weights[some], unit[i:i + PIECE]))
                    if sum(len(x[0]) for x in held[size]) >= PIECE:
                        yield piece(size)
        for size in list(held):
            yield piece(size)

    numbers = pa.list_(pa.float64())
    schema = pa.schema([("part", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("size", pa.int32()), ("low", numbers),
                        ("high", numbers), *[(c, pa.binary()) for c in ("nodes", "weights", "vectors", "cells")]])
    ordered = copies.withColumn("cell", cell("vector")).withColumn("length", F.size("vector"))
    ordered = ordered.repartitionByRange("length", "cell", "node").sortWithinPartitions("length", "cell", "node")
    return ordered.select("node", "weight", "vector").mapInArrow(cut, f"part long, start long, length long, {CONTENT}")


def _intervals(pieces: DataFrame) -> tuple[DataFrame, int]:
    """Neighbouring pieces joined to intervals of about INTERVAL_BYTES, each with its place in
    the whole sequence, and how many places there are."""
    counts = pieces.groupBy("size", "part").agg(F.sum("length")).collect()  # a row or two for each partition
    offsets, total = [], 0
    for size, parts in groupby(sorted(counts), key=lambda row: row[0]):
        before, length = 0, max(PIECE, INTERVAL_BYTES // (8 * size))
        for _, part, rows in parts:
            offsets.append((size, part, before, length, total))
            before += rows
        total += -(-before // length)

    def merged(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: (row["part"], row["start"]))
        whole = {"place": rows[0]["place"], "size": rows[0]["size"], "low": np.min([r["low"] for r in rows], axis=0).tolist(),
                 "high": np.max([r["high"] for r in rows], axis=0).tolist()}
        whole |= {name: b"".join(r[name] for r in rows) for name in ("nodes", "weights", "vectors", "cells")}
        return pa.Table.from_pylist([whole], schema=pa.schema([table.schema.field(name) for name in whole]))

    known = pieces.sparkSession.createDataFrame(offsets, "size int, part long, before long, interval long, first long")
    placed = pieces.join(F.broadcast(known), ["size", "part"]).withColumn(
        "place", F.col("first") + F.floor((F.col("before") + F.col("start")) / F.col("interval")))
    return placed.drop("before", "interval", "first").groupBy("place").applyInArrow(merged, f"place long, {CONTENT}"), total


def _close_pairs(intervals: DataFrame, total: int, epsilon: float) -> DataFrame:
    """Pairs (a, b) of places, a <= b, of intervals whose boxes aren't too far apart."""
    boxes = reliable_checkpoint(intervals.select("place", "size", "low", "high"))
    levels = [boxes]
    while total > 1:
        total = -(-total // FAN)
        levels.append(_parents(levels[-1]))
    pairs = levels[-1].select(F.col("place").alias("a"), F.col("place").alias("b"))
    for level in reversed(levels[:-1]):
        for side, other in (("a", "b"), ("b", "a")):
            below = F.sequence(F.col(side) * FAN, F.col(side) * FAN + FAN - 1)
            pairs = pairs.select(F.explode(below).alias(side), other)
        pairs = pairs.where("a <= b")
        first = level.select(F.col("place").alias("a"), *[F.col(c).alias(f"a_{c}") for c in ("size", "low", "high")])
        second = level.select(F.col("place").alias("b"), *[F.col(c).alias(f"b_{c}") for c in ("size", "low", "high")])
        gaps = F.transform(F.arrays_zip("a_low", "a_high", "b_low", "b_high"), lambda x: F.greatest(
            x["a_low"] - x["b_high"], x["b_low"] - x["a_high"], F.lit(0.0)))
        apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
        same = F.col("a_size").isNull() | F.col("b_size").isNull() | (F.col("a_size") == F.col("b_size"))
        pairs = reliable_checkpoint(pairs.join(first, "a").join(second, "b").where(
            same & (F.coalesce(apart, F.lit(0.0)) <= (epsilon + SLACK) ** 2)).select("a", "b"))
    return pairs


def _parents(boxes: DataFrame) -> DataFrame:
    """Boxes around FAN neighbouring boxes; without bounds where vector lengths differ, and
    around any box that has none."""
    # A box without bounds stays as a row without an axis.
    sides = boxes.select(F.floor(F.col("place") / FAN).alias("place"), "size", F.posexplode_outer(
        F.arrays_zip("low", "high")).alias("axis", "side"))
    sides = sides.groupBy("place", "axis").agg(
        F.min("side.low").alias("low"), F.max("side.high").alias("high"), F.min("size").alias("s"), F.max("size").alias("t"))
    one = F.every(F.col("axis").isNotNull()) & (F.min("s") == F.max("t"))
    sorted_ = F.array_sort(F.collect_list(F.struct("axis", "low", "high")))
    return sides.groupBy("place").agg(
        F.when(one, F.min("s")).alias("size"), F.when(one, sorted_["low"]).alias("low"), F.when(one, sorted_["high"]).alias("high"))


@dataclass
class _Comparison:
    """Two intervals of the sequence, or one with itself, and what links them."""

    vectors: np.ndarray
    cells: np.ndarray
    weights: np.ndarray
    cosine: float
    epsilon: float
    links: np.ndarray = field(init=False)
    roots: np.ndarray = field(init=False)

    def __post_init__(self):
        self.links = np.zeros(len(self.vectors), np.int64)
        self.roots = np.arange(len(self.vectors))

    def join(self, a: slice, b: slice) -> None:
        """Compare two stretches; halve them while they are long, unless they are far apart."""
        gap = np.maximum(0, np.maximum(self.cells[a].min(axis=0) - self.cells[b].max(axis=0),
                                       self.cells[b].min(axis=0) - self.cells[a].max(axis=0)))
        if gap @ gap > (self.epsilon + SLACK) ** 2:
            return
        if max(a.stop - a.start, b.stop - b.start) > LEAF:
            for i, j in ([(0, 0), (0, 1), (1, 1)] if a == b else [(0, 0), (0, 1), (1, 0), (1, 1)]):
                first, second = self._half(a, i), self._half(b, j)
                if first.start < first.stop and second.start < second.stop:
                    self.join(first, second)
            return
        near = self.vectors[a] @ self.vectors[b].T >= self.cosine
        if a == b:
            np.fill_diagonal(near, False)
        if near.any():
            self.links[a] += near @ self.weights[b]
            if a != b:
                self.links[b] += self.weights[a] @ near
            i, j = np.nonzero(near)
            connect(self.roots, i + a.start, j + b.start)

    @staticmethod
    def _half(whole: slice, which: int) -> slice:
        middle = (whole.start + whole.stop + 1) // 2
        return slice(middle, whole.stop) if which else slice(whole.start, middle)


def _compare(intervals: pa.Table, cosine: float, epsilon: float) -> pa.Table:
    """Links between the vectors of two intervals, or within the one given."""
    def content(name: str, kind: type) -> list[np.ndarray]:
        return [np.frombuffer(value.as_buffer(), kind) for value in intervals.column(name)]

    parts = content("nodes", np.int64)
    nodes, weights = np.concatenate(parts), np.concatenate(content("weights", np.int64))
    vectors, cells = (np.concatenate(content(name, np.float64)).reshape(len(nodes), -1) for name in ("vectors", "cells"))
    found = _Comparison(vectors, cells, weights, cosine, epsilon)
    first = slice(0, len(parts[0]))
    found.join(first, first if len(parts) == 1 else slice(first.stop, len(nodes)))
    linked = found.links > 0
    least = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(least, found.roots, nodes)
    return pa.table({"node": nodes[linked], "links": found.links[linked], "least": least[found.roots][linked]})


def near_vectors(table: DataFrame, key: str, vector: str, cosine: float) -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    Two rows are linked when their vectors have a cosine of at least ``cosine``. ``n_links``
    counts the other rows linked with a row, ``component_id`` is the least key reachable over
    links, its own included, and ``kept`` marks the row that has it. Vectors that are null,
    empty, all zero, or hold nulls or numbers that aren't finite have no links, nor have
    vectors of different lengths with each other. Keys must be whole numbers. Rows with a null
    key are compared with none and count for none: they have no links, component null, and are kept.
    """
    epsilon = math.sqrt(max(0.0, 2 - 2 * cosine))
    compared = F.col(key).cast("long").isNotNull() & _usable(vector)
    rows = table.select(F.col(key).cast("long").alias("key"), F.when(compared, F.col(vector)).alias("vector"))
    copies = reliable_checkpoint(rows.where(F.col("vector").isNotNull()).groupBy("vector").agg(
        F.min("key").alias("node"), F.count(F.lit(1)).alias("weight")))
    intervals, total = _intervals(reliable_checkpoint(_pieces(copies, _principal_axes(copies), epsilon)))
    intervals = reliable_checkpoint(intervals)
    pairs = _close_pairs(intervals, total, epsilon)
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("place"))
    content = intervals.select("place", "nodes", "weights", "vectors", "cells")
    linked = reliable_checkpoint(sides.join(content, "place").groupBy("a", "b").applyInArrow(
        lambda table: _compare(table, cosine, epsilon), "node long, links long, least long"))
    groups = star_components(linked, "node", "least").withColumnRenamed("node", "_node")
    counts = linked.groupBy(F.col("node").alias("_linked")).agg(F.sum("links").alias("links"))
    found = (copies.join(counts, F.col("node") == F.col("_linked"), "left").join(groups, F.col("node") == F.col("_node"), "left")
             .select(F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
                     F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "key")
    return rows.join(found, F.col("vector") == F.col("_vector"), "left").select(
        F.col("key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept"))
