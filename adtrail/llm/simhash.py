"""Near-copies of documents by SimHash, linked with a binary trie.

A document's fingerprint has 64 bits, each the majority vote of that bit over the XXH64
hashes of its word shingles, so texts that share most shingles differ in few bits. Documents
are linked when their fingerprints differ in at most ``distance`` bits, and chains of links
form groups.

Links are found by joining a binary trie of the distinct fingerprints with itself: pairs of
nodes are followed downward together, the bits in which they differ add up, and a pair is
dropped once it has more than ``distance`` of them. The trie is read in ``distance`` + 1 turns of
the bits. Two linked fingerprints agree on all bits of at least one of as many equal blocks, so
each turn starts below its leading block, at pairs of equal nodes, and the nodes of that level
are spread over the cluster. A node with very many fingerprints is dealt out in portions that
meet pairwise, each pair in a task of bounded size.

Tasks return no pairs but, for every fingerprint, the least one it is connected with in the
task: at most one link for each row read, however dense a group is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.links import connect
from adtrail.operators.graph import star_components
from adtrail.session import reliable_checkpoint

BITS = 64
SEED = 42
VOTES = 1 << 16  # hashes counted at a time
PORTION = 1 << 15  # fingerprints of a trie node in one portion
FRONTIER = 1 << 18  # pairs of nodes or fingerprints compared at a time
SMALL = 256  # pairs of fingerprints below which two nodes are compared outright


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle + 1)
    slices = map(slice, starts[:count].tolist(), ends[-count:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, slices), repeat(SEED)), np.uint64, count)
    votes = np.zeros(BITS, np.int64)
    for i in range(0, count, VOTES):
        bits = np.unpackbits(hashes[i:i + VOTES].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > count).tobytes(), "big", signed=True)


def simhash(text: Column, shingle: int) -> Column:
    """Column with the fingerprint of each whole text, as a long.

    Words are runs of anything but ASCII white space, lower-cased from A to Z; a text with
    fewer words than a shingle is one shingle. Null texts have no words.
    """

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), shingle) for x in texts], pa.int64())

    return prints(text)


def _blocks(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each of distance + 1 blocks, from the highest bit."""
    bounds = [round(i * BITS / (distance + 1)) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def join_trie(prints: np.ndarray, groups: np.ndarray, depths: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions, in batches, whose group is equal and whose ``prints`` differ in at
    most ``distance`` bits. ``prints`` is sorted within each group, and groups stand together;
    the highest ``depths`` bits are equal throughout a group.
    """
    bounds = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]]))
    start, stop = bounds[:-1], bounds[1:]
    crowded = stop - start > 1
    start, stop = start[crowded], stop[crowded]
    stack = [(start, stop, start, stop, np.zeros(len(start), np.int64), depths[start])]
    while stack:
        a0, a1, b0, b1, spent, level = stack.pop()
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            stack.append(tuple(x[half:] for x in (a0, a1, b0, b1, spent, level)))
            stack.append(tuple(x[:half] for x in (a0, a1, b0, b1, spent, level)))
            continue
        small = ((a1 - a0) * (b1 - b0) <= SMALL) | (level == BITS)
        if small.any():
            yield from _compare(prints, *(x[small] for x in (a0, a1, b0, b1)), distance)
        a0, a1, b0, b1, spent, level = (x[~small] for x in (a0, a1, b0, b1, spent, level))
        if not len(a0):
            continue
        bit = np.uint64(1) << (BITS - 1 - level).astype(np.uint64)
        a_cut, b_cut = _cut(prints, a0, a1, bit), _cut(prints, b0, b1, bit)
        same = a0 == b0
        children = [
            (a0, a_cut, b0, b_cut, spent, level + 1),
            (a_cut, a1, b_cut, b1, spent, level + 1),
            (a0, a_cut, b_cut, b1, spent + 1, level + 1),
            (a_cut[~same], a1[~same], b0[~same], b_cut[~same], spent[~same] + 1, level[~same] + 1),
        ]
        pairs = tuple(map(np.concatenate, zip(*children)))
        alive = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= distance)
        stack.append(tuple(x[alive] for x in pairs))


def _cut(prints: np.ndarray, start: np.ndarray, stop: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Where the fingerprints of each node turn from having the bit clear to having it set."""
    low, high = start.copy(), stop.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        set_ = (prints[np.minimum(middle, len(prints) - 1)] & bit) != 0
        high = np.where(open_ & set_, middle, high)
        low = np.where(open_ & ~set_, middle + 1, low)
    return low


def _compare(prints: np.ndarray, a0: np.ndarray, a1: np.ndarray, b0: np.ndarray, b1: np.ndarray,
             distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare every fingerprint of each first node with every one of the second."""
    sizes = (a1 - a0) * (b1 - b0)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + FRONTIER, "right")))
        part = slice(first, last)
        pair = np.repeat(np.arange(first, last), sizes[part])
        inner = np.arange(len(pair)) - np.repeat(ends[part] - sizes[part] - (ends[first] - sizes[first]), sizes[part])
        width = (b1 - b0)[pair]
        a, b = a0[pair] + inner // width, b0[pair] + inner % width
        near = (a != b) & (np.bitwise_count(prints[a] ^ prints[b]) <= distance)
        yield a[near], b[near]
        first = last


def _task_links(batches: Iterable[pa.RecordBatch], distance: int, widths: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Links of fingerprints that come sorted by task; whole tasks are joined together."""
    held: list[pa.Table] = []
    rows = 0

    def links(table: pa.Table) -> pa.RecordBatch:
        turned, task = table["turned"].to_numpy().view(np.uint64), table["task"].to_numpy()
        order = np.lexsort((turned, task))
        roots = np.arange(len(order))
        for a, b in join_trie(turned[order], task[order], widths[table["turn"].to_numpy()[order]], distance):
            connect(roots, a, b)
        node = table["node"].to_numpy()[order]
        least = np.full(len(node), np.iinfo(np.int64).max)
        np.minimum.at(least, roots, node)
        linked = node != least[roots]
        return pa.record_batch({"node": node[linked], "least": least[roots][linked]})

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        rows += batch.num_rows
        if rows >= 4 * PORTION:
            table = pa.concat_tables(held)
            task = table["task"].to_numpy()
            whole = int(np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1]]))[-1])
            if whole:
                yield links(table.slice(0, whole))
            held, rows = [table.slice(whole)], len(table) - whole
    if rows:
        yield links(pa.concat_tables(held))


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (node, least) between rows (node, print) whose prints differ in at most
    ``distance`` bits. Prints must be distinct; connected rows are connected by the links."""
    blocks = _blocks(distance)
    width = max(w for _, w in blocks)
    turns = prints.select("node", F.explode(F.array(*[
        F.struct(F.lit(i).alias("turn"),
                 (F.shiftleft("print", first).bitwiseOR(F.shiftrightunsigned("print", BITS - first))
                  if first else F.col("print")).alias("turned"))
        for i, (first, _) in enumerate(blocks)])).alias("_t")).select("node", "_t.*")
    block = F.element_at(F.array(*[F.shiftrightunsigned("turned", BITS - w) for _, w in blocks]), F.col("turn") + 1)
    turns = turns.withColumn("start", F.col("turn") * (1 << width) + block)
    # One row for each node of a turn's first level: at most (distance + 1) * 2 ** width, whatever the input.
    portions = turns.groupBy("start").agg(F.ceil(F.count(F.lit(1)) / PORTION).alias("portions"))
    dealt = turns.join(F.broadcast(portions), "start").withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("portions")))
    dealt = dealt.select("node", "turn", "turned", "start", "own", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("portions") - 1)).alias("other"))
    task = F.xxhash64("start", F.least("own", "other"), F.greatest("own", "other"))
    dealt = dealt.select("node", "turn", "turned", task.alias("task"))
    widths = np.array([w for _, w in blocks])
    return (dealt.repartition("task").sortWithinPartitions("task")
            .mapInArrow(lambda batches: _task_links(batches, distance, widths), "node long, least long"))


def near_copies(fingerprints: DataFrame, key: str, print_: str, distance: int) -> DataFrame:
    """(key, fingerprint, component_id) for every row: ``component_id`` is the least key that
    is reachable over links, the row's own included.

    Equal fingerprints are joined first, so copies are compared once however many there are.
    Keys must be integers; rows with a null key have component null.
    """
    rows = reliable_checkpoint(fingerprints.select(F.col(key).cast("long").alias(key), print_))
    distinct = rows.groupBy(print_).agg(F.min(key).alias("node")).where(F.col("node").isNotNull())
    distinct = reliable_checkpoint(distinct.select("node", F.col(print_).alias("print")))
    components = star_components(link_fingerprints(distinct, distance), "node", "least")
    components = distinct.join(components, "node", "left").select(
        F.col("print").alias("_print"), F.coalesce("component", "node").alias("component_id"))
    return (rows.join(components, F.col(print_) == F.col("_print"), "left")
            .select(key, print_, F.when(F.col(key).isNotNull(), F.col("component_id")).alias("component_id")))
