"""Removing lines that many documents repeat.

What has been seen is kept as sorted runs of line hashes, as in a log-structured merge tree.
Documents are taken in batches from the largest key down. Each batch leaves out the lines that
the runs already settle (an anti-join), and adds the rest as a run of its own; when a level
has ``fan`` runs they are merged into one of the next level. Since later batches only hold
smaller keys, the document that keeps a line is known from the line's first run on.

Everything is DataFrame work: no Python runs on the executors. A line that a third of all
documents share is one row for each task and run, because counts are combined before they
are shuffled; where such a line meets its documents again, adaptive execution splits the join.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.words import BLANKS, lower_ascii
from adtrail.session import checkpoint_dir, reliable_checkpoint

KEY = ["key_a", "key_b"]


@dataclass(frozen=True)
class LineParams:
    shortest: int = 20  # characters of a line's key below which it always stays
    documents: int = 3  # documents that must hold a line before it is removed
    batches: int = 4
    fan: int = 2  # runs of a level that are merged into one


def line_key(line: Column) -> Column:
    """A line without blanks at its ends, lower-cased from A to Z."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


class LineRuns:
    """Runs of (key_a, key_b, docs, keeper) in levels, each sorted by key, in one folder."""

    def __init__(self, spark: SparkSession, folder: str, params: LineParams):
        self.spark, self.folder, self.params = spark, folder, params
        self.levels: list[list[str]] = []

    def settled(self) -> DataFrame | None:
        """Keys that enough documents are known to hold."""
        merged = self.merged()
        return None if merged is None else merged.where(F.col("docs") >= self.params.documents)

    def merged(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return self._merge(runs) if runs else None

    def _merge(self, runs: list[str]) -> DataFrame:
        return self.spark.read.parquet(*runs).groupBy(*KEY).agg(
            F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def add(self, batch: DataFrame) -> None:
        """Add a batch's (key_a, key_b, docs, keeper), but for the keys that are settled."""
        settled = self.settled()
        if settled is not None:
            batch = batch.join(settled.select(*KEY), KEY, "left_anti")
        self._put(batch, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-{uuid.uuid4().hex}"
        run.sortWithinPartitions(*KEY).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.params.fan:
            full, self.levels[level] = self.levels[level], []
            self._put(self._merge(full), level + 1)


def drop_repeated_lines(docs: DataFrame, key: str, text: str, params: LineParams = LineParams()) -> DataFrame:
    """``docs`` with columns kept_text, n_lines and n_dropped.

    Lines end at \\n. A line whose key has at least ``shortest`` characters and occurs in at
    least ``documents`` documents is dropped everywhere but in the document with the largest
    key, which keeps all its copies. A null or empty text is one empty line, which stays. Rows
    without a key take no part and keep their lines; an exactly repeated row is one document.
    """
    spark = docs.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_doc"), F.xxhash64(whole).alias("_text"), F.posexplode(F.split(whole, "\n")).alias("_at", "_line"))
    lines = lines.withColumn("_line", line_key(F.col("_line"))).where(F.char_length("_line") >= params.shortest)
    # Two hashes make 128 bits: too many for different lines to meet by chance.
    lines = reliable_checkpoint(lines.select(
        "_doc", "_text", "_at", F.xxhash64("_line").alias("key_a"), F.xxhash64(F.lit(1), "_line").alias("key_b")))

    runs = LineRuns(spark, f"{checkpoint_dir(spark)}/lines-{uuid.uuid4().hex}", params)
    held = lines.select("_doc", *KEY).distinct().groupBy("_doc", *KEY).agg(F.lit(1).alias("docs"))
    shares = [i / params.batches for i in range(1, params.batches)]
    bounds = lines.agg(F.percentile_approx("_doc", shares)).first()[0] or []
    upper = None
    for lower in [*sorted(set(bounds), reverse=True), None]:
        batch = held
        if upper is not None:
            batch = batch.where(F.col("_doc") <= F.lit(upper))
        if lower is not None:
            batch = batch.where(F.col("_doc") > F.lit(lower))
        runs.add(batch.groupBy(*KEY).agg(F.count(F.lit(1)).alias("docs"), F.max("_doc").alias("keeper")))
        upper = lower

    # Written first, so that the join has a shuffle of its own, which Spark can split for a line
    # that very many documents hold.
    settled = reliable_checkpoint(runs.settled())
    dropped = (lines.join(settled, KEY).where(F.col("_doc") != F.col("keeper"))
               .groupBy("_doc", "_text").agg(F.array_sort(F.collect_set("_at")).alias("_gone")))
    # The side with line numbers is the small one: hashing it spares sorting all texts.
    found = docs.withColumns({"_whole": F.xxhash64(whole)}).join(
        dropped.hint("shuffle_hash"), (F.col(key) == F.col("_doc")) & (F.col("_whole") == F.col("_text")), "left")
    found = found.withColumns({"_lines": F.split(whole, "\n"),
                               "_gone": F.coalesce("_gone", F.array().cast("array<int>"))})
    return found.withColumns({
        "kept_text": F.when(F.size("_gone") == 0, whole).otherwise(F.array_join(_without("_lines", "_gone"), "\n")),
        "n_lines": F.size("_lines").cast("long"),
        "n_dropped": F.size("_gone").cast("long"),
    }).drop("_whole", "_doc", "_text", "_lines", "_gone")


def _without(items: str, gone: str) -> Column:
    """An array without the items at the given sorted positions: the stretches between them."""
    def stretch(i: Column) -> Column:
        start = F.when(i == 0, F.lit(0)).otherwise(F.get(gone, i - 1) + 1)
        end = F.coalesce(F.get(gone, i), F.size(items))
        return F.slice(items, start + 1, end - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), stretch))
