"""A keyed table kept current by idempotent batch upserts (for plain Parquet storage).

Merge-on-read: batch ``n`` writes only its own rows, already reduced to one per key, to
``<path>/batches/batch=n``, so a write costs the size of the batch, not of the table.
Reading picks, per key, the surviving row over all batches. A batch folder that holds
Spark's job-commit marker is complete and a replay of that batch is skipped; a folder
left by a write that stopped part-way has no marker and is written again, so replays and
restarts neither lose nor repeat rows. Batch ids name batch contents. ``compact`` folds the batches into one base version, keeping
reads proportional to the table rather than to its history.

``keep="first"`` keeps, per key, the first row by ``order`` (ascending, NULLs last), which
is idempotent and independent of batch order; ``keep="latest"`` lets rows of a later
batch replace earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators.dedup import pick_per_key
from adtrail.session import path_exists

_BATCH = "_store_batch"


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Parquet write into ``folder`` finished (its job-commit marker exists)."""
    return path_exists(spark, f"{folder}/_SUCCESS")


class KeyedStore:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str] = (),
                 keep: str = "first", compact_every: int | None = None):
        if keep not in ("first", "latest"):
            raise ValueError("keep must be 'first' or 'latest'")
        if keep == "first" and not order:
            raise ValueError("keep='first' needs the order that picks the first row")
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.keep = keep
        self.compact_every = compact_every

    @property
    def _batches(self) -> str:
        return f"{self.path}/batches"

    @property
    def _base(self) -> str:
        return f"{self.path}/base"

    def _pick(self, rows: DataFrame) -> DataFrame:
        if self.keep == "first":
            return pick_per_key(rows, self.keys, self.order + [_BATCH])
        return pick_per_key(rows, self.keys, [_BATCH], latest=True)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Write batch ``batch_id`` (its rows reduced to one per key) unless it is already committed."""
        target = f"{self._batches}/batch={batch_id}"
        if committed(self.spark, target):
            return
        rows = batch.withColumn(_BATCH, F.lit(batch_id).cast("long"))
        self._pick(rows).write.mode("overwrite").parquet(target)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def _folded_upto(self) -> int | None:
        if not path_exists(self.spark, self._base):
            return None
        return self.spark.read.parquet(self._base).agg(F.max("upto")).first()[0]

    def _all_rows(self) -> DataFrame | None:
        upto = self._folded_upto()
        parts = []
        if upto is not None:
            parts.append(self.spark.read.parquet(self._base).where(F.col("upto") == upto).drop("upto"))
        if path_exists(self.spark, self._batches):
            batches = self.spark.read.parquet(self._batches)
            if upto is not None:
                batches = batches.where(F.col("batch") > upto)  # partition pruning skips folded batches
            parts.append(batches.drop("batch"))
        if not parts:
            return None
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return rows

    def current(self) -> DataFrame | None:
        """The table with its internal batch column, or None before the first batch."""
        rows = self._all_rows()
        return rows if rows is None or self._from_one_write() else self._pick(rows)

    def _from_one_write(self) -> bool:
        """Whether readers need one batch or base alone. It has one row for each key already."""
        upto = self._folded_upto()
        files = self.spark.read.parquet(self._batches).inputFiles() if path_exists(self.spark, self._batches) else []
        batches = {int(f.rpartition("/batch=")[2].partition("/")[0]) for f in files}
        return sum(upto is None or batch > upto for batch in batches) + (upto is not None) == 1

    def read(self) -> DataFrame | None:
        cur = self.current()
        return None if cur is None else cur.drop(_BATCH)

    def read_keys(self, keys: DataFrame) -> DataFrame | None:
        """The current rows of the given keys only: rows are filtered by a semi join before
        the per-key pick, so only those keys are shuffled and combined."""
        rows = self._all_rows()
        if rows is None:
            return None
        return self._pick(rows.join(keys.select(*self.keys).distinct(), self.keys, "left_semi")).drop(_BATCH)

    def compact(self) -> None:
        """Fold every batch written so far into a new base version ``base/upto=<last batch>``.

        Readers use the newest base and only the batches after it, so reads stay
        proportional to the table rather than to its history. Older bases and batches are
        left in place (removing them is a storage housekeeping step).
        """
        cur = self.current()
        if cur is None:
            return
        last = self.spark.read.parquet(self._batches).agg(F.max("batch")).first()[0]
        cur.write.mode("overwrite").parquet(f"{self._base}/upto={last}")


class BatchPartitions:
    """Rows appended per batch, idempotently: batch ``n`` lands in ``<path>/batch=n`` once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/batch={batch_id}"
        if not committed(self.spark, target):
            batch.write.mode("overwrite").parquet(target)

    def read(self, schema) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path).drop("batch")
