"""Layered table storage: bronze (raw), silver (clean) and gold (modelled).

A table is never overwritten. Each write goes to a folder of its own, and a small file in the
table's ``_versions`` folder then makes it the current version, in one step. A result that was
read from an earlier version therefore stays readable; of two jobs that write the same table at
once, each gets back what it wrote, and the table is whole; a job that stops part-way leaves the
version before it.

A version lists the folders that hold its rows, one for each part. ``replace`` makes a table
of one part, ``replace_parts`` exchanges some parts and keeps the others where they are.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.session import COMPRESSION, file_system, path_exists, remove_folder, warehouse_dir

LOAD_STAMP = "_data_carregamento"
WHOLE = "all"  # name of the part of a table that has only one


def stamp_load(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Append the load time as ``_data_carregamento``: one local wall-clock time per table.

    The time is fixed when the plan is built, so every row of the table gets the same stamp.
    """
    when = at or dt.datetime.now()
    return df.withColumn(LOAD_STAMP, F.lit(when.isoformat(sep=" ")).cast("timestamp_ntz"))


class LayerStore:
    """Tables of the audit's layers under one root folder.

    The root is the session's warehouse by default; the current version of each table is then
    also a view in the catalog, such as ``silver.install``. Tables under another root are
    reached through their store alone.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_dir(spark)).rstrip("/")
        self.in_catalog = root is None
        self._written: list[tuple[str, str, str]] = []

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}.db/{table}"

    def ensure_layer(self, layer: str) -> None:
        """Create the layer's namespace if it is missing."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}.db'")

    def replace(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Make ``df`` the current version of ``layer.table`` and return it as stored."""
        return self.replace_parts({WHOLE: df}, layer, table, keep=())

    def replace_parts(self, parts: dict[str, DataFrame], layer: str, table: str,
                      keep: Iterable[str] | None = None) -> DataFrame:
        """A version with the given parts anew and the others as they are (of these only those
        in ``keep``, if it is given). Returns the whole table as stored."""
        folders = {name: uuid.uuid4().hex for name in parts}
        for name, df in parts.items():
            df.write.parquet(f"{self.path(layer, table)}/{folders[name]}", compression=COMPRESSION)
            self._written.append((layer, table, folders[name]))
        _, current = self._latest(layer, table)
        kept = {name: folder for name, folder in current.items() if keep is None or name in keep}
        self._publish(layer, table, kept | folders)
        return self._read(layer, table, (kept | folders).values())

    def replace_rows(self, fresh: DataFrame, key: str, part: str, layer: str, table: str) -> DataFrame:
        """A version in which the rows of ``fresh`` take the place of all rows with their keys.

        They go to ``part``. Of the others, only parts that hold such keys are written anew, all
        of them in one write. ``fresh`` is read several times, so it should be cheap to read.
        """
        _, folders = self._latest(layer, table)
        if not folders:
            return self.replace_parts({part: fresh}, layer, table)
        keys = fresh.select(F.col(key).alias("_replaced")).distinct()
        parts = {folder: name for name, folder in folders.items()}
        named = F.lit(None).cast("string")
        for folder, name in parts.items():
            named = F.when(F.contains(F.col("_metadata.file_path"), F.lit(f"/{table}/{folder}/")), name).otherwise(named)
        stored = self._read(layer, table, folders.values()).withColumn("_part", named)
        # One row for each part at most.
        hit = {r[0] for r in stored.join(keys, F.col(key) == F.col("_replaced"), "left_semi").select("_part").distinct().collect()}
        hit |= {part} & set(folders)
        rows = fresh.withColumn("_part", F.lit(part))
        if hit:
            left = self._read(layer, table, [folders[name] for name in hit]).withColumn("_part", named)
            rows = left.join(keys, F.col(key) == F.col("_replaced"), "left_anti").unionByName(rows)
        written = uuid.uuid4().hex
        rows.write.partitionBy("_part").parquet(f"{self.path(layer, table)}/{written}", compression=COMPRESSION)
        self._written.append((layer, table, written))
        # A part whose rows have all moved has no folder any more.
        places = {name: f"{written}/_part={name}" for name in hit | {part}}
        places = {name: place for name, place in places.items() if path_exists(self.spark, f"{self.path(layer, table)}/{place}")}
        current = {name: folder for name, folder in self._latest(layer, table)[1].items() if name not in hit}
        self._publish(layer, table, current | places)
        return self._read(layer, table, (current | places).values())

    def clear(self, layer: str, table: str) -> None:
        """A version without any part, as if the table had never been written."""
        if self.exists(layer, table):
            self._publish(layer, table, {})

    def parts(self, layer: str, table: str) -> list[str]:
        """Names of the parts of the current version; none if the table was never written."""
        return sorted(self._latest(layer, table)[1])

    def read(self, layer: str, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """The current version, or some of its parts."""
        _, folders = self._latest(layer, table)
        chosen = [folder for name, folder in sorted(folders.items()) if parts is None or name in parts]
        if not chosen:
            raise FileNotFoundError(f"{layer}.{table} has no such rows under {self.root}")
        return self._read(layer, table, chosen)

    def exists(self, layer: str, table: str) -> bool:
        return bool(self._latest(layer, table)[1])

    def drop_superseded(self) -> None:
        """Delete what this store has written and no current version holds any more. Results
        that still read it break; versions of other jobs and earlier runs are left alone."""
        still = []
        for layer, table, folder in self._written:
            if any(f.split("/")[0] == folder for f in self._latest(layer, table)[1].values()):
                still.append((layer, table, folder))
            else:
                remove_folder(self.spark, f"{self.path(layer, table)}/{folder}")
        self._written = still

    def _read(self, layer: str, table: str, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path(layer, table)}/{f}" for f in sorted(folders)])

    def _latest(self, layer: str, table: str) -> tuple[int, dict[str, str]]:
        """Number of the current version and the folder of each of its parts."""
        folder = f"{self.path(layer, table)}/_versions"
        if not path_exists(self.spark, folder):
            return 0, {}
        fs, versions = file_system(self.spark, folder)
        names = [f.getPath().getName() for f in fs.listStatus(versions)]
        # Writers that finish at the same moment may take the same number; the name decides.
        name = max((n for n in names if n.endswith(".json") and not n.startswith(".")), default=None)
        if name is None:
            return 0, {}
        jvm = self.spark.sparkContext._jvm
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(versions, name))
        try:
            return int(name.partition("-")[0]), json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, layer: str, table: str, folders: dict[str, str]) -> None:
        folder = f"{self.path(layer, table)}/_versions"
        fs, versions = file_system(self.spark, folder)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        name = uuid.uuid4().hex
        draft = path(versions, f".{name}")
        stream = fs.create(draft)
        try:
            stream.write(bytearray(json.dumps(folders).encode()))
        finally:
            stream.close()
        number = self._latest(layer, table)[0] + 1
        # The file gets its name only once it is whole.
        if not fs.rename(draft, path(versions, f"{number:09d}-{name}.json")):
            raise OSError(f"could not publish {layer}.{table} under {self.root}")
        current = self._latest(layer, table)[1]
        if self.in_catalog and current:
            self.ensure_layer(layer)
            places = ",".join(sorted(current.values()))
            source = f"{self.path(layer, table)}/" + (f"{{{places}}}" if "," in places else places)
            # Replacing a view drops it for a moment; altering it doesn't.
            for change in ("CREATE VIEW IF NOT EXISTS", "ALTER VIEW"):
                self.spark.sql(f"{change} `{layer}`.`{table}` AS SELECT * FROM parquet.`{source}`")
