"""Reading document tables, stable hold-out folds and bounded training samples."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
MOST_BYTES = 1 << 20


def limit_batches(spark: SparkSession) -> None:
    """Have Spark hand Python at most 1 MB of rows at a time, unless the session says less.

    Texts take several times their size while a worker handles them, and the default of 64 MB
    can fill an executor's memory when documents are long. Arrow also keeps what its largest batches took
    for as long as the worker lives, idle or not.
    """
    if int(re.match(r"\d*", spark.conf.get(BATCH_BYTES))[0] or 0) > MOST_BYTES:
        spark.conf.set(BATCH_BYTES, str(MOST_BYTES))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the folder's tables; batches for Python are limited from then on."""
    limit_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """A stable fold number: crc32 of the key's decimal text, modulo ``folds``."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def class_sample(labelled: DataFrame, docs: DataFrame, key: str, label: str, text: str,
                 per_class: int) -> tuple[list[tuple], dict]:
    """Up to ``per_class`` whole texts of each class, and how many rows each class has.

    ``labelled`` holds (key, label) rows; null labels are left out. Rows are taken, and
    returned, in the order of a hash of their key, so that a sample doesn't depend on
    partitioning and its first rows are as mixed as the rest. A large class is first thinned out by
    the same hash to about twice the rows needed. Only keys are ranked; texts are read for the
    chosen rows alone. The result, at most ``per_class`` rows a class, comes to the driver to fit a model.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.col(key)), 1)
    known = labelled.where(F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).alias("_label"), draw.alias("_draw"))
    counts = known.groupBy("_label").agg(F.count(F.lit(1)).alias("_size"))
    sizes = dict(counts.collect())
    enough = F.lit(float(1 << 63)) * (2 * per_class + 100) / F.col("_size")
    # One row a class, as in ``sizes``; without the broadcast, all keys of a large class would meet in one task.
    thinned = known.join(F.broadcast(counts), "_label").where(F.col("_draw") <= enough)
    place = F.row_number().over(Window.partitionBy("_label").orderBy("_draw", "_key"))
    picked = thinned.withColumn("_place", place).where(F.col("_place") <= per_class)
    # At most per_class keys a class, so this side always fits a broadcast.
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(
        F.broadcast(picked.select("_key", "_label", "_place")), "_key")
    taken = sorted(rows.collect(), key=lambda r: (str(r["_label"]), r["_place"]))
    return [(r["_text"] or "", r["_label"]) for r in taken], sizes
