"""Reporting-database sink and source over JDBC.

``export_tables`` replaces each table in the database with batched multi-row inserts
(one connection per partition, ``batchsize`` rows per round trip). ``read_table`` reads a
table back in parallel ranges of a numeric or date column, one query per partition.
Connection details (URL, user, password, driver class) are passed by the caller; no
secret is read from the environment here.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INSERT_BATCH_ROWS = 1000


def write_table(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None,
                batch_rows: int = INSERT_BATCH_ROWS, writers: int | None = None) -> None:
    """Replace ``table`` with ``df`` using batched inserts.

    ``writers`` caps the number of concurrent connections (partitions) hitting the database.
    """
    out = df if writers is None else df.coalesce(writers)
    (out.write.format("jdbc").mode("overwrite")
        .option("url", url).option("dbtable", table).option("batchsize", batch_rows)
        .option("truncate", "true").options(**(options or {})).save())


def export_tables(tables: Mapping[str, DataFrame], url: str, options: Mapping[str, str] | None = None,
                  batch_rows: int = INSERT_BATCH_ROWS) -> dict[str, int]:
    """Write several tables (name -> DataFrame); returns each table's row count as written."""
    counts = {}
    for name, df in tables.items():
        write_table(df, url, name, options, batch_rows)
        counts[name] = df.count()
    return counts


def read_table(spark: SparkSession, url: str, table: str, options: Mapping[str, str] | None = None,
               partition_column: str | None = None, partitions: int = 8) -> DataFrame:
    """Read ``table`` back; with ``partition_column`` its [min, max] range is split into
    ``partitions`` parallel range queries (bounds fetched with one small query)."""
    reader = spark.read.format("jdbc").option("url", url).options(**(options or {}))
    reader = reader.option("preferTimestampNTZ", "true")
    if partition_column is None:
        return reader.option("dbtable", table).load()
    bounds = (
        reader.option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
        .load().first()
    )
    if bounds is None or bounds["lo"] is None:
        return reader.option("dbtable", table).load()
    return (
        reader.option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(bounds["hi"]))
        .option("numPartitions", partitions)
        .load()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table, linhas) for a set of tables, one aggregate per table."""
    rows = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(name).alias("table"), "linhas")
        rows = one if rows is None else rows.unionByName(one)
    return rows
