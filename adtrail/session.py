"""Session helpers: building a session, and the shared folders jobs write to.

Jobs never invent machine-local folders. Lineage is cut with reliable checkpoints in the
folder the cluster names in ``spark.checkpoint.dir``; tables are written under the
session's warehouse (``spark.sql.warehouse.dir``), both shared storage on a cluster.
"""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Of stored tables: order payloads take about a third less room than with Parquet's default.
COMPRESSION = "zstd"

# Settings the audit's plans rely on: adaptive execution (runtime broadcast decisions
# behind a size check, skew-join splitting, partition coalescing) and exact,
# zone-independent timestamp handling.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "adtrail", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides or adds settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder.

    The context's checkpoint folder if one is set, else ``spark.checkpoint.dir``, else a
    ``_checkpoints`` folder under the session's warehouse (shared storage as well).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    sc.setCheckpointDir(configured or f"{warehouse_dir(spark)}/_checkpoints")
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


_RUN_TABLES: list[tuple[SparkSession, str]] = []


def written_table(df: DataFrame, by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    For results that several later steps read: each call makes a table of its own, so no
    step sees rows of an earlier run, and column pruning still reaches the scan. The tables
    stay until ``drop_run_tables``. With ``by``, rows lie in a folder for each value of that column.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    (df.write.partitionBy(by) if by else df.write).parquet(path, compression=COMPRESSION)
    _RUN_TABLES.append((df.sparkSession, path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_model(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    """Save a trained model in the shared checkpoint folder and load it back, without the summary
    of its training.

    That summary holds the session. Tasks that score rows get the whole model, and a session
    can't be sent to them once it has observed a query or run a stream.
    """
    path = f"{checkpoint_dir(spark)}/models/{uuid.uuid4().hex}"
    model.save(path)
    _RUN_TABLES.append((spark, path))
    return PipelineModel.load(path)


def drop_run_tables() -> None:
    """Delete the tables and models that ``written_table`` and ``written_model`` have made in this process.

    Call it when no result of earlier jobs is read any more: results are lazy, and those
    that rest on such a table fail afterwards.
    """
    while _RUN_TABLES:
        remove_folder(*_RUN_TABLES.pop())


def file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system that ``path`` lies in (local, HDFS, object store) and the path for it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    fs, hadoop_path = file_system(spark, path)
    fs.delete(hadoop_path, True)
