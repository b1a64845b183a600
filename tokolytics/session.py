"""Spark session defaults and the shared storage locations read from the session."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library is written for: UTC wall clock, adaptive query
# execution (runtime coalescing of small shuffles and splitting of skewed partitions).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tokolytics", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` so one shuffle partition stays well below executor memory
    (about 128-256 MB of shuffle data each).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def warehouse_dir(spark: SparkSession) -> str:
    """Where written tables live: the session's ``spark.sql.warehouse.dir``."""
    return spark.conf.get("spark.sql.warehouse.dir")


def dataset_tag(source_dir: str) -> str:
    """A stable folder name for outputs derived from one source folder."""
    norm = source_dir.rstrip("/")
    base = os.path.basename(norm) or "data"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{safe}-{digest}"


def output_root(spark: SparkSession, source_dir: str) -> str:
    """Root for tables, marts and stream state derived from ``source_dir``.

    ``spark.tokolytics.output.dir`` overrides it; otherwise it sits in the session's
    warehouse folder, which on a cluster is shared storage.
    """
    base = spark.conf.get("spark.tokolytics.output.dir", None) or warehouse_dir(spark)
    return f"{base.rstrip('/')}/tokolytics/{dataset_tag(source_dir)}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute ``df`` once for several later jobs.

    With ``spark.checkpoint.dir`` set (shared storage on a cluster) the frame is
    written there as a parquet table in a folder new to this call and read back.
    That cuts its lineage, so a lost executor never forces a rescan of the raw
    export, and unlike an RDD checkpoint the table is columnar: later jobs read
    only the columns they use and push their filters into the scan.  Without the
    setting the frame is persisted in memory and on local disk; lost blocks are then
    recomputed from lineage.
    """
    spark = df.sparkSession
    shared = checkpoint_dir(spark)
    if not shared:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    app = spark.sparkContext.applicationId
    path = f"{shared.rstrip('/')}/tokolytics-tables/{app}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_by(df: DataFrame, column: str, values: list[str], name: str = "table") -> dict[str, DataFrame]:
    """Compute ``df`` once and return its rows for each of ``values`` in ``column``, without that column.

    One job writes them all, like ``materialize``; each part is then a table of its own
    whose size Spark knows.
    """
    spark = df.sparkSession
    shared = checkpoint_dir(spark)
    rest = df.drop(column)
    if not shared:
        whole = df.persist(StorageLevel.MEMORY_AND_DISK)
        return {value: whole.where(whole[column] == value).select(*rest.columns) for value in values}
    path = f"{shared.rstrip('/')}/tokolytics-tables/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"
    df.write.partitionBy(column).parquet(path)
    found = {row[0] for row in spark.read.parquet(path).select(column).distinct().collect()}
    return {value: spark.read.schema(rest.schema).parquet(f"{path}/{column}={value}") if value in found else rest.limit(0)
            for value in values}


def source_fingerprint(spark: SparkSession, folder: str) -> str:
    """Names, sizes and modification times of the files in ``folder``, hashed.

    Listed through the Hadoop file system, so it works for any storage Spark reads.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return "missing"
    parts = sorted(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}" for st in fs.listStatus(path))
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()
