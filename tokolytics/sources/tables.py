"""Written tables: Parquet folders that are written once, and the names under which readers find them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    """Parquet tables under ``root`` (shared storage on a cluster).

    Every store writes into a folder of its own under ``root``, named for the Spark
    application and a fresh id, so a run never replaces or removes what an earlier
    run wrote; retention of old runs is left to the owner of ``root``.  Reading back
    gives a plan that starts at the files, which cuts the lineage of whatever built
    the table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        """``schema``: catalog schema in which the current version of every table is published."""
        self.spark = spark
        self.schema = schema
        run = f"{spark.sparkContext.applicationId}-{uuid.uuid4().hex[:12]}"
        self.root = f"{root.rstrip('/')}/{run}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              max_files: int | None = None) -> DataFrame:
        """Write table ``name`` (new to this store) and return it as read back.

        ``max_files`` bounds the file count for small results (marts, dimensions)
        without a full shuffle.
        """
        out = df.coalesce(max_files) if max_files else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self.publish(name)
        return self.read(name)

    def publish(self, name: str) -> None:
        """Let the table's name stand for this version, once it is written whole.

        The name is a view on the version's folder, so replacing it switches all later
        readers at once, and queries that still read the version before go on.
        """
        if self.schema:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.schema}`")
            self.spark.sql(f"CREATE OR REPLACE VIEW `{self.schema}`.`{name}` AS SELECT * FROM parquet.`{self.path(name)}`")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
