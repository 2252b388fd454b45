"""Reading the landed tables by name from a storage root.

A root is a folder (local or any Hadoop file system) holding one Parquet
dataset per table: ``<root>/<name>.parquet``.  Reads are lazy; column pruning
and filter pushdown happen when a query selects from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "indicator_records",
    "page_files",
    "snapshot_manifests",
    "dataset_registry",
    "measure_catalog",
    "boundaries",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class Landed:
    """Lazy handles on the landed tables under one root."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def records(self) -> DataFrame:
        return self.table("indicator_records")

    @property
    def page_files(self) -> DataFrame:
        return self.table("page_files")

    @property
    def manifests(self) -> DataFrame:
        return self.table("snapshot_manifests")

    @property
    def registry(self) -> DataFrame:
        return self.table("dataset_registry")

    @property
    def catalog(self) -> DataFrame:
        return self.table("measure_catalog")

    @property
    def boundaries(self) -> DataFrame:
        return self.table("boundaries")
