"""Intermediate tables in the folder that the driver and all executors share.

Written tables cut long lineages and survive a lost executor, which a local checkpoint does not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from landfall.session import checkpoint_dir


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, else the SQL warehouse, as the URI it was given as."""
    return (checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


class Staging:
    """Tables of one run below a fresh folder; `drop` removes a table that this run wrote."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
        self._written: dict[str, str] = {}

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write `df` as Parquet and return it as read from there."""
        path = f"{self.folder}/{name}"
        df.write.partitionBy(*partition_by).parquet(path)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that `write` made and that nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
