"""Where jobs keep what they write: tables, staging copies and streaming state.

A cluster names a shared folder in `spark.checkpoint.dir`; jobs read it from the session and
keep their tables below it unless `spark.landfall.warehouse` names another root. Without a
checkpoint folder, the session's `spark.sql.warehouse.dir` is the shared root.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.landfall.warehouse"


def checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: the checkpoint folder, else the SQL warehouse folder."""
    path = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def warehouse_dir(spark: SparkSession) -> str:
    """Root under which load jobs write their tables."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    return configured or os.path.join(shared_dir(spark), "landfall-warehouse")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder of the warehouse for one run of job `name`."""
    return os.path.join(warehouse_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
