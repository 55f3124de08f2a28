"""Session helpers: scratch locations under the cluster's checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Rows of the feed that one task sorts at most, about; larger inputs get more tasks instead of larger ones.
TASK_ROWS = 500_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the session names.

    The cluster names it in ``spark.checkpoint.dir``; only when the session has
    none (a local run or a test) is a private folder created and registered.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="beatbook-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/beatbook/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one landed Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str | None = None):
    """The Parquet table at ``path``, or None if there is none; other read errors are raised.

    With a ``schema``, no job has to look for it in the files.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def spread(df: DataFrame, parts: int, key: str) -> DataFrame:
    """Deal the rows out by ``key``, to ``parts`` tasks if that is more than the session's shuffles have."""
    return df.repartition(*([parts] if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []), key)
