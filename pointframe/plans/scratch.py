"""Temporary tables in the cluster's shared checkpoint directory."""

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pointframe.filesystem import HadoopFolder


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on one machine may do without the setting. It then works in the folder that
    ``POINTFRAME_SCRATCH_DIR`` names, or else inside its warehouse.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = (
            os.environ.get("POINTFRAME_SCRATCH_DIR")
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        )
    return f"{root.rstrip('/')}/pointframe-{label}-{uuid.uuid4().hex}"


def save(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write rows to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.options(**(options or {})).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize rows for reuse in a temporary table that is deleted when the application exits.

    Unlike a cache, the table survives executor loss, supports column pruning on read, and gives
    the planner accurate size statistics.
    """
    folder = HadoopFolder(rows.sparkSession, scratch_path(rows.sparkSession, label))
    saved_df = save(rows, folder.path, partition_by)
    folder.filesystem.deleteOnExit(folder.hadoop_path)
    return saved_df


@contextmanager
def working_table(
    rows: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the ``with`` block exits."""
    with working_folder(rows.sparkSession, label) as folder:
        yield save(rows, folder.path, partition_by, options)


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[HadoopFolder]:
    """Yield a shared temporary directory that is deleted when the ``with`` block exits."""
    folder = HadoopFolder(spark, scratch_path(spark, label))
    try:
        yield folder
    finally:
        folder.filesystem.delete(folder.hadoop_path, True)
