"""Scratch folders and staging tables on the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimcast.sources import files

_SCOPED_FOLDERS: ContextVar[list[str]] = ContextVar("scoped_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="claimcast-")
    if not sc.getCheckpointDir():
        # MLlib gets the folder from the SparkContext, which ignores config set after startup.
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/claimcast/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder that is deleted when its ``scratch_scope`` or the run ends."""
    folder = new_folder_path(spark, "scratch")
    files.make_scratch_folder(spark, folder)
    _SCOPED_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    created_folders: list[str] = []
    token = _SCOPED_FOLDERS.set(created_folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in created_folders:
            files.remove_scratch_folder(spark, folder)


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder and read it back.

    Unlike caching, this survives executor loss, needs no ``unpersist`` and allows column pruning
    downstream.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
