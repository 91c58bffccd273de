"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from flawmill.sources.files import join_path, hadoop_path

_scoped_folder: ContextVar[str] = ContextVar("enclosing_folder")


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that ends with the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir or _local_folder(sc.master))
    return (
        join_path(checkpoint_dir, sc.applicationId)
        if checkpoint_dir
        else sc.getCheckpointDir()
    )


def app_scoped_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory. Its contents are deleted when the application exits."""
    folder = join_path(shared_folder(spark), f"{name}-{uuid.uuid4().hex}")
    fs, jvm_path = hadoop_path(spark, folder)
    fs.mkdirs(jvm_path)
    fs.deleteOnExit(jvm_path)
    return join_path(folder, name)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path scoped to the enclosing :func:`short_lived_scratch` block, or else to the application."""
    scope_dir = _scoped_folder.get(None)
    return (
        join_path(scope_dir, f"{name}-{uuid.uuid4().hex}")
        if scope_dir
        else app_scoped_folder(spark, name)
    )


def scratch_database(spark: SparkSession) -> str:
    """Create a database in the session catalog, located in a scratch directory, and return its name."""
    name = f"flawmill_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_folder(spark, 'database')}'")
    return name


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope the block's scratch data to a new directory that is deleted on exit."""
    folder = join_path(
        _scoped_folder.get(None) or shared_folder(spark), f"batch-{uuid.uuid4().hex}"
    )
    fs, jvm_path = hadoop_path(spark, folder)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        fs.delete(jvm_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame so that multiple consumers can reuse it without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet, so it is computed once and consumers benefit from column pruning."""
    spark = df.sparkSession
    folder = scratch_folder(spark, "rows")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="flawmill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
