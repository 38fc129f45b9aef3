"""Scratch storage for intermediate results, on a shared file system so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from branchlens.sources.files import FileSystem

# The application's scratch folder, keyed by (application id, checkpoint folder).
_app_scratch_folders: dict[tuple[str, str], str] = {}

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("short_lived")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint folder. Data written there is kept until the application ends."""
    checkpoint_folder = get_checkpoint_folder(spark)
    cache_key = spark.sparkContext.applicationId, checkpoint_folder
    if cache_key not in _app_scratch_folders:
        _app_scratch_folders[cache_key] = FileSystem(
            spark, checkpoint_folder
        ).make_temporary_folder(checkpoint_folder)
    folder = f"{_app_scratch_folders[cache_key]}/{label}-{uuid4().hex[:12]}"
    _scoped_scratch_paths.get([]).append(folder)
    return folder


@contextmanager
def scratch_released(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block, so that loops use bounded storage."""
    folders: list[str] = []
    token = _scoped_scratch_paths.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in folders:
            FileSystem(spark, folder).remove_own_folder(folder)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's output folder: ``output`` if given, otherwise a new scratch folder for a trial run."""
    return str(output).rstrip("/") if output else new_scratch_folder(spark, "output")


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in a scratch folder and read it back.

    This truncates the lineage like a checkpoint, and also gives Spark accurate size statistics and column pruning.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, label)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
