"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from histmart.runtime import coalesce_if_small
from histmart.sources.files import FileSystem

_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="histmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{_get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scoped_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, to be cleaned up by the enclosing :func:`scratch_scope`."""
    folder = new_temp_path(spark, "stage")
    _staged_in_scope.get([]).append(folder)
    return folder


def save(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet to a ``folder`` that does not exist yet, and read them back."""
    rows.write.parquet(folder)
    return coalesce_if_small(rows.sparkSession.read.schema(rows.schema).parquet(folder))


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    This truncates lineage in a way that survives executor loss, and gives downstream plans
    accurate size statistics and column pruning.
    """
    return save(rows, new_scoped_temp_path(rows.sparkSession))


def keep(rows: DataFrame) -> DataFrame:
    """Like :func:`stage`, but for a result that must outlive its scope. It should contain no personal data."""
    return save(rows, new_temp_path(rows.sparkSession, "result"))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that :func:`stage` wrote within the block."""
    staged_folders: list[str] = []
    token = _staged_in_scope.set(staged_folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in staged_folders:
            FileSystem(spark, folder).remove(folder)
