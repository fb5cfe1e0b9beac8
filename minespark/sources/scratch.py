"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from minespark.session import is_single_machine
from minespark.sources.filesystem import resolve_hadoop_path
from minespark.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch folders of the open scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only single-machine sessions may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_single_machine(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="minespark-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch folder and register it with any active scope."""
    app_id = spark.sparkContext.applicationId
    folder = f"{get_shared_folder(spark).rstrip('/')}/minespark-{app_id}/{label}-{uuid4().hex}"
    scope = _active_scope.get()
    if scope is not None:
        scope.append(folder)
    return folder


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to a scratch table.

    The written table survives executor loss, and Spark uses its actual size rather than an estimate
    when deciding whether to broadcast it.
    """
    return write_table(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Track the scratch folders created inside the block and delete only those on exit."""
    scratch_folders: list[str] = []
    token = _active_scope.set(scratch_folders)
    try:
        yield scratch_folders
    finally:
        _active_scope.reset(token)
        for folder in scratch_folders:
            fs, hadoop_path = resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its scratch folders on return, except those its result still reads from."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark) as scratch_folders:
            result = job(spark, *args, **kwargs)
            input_segments = {
                segment for file in result.inputFiles() for segment in file.split("/")
            }
            retained_folders = [
                folder
                for folder in scratch_folders
                if folder.rpartition("/")[2] in input_segments
            ]
            scratch_folders[:] = [
                folder for folder in scratch_folders if folder not in retained_folders
            ]
        if (outer_scope := _active_scope.get()) is not None:
            outer_scope.extend(retained_folders)
        return result

    return wrapper
