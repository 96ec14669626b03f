"""Intermediate results stored in the shared checkpoint folder, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rowgate.sources.folders import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folders: ContextVar[list[Location]] = ContextVar("made_in_scope")


def new_scratch_path(spark: SparkSession) -> str:
    """A path that nothing uses yet, below ``<spark.checkpoint.dir>/rowgate/<application id>``.

    A local session without the setting gets a temporary folder. A cluster must name one, because
    its machines share no local disk.
    """
    return _new_folder(spark, _scope_folders.get([]))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block.

    Folders created outside a scope are kept, because a returned DataFrame may still read them.
    """
    created_folders: list[Location] = []
    token = _scope_folders.set(created_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in created_folders:
            folder.delete()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch folder as Parquet and reading it back.

    This truncates the lineage and gives the planner an accurate size for choosing a join strategy.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession))


class LoopState:
    """Materializes a loop's state once per iteration, keeping only the latest version on disk.

    The state belongs to the scratch scope in which this object was created, so each iteration can
    open its own scope.
    """

    def __init__(self) -> None:
        self._folder: str | None = None
        self._scope = _scope_folders.get([])

    def save(self, df: DataFrame) -> DataFrame:
        """Write the next state, invalidating the DataFrame returned by the previous call."""
        previous_folder, self._folder = self._folder, _new_folder(
            df.sparkSession, self._scope
        )
        saved_df = _write_and_reload(df, self._folder)
        if previous_folder is not None:
            Location(df.sparkSession, previous_folder).delete()
        return saved_df


def _new_folder(spark: SparkSession, scope: list[Location]) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = f"file:{_temporary_root().name}"
    folder = Location(spark, root) / f"rowgate/{sc.applicationId}/{uuid4().hex}"
    scope.append(folder)
    return str(folder)


@cache
def _temporary_root() -> tempfile.TemporaryDirectory:
    """Return the temporary folder shared by this process's local sessions, deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="rowgate-", ignore_cleanup_errors=True)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
