"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are materialized there as Parquet. This truncates lineage, tolerates executor
loss and gives each result a known size.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from meadowgrid.folders import Folder, ManagedDirectory
from meadowgrid.session import is_local

_scoped_folders: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "written_in_scope", default=None
)


def new_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique directory path that is accessible to all executors."""
    return _get_shared_folder(spark) / f"meadowgrid-{purpose}-{uuid.uuid4().hex}"


def _get_shared_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meadowgrid-"))
    return Folder(spark, sc.getCheckpointDir())


@dataclass(frozen=True)
class MaterializedRows:
    """A DataFrame backed by a dedicated directory, so its size on disk can be measured."""

    rows: DataFrame
    folder: Folder


@dataclass(frozen=True)
class Intermediate(MaterializedRows):
    """An intermediate result written to scratch storage by this process."""

    folder: ManagedDirectory


def write_intermediate(rows: DataFrame) -> Intermediate:
    """Write ``rows`` to Parquet, retained until the enclosing scope ends or, without one, the application exits."""
    spark = rows.sparkSession
    folder = ManagedDirectory(spark, new_folder(spark, "intermediate").path)
    rows.write.parquet(folder.path)
    scope = _scoped_folders.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return Intermediate(spark.read.schema(rows.schema).parquet(folder.path), folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to avoid recomputing a result that is read several times or used in a loop."""
    return write_intermediate(rows).rows


@contextmanager
def intermediate_scope() -> Iterator[None]:
    """On exit, delete the intermediate results written inside the block."""
    folders: list[ManagedDirectory] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def keeps_only_result[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to eagerly materialize its result and delete its intermediate results."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_context = copy_context()
        with intermediate_scope():
            return outer_context.run(materialize, compute(*args, **kwargs))

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block, e.g. when writing to multiple sinks."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
