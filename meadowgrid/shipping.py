"""Distribute the library to executors for stages that run Python code."""

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from meadowgrid.folders import ManagedDirectory
from meadowgrid.workspace import new_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source and distribute it to executors via shared storage, once per application."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(files("meadowgrid"), "meadowgrid"):
                archive.writestr(name, source)
        staging_dir = ManagedDirectory(spark, new_folder(spark, "library").path)
        zip_path = staging_dir / f"{staging_dir.path.rpartition('/')[2]}.zip"
        zip_path.write_bytes(zip_buffer.getvalue())
        staging_dir.remove_on_exit()
        spark.sparkContext.addPyFile(zip_path.address())
        _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(package: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
