"""Distribute this package so that Python workers on any cluster can import it."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from starline.sources.files import Folder
from starline.sources.scratch import new_location

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = "starline-modules.zip"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package's modules to all current and future executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        folder = Folder(spark, new_location(spark, "modules"))
        folder.create(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(folder / _ARCHIVE_NAME)
        _shipped_contexts.add(spark.sparkContext)
