"""Utilities for distributing this package and small models to the executors' Python workers."""

import threading
import uuid
import weakref
import zipfile
from pathlib import Path
from typing import TypeVar

from pyspark import Broadcast, SparkContext, SparkFiles
from pyspark.sql import SparkSession

Value = TypeVar("Value")

_PACKAGE_DIR = Path(__file__).resolve().parent
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, unless it was already deployed as an archive."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_path = Path(
            SparkFiles.getRootDirectory(),
            "outgoing",
            f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip",
        )
        zip_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(zip_path, "w") as zip_file:
            for source_path in _PACKAGE_DIR.rglob("*.py"):
                zip_file.write(
                    source_path, source_path.relative_to(_PACKAGE_DIR.parent)
                )
        sc.addPyFile(str(zip_path))
        _shipped_contexts.add(sc)


def broadcast_value(spark: SparkSession, value: Value) -> "Broadcast[Value]":
    """Ship the package and broadcast a value of bounded size, such as a small model, to the executors."""
    ship_library(spark)
    return spark.sparkContext.broadcast(value)
