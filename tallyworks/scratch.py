"""Helpers for writing intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import threading
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import configured

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_setup_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir
            and f"{urlparse(configured_dir).path.rstrip('/')}/" in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyworks-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that downstream steps can reuse the result without recomputing it."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a large result as Parquet, which, unlike :func:`materialize`, is compact and supports pruning.

    Upstream shuffle files are not needed once the table is written, so Spark is set to clean them up immediately.
    Dictionary encoding is disabled: intermediate columns are mostly hashes, IDs and text, where it only adds overhead.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, label)
    with configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
