"""Atomic publishing of versioned output.

Each write goes to a new directory and, once complete, is recorded as the next entry in a commit log. Readers use the
latest entry, so a rerun atomically replaces the previous output and a failed run has no visible effect. A version hint
points to the end of the log, so finding the current output never requires listing the history. Nothing is deleted
here: the storage owner is responsible for expiring superseded versions.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tallyworks.scratch import new_scratch_path
from tallyworks.session import map_concurrently
from tallyworks.sources.filesystem import FileSystemPath

logger = logging.getLogger(__name__)

_LOG_ENTRY_TEMPLATE = "_log/{:010d}.json"
_VERSION_HINT_PATH = "_log/last"


class Version(NamedTuple):
    """A committed write: its version number, kind (``full`` snapshot or incremental ``changes``) and directory."""

    number: int
    kind: str
    path: str


def live_versions(spark: SparkSession, output_dir: str) -> list[Version]:
    """Return the latest full snapshot in ``output_dir`` and all later incremental versions, newest first."""
    _, versions = _read_last_log_entry(FileSystemPath(spark, output_dir))
    return [
        Version(number, kind, f"{output_dir}/{dir_name}")
        for number, kind, dir_name in versions
    ]


def get_current_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the directory of the latest committed version."""
    versions = live_versions(spark, output_dir)
    if not versions:
        raise FileNotFoundError(f"Nothing has been published in {output_dir}")
    return versions[0].path


@contextmanager
def publishing(
    spark: SparkSession,
    output_dir: str | None,
    number: int | None = None,
    kind: str = "full",
) -> Iterator[str]:
    """Yield a new version directory and commit it if the block exits without an error.

    The version number defaults to the next in sequence. Without ``output_dir``, output goes to scratch space.
    Raises ``FileExistsError`` if a concurrent writer commits first.
    """
    output_dir = output_dir or new_scratch_path(spark, "output")
    output_root = FileSystemPath(spark, output_dir)
    commit_id, versions = _read_last_log_entry(output_root)
    if number is None:
        number = versions[0][0] + 1 if versions else 1
    dir_name = f"v{number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
    yield f"{output_dir}/{dir_name}"
    retained_versions = [] if kind == "full" else versions
    output_root.create_marker(
        _LOG_ENTRY_TEMPLATE.format(commit_id + 1),
        json.dumps([(number, kind, dir_name), *retained_versions]),
    )
    output_root.write_note(_VERSION_HINT_PATH, str(commit_id + 1))
    logger.info("Published %s/%s", output_dir, dir_name)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back, so that downstream steps do not recompute it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_json(rows: DataFrame, path: str) -> None:
    """Write JSON Lines files to a new directory, including null fields."""
    rows.write.options(
        ignoreNullFields=False, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).json(path)


def publish_json(
    spark: SparkSession, output_dir: str | None, sections: Mapping[str, DataFrame]
) -> str:
    """Publish a report with one JSON Lines subdirectory per section, and return the version directory."""
    with publishing(spark, output_dir) as version_dir:
        map_concurrently(
            spark,
            lambda name: write_json(sections[name], f"{version_dir}/{name}"),
            sections,
        )
    return version_dir


def _read_last_log_entry(folder: FileSystemPath) -> tuple[int, list]:
    """Return the latest commit ID and its live versions. A stale or partially written hint only adds lookups."""
    commit_id = 0
    with suppress(Py4JJavaError, ValueError):
        commit_id = (
            int(folder.read_note(_VERSION_HINT_PATH))
            if folder.has(_VERSION_HINT_PATH)
            else 0
        )
    while folder.has(_LOG_ENTRY_TEMPLATE.format(commit_id + 1)):
        commit_id += 1
    return commit_id, (
        json.loads(folder.read_note(_LOG_ENTRY_TEMPLATE.format(commit_id)))
        if commit_id
        else []
    )
