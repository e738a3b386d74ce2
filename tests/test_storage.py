"""Test output publishing, keyed tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyworks.plans import audience
from tallyworks.scratch import materialize, new_scratch_path, get_scratch_root, store
from tallyworks.sources.filesystem import FileSystemPath
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.publishing import (
    get_current_output_dir,
    publish_json,
    publishing,
    write_json,
)
from tests.support import make_df, read_published_json, collect_tuples


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value int", rows)


def test_readers_see_last_committed_output_and_existing_files_are_preserved(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileNotFoundError):
        get_current_output_dir(spark, str(tmp_path))
    first_output_dir = publish_json(
        spark, str(tmp_path), {"part": make_key_value_df(spark, ("a", 1))}
    )
    with pytest.raises(InterruptedError), publishing(
        spark, str(tmp_path)
    ) as output_dir:
        write_json(make_key_value_df(spark, ("a", 2)), f"{output_dir}/part")
        raise InterruptedError
    assert read_published_json(spark, tmp_path, "part") == [{"key": "a", "value": 1}]

    publish_json(spark, str(tmp_path), {"part": make_key_value_df(spark, ("a", None))})
    assert read_published_json(spark, tmp_path, "part") == [{"key": "a", "value": None}]
    assert Path(first_output_dir).is_dir() and (tmp_path / "notes.txt").exists()


def test_current_output_lookup_cost_is_independent_of_history_length(
    spark, tmp_path, monkeypatch
):
    calls, original_has = [], FileSystemPath.has
    monkeypatch.setattr(FileSystemPath, "names", None)
    monkeypatch.setattr(
        FileSystemPath,
        "has",
        lambda path, name: calls.append(name) or original_has(path, name),
    )
    for num_commits in (2, 40):
        for _ in range(num_commits):
            with publishing(spark, str(tmp_path)) as output_dir:
                pass
        calls.clear()
        assert (
            get_current_output_dir(spark, str(tmp_path)) == output_dir
            and len(calls) == 2
        )


@pytest.mark.parametrize("hint", ["1", ""], ids=["stale", "torn"])
def test_finds_latest_output_despite_invalid_version_hint(spark, tmp_path, hint):
    for _ in range(3):
        with publishing(spark, str(tmp_path)) as output_dir:
            pass
    FileSystemPath(spark, str(tmp_path)).write_note("_log/last", hint)
    assert get_current_output_dir(spark, str(tmp_path)) == output_dir


def test_second_concurrent_commit_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), publishing(spark, str(tmp_path)), publishing(
        spark, str(tmp_path)
    ) as committed_dir:
        pass
    assert get_current_output_dir(spark, str(tmp_path)) == committed_dir


def test_stored_table_is_read_from_files_in_checkpoint_dir(spark):
    stored_df = store(spark.range(3).repartition(2), "numbers")
    assert collect_tuples(stored_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stored_df.inputFiles()
    )


def test_user_flags_can_be_read_by_other_jobs(spark, awkward_dir, tmp_path):
    flags_df = audience.user_flags(spark, awkward_dir, output_dir=str(tmp_path))
    assert collect_tuples(
        spark.read.parquet(get_current_output_dir(spark, str(tmp_path)))
    ) == collect_tuples(flags_df)


def test_upsert_keeps_latest_value_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=3)
    expected = {}
    batches = [{"a": 1, None: 2}, {"a": None}, {}, {"b": 3, None: 4}, {"a": 5}]
    for version, (batch, num_live_versions) in enumerate(zip(batches, [1, 2, 3, 1, 2])):
        table.upsert(make_key_value_df(spark, *batch.items()), version)
        expected |= batch
        rows = table.read().collect()
        assert dict(rows) == expected and len(rows) == len(expected)
        assert len(table.live_versions()) == num_live_versions


def test_upsert_ignores_replayed_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for version, value in ((5, 1), (5, 2), (4, 3)):
        table.upsert(make_key_value_df(spark, ("a", value)), version)
    assert (table.last_version(), collect_tuples(table.read())) == (5, [("a", 1)])


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert (
        str(checkpoint_dir)
        in new_scratch_path(spark, "example")
        != new_scratch_path(spark, "example")
    )


def make_stub_session(master: str, config: dict[str, str]) -> SimpleNamespace:
    """Return a stub session whose SparkContext has no checkpoint directory set yet."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=config)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    assert (
        get_scratch_root(
            make_stub_session(master, {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session(master, {}))


def test_local_session_uses_temp_dir_until_checkpoint_dir_is_configured():
    session = make_stub_session("local[4]", {})
    assert Path(get_scratch_root(session)).is_dir() and get_scratch_root(
        session
    ) == get_scratch_root(session)
    session.conf["spark.checkpoint.dir"] = "/mnt/shared"
    assert get_scratch_root(session) == "/mnt/shared"
