"""Test running part of a job in a cloned session with its own configuration."""

from pyspark.sql import SparkSession

from tallyworks.session import configured, rebind_to_session, clone_session
from tests.support import collect_tuples


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "13"}):
        cloned_session = clone_session(
            spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}
        )
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "13"

    tokyo_df = rebind_to_session(cloned_session, spark.range(1)).selectExpr(
        "id", "hour(timestamp_seconds(id)) AS there"
    )
    assert collect_tuples(
        rebind_to_session(spark, tokyo_df).selectExpr(
            "there", "hour(timestamp_seconds(id)) AS here"
        )
    ) == [(9, 0)]
    assert SparkSession.active().conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.sql("SHOW VIEWS IN global_temp LIKE 'moved_*'").isEmpty()


def test_cloned_session_inherits_checkpoint_dir_set_after_startup(spark, tmp_path):
    config_key = "spark.checkpoint.dir"
    checkpoint_dir = str(tmp_path)
    original_dir = spark.conf.get(config_key)
    try:
        updated_session = SparkSession.builder.config(
            config_key, checkpoint_dir
        ).getOrCreate()
        assert clone_session(updated_session, {}).conf.get(config_key) == checkpoint_dir
    finally:
        SparkSession.builder.config(config_key, original_dir).getOrCreate()
