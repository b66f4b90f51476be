"""Test where intermediate tables are written and that defaults do not override explicit session settings."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pitwall.session import (
    CHECKPOINT_DIR_CONF,
    apply_defaults,
    materialize,
    new_scratch_path,
    temporary_defaults,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(5), "numbers").inputFiles()
    assert files and all(
        f"{spark.conf.get(CHECKPOINT_DIR_CONF)}/numbers-" in path for path in files
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(conf={"spark.master": "yarn"})
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        new_scratch_path(cluster_session, "numbers")
    cluster_session.conf[CHECKPOINT_DIR_CONF] = "hdfs:///shared/"
    assert new_scratch_path(cluster_session, "numbers").startswith(
        "hdfs:///shared/numbers-"
    )


def test_local_session_without_checkpoint_dir_reuses_one_temp_dir():
    local_session = SimpleNamespace(conf={"spark.master": "local[2]"})
    first, second = (Path(new_scratch_path(local_session, "numbers")) for _ in range(2))
    assert first != second and first.parent == second.parent and first.parent.is_dir()


def test_temporary_defaults_respect_session_settings_and_are_unset_on_exit(spark):
    with temporary_defaults(
        spark, {"spark.sql.shuffle.partitions": "3", "pitwall.example": "on"}
    ):
        assert [
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get("pitwall.example"),
        ] == ["8", "on"]
    assert spark.conf.get("pitwall.example", None) is None


def test_apply_defaults_keeps_broadcast_joins_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    apply_defaults(session)
    assert (
        session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
    )
