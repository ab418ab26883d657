from pathlib import Path
from unittest.mock import Mock

import pytest

from heftbook.session import (
    default_settings,
    materialize,
    run_concurrently,
    get_shared_folder,
    staged,
)


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))

    df = materialize(spark.range(5))

    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert df.count() == 5


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark, spark.range(5)) as df:
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert df.count() == 5
        assert all(path.is_relative_to(get_shared_folder(spark)) for path in files)

    assert not any(path.exists() for path in files)


def test_default_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"

    with default_settings(spark, {configured_key: "3", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")

    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []

    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )

    assert results == [3]
