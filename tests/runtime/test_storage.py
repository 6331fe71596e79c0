from contextvars import Context
from pathlib import Path
from unittest.mock import Mock

import pytest

from tabflow.runtime import storage
from tabflow.runtime.session import run_concurrently
from tests.support import values


def mock_session(master: str, conf: dict[str, str]) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_tables_and_checkpoints_use_configured_directory():
    session = mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    unscoped_context = Context()
    assert unscoped_context.run(storage.scratch_folder, session, "test").startswith(
        "hdfs:///shared/"
    )
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_temp_directory_fallback_requires_local_mode():
    assert Path(storage.shared_folder(mock_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(mock_session("yarn", {}))


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = storage.materialize(spark.range(2))
    with storage.scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, storage.materialize, [spark.range(3)])
        files = scoped_df.inputFiles()
        assert all(storage.exists(spark, file) for file in files)
    assert not any(storage.exists(spark, file) for file in files)
    assert values(unscoped_df, "id", "id") == [0, 1]


def test_publish_replaces_output_and_keeps_backup(spark, tmp_path):
    for n_rows in (1, 2):
        storage.publish(spark, f"{tmp_path}/out", spark.range(n_rows).write.parquet)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2
    assert list(tmp_path.glob("_out.previous-*/*.parquet"))


def test_failed_write_preserves_previous_output(spark, tmp_path):
    def fail_mid_write(path: str) -> None:
        Path(path.removeprefix("file:")).mkdir()
        raise OSError("disk full")

    storage.publish(spark, f"{tmp_path}/out", spark.range(2).write.parquet)
    with pytest.raises(OSError, match="disk full"):
        storage.publish(spark, f"{tmp_path}/out", fail_mid_write)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


def test_publish_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        storage.publish(spark, str(tmp_path), spark.range(1).write.parquet)
