"""Storage utilities for the cluster's shared file system.

Intermediate tables are stored under ``spark.checkpoint.dir``, so they survive executor loss. Outputs are
staged next to their destination and renamed into place, so readers never see partial results.
"""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import RDD, SparkContext
from pyspark.sql import DataFrame, SparkSession

from tabflow.runtime.session import run_concurrently

_PACKAGE = Path(__file__).resolve().parents[1]

_lock = threading.RLock()
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_shipped_to: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tabflow-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, under the active :func:`scratch_scope` if there is one."""
    parent = (
        _scratch_scope.get()
        or f"{shared_folder(spark)}/tabflow-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store scratch tables created inside the block in a temporary directory that is deleted on exit.

    DataFrames backed by those tables become unreadable, so write results before the block exits.
    """
    scope_dir = scratch_folder(spark, "scope")
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        delete_owned_folder(spark, scope_dir)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table, by default in the shared directory, and read it back.

    Like a checkpoint, this truncates the lineage and survives executor loss. It also gives the
    optimizer accurate size statistics and enables column pruning in later scans.
    """
    path = path or scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)


def delete_checkpoint(rdd: RDD) -> None:
    """Delete an RDD's checkpoint files. Call this only once nothing depends on them."""
    if rdd.isCheckpointed():
        delete_owned_folder(rdd.context, rdd.getCheckpointFile())


def delete_owned_folder(spark: SparkSession | SparkContext, folder: str) -> None:
    """Recursively delete a directory that the caller created during this run."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, including the scheme Spark would use to open it."""
    return _resolve_hadoop_path(spark, location)[1].toUri().toASCIIString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def publish(
    spark: SparkSession, output_dir: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` with a staging path, then replace ``output_dir`` with the staged output.

    A failed write leaves the previous output in place. A successful write moves it to the hidden
    sibling ``_<name>.previous-<id>``, so the caller's data is never deleted. The swap is not atomic:
    the directory is missing between the two renames. Raises ``FileExistsError`` if the directory is
    neither empty nor a previous output.
    """
    output_dir = output_dir.rstrip("/")
    if not exists(spark, f"{output_dir}/_SUCCESS"):
        for name in list_folder(spark, output_dir):
            if not name.startswith(("part-", "_", ".")):
                raise FileExistsError(
                    f"{output_dir} holds {name}, which is not part of an earlier output"
                )

    fs, target = _resolve_hadoop_path(spark, output_dir)
    hidden_prefix = f"{target.getParent().toString()}/_{target.getName()}"
    attempt_id = uuid.uuid4().hex[:12]
    write_fn(f"{hidden_prefix}.staged-{attempt_id}")
    if fs.exists(target):
        _rename(spark, output_dir, f"{hidden_prefix}.previous-{attempt_id}")
    _rename(spark, f"{hidden_prefix}.staged-{attempt_id}", output_dir)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executors, whether or not it is installed there."""
    sc = spark.sparkContext
    with _lock:
        # A package imported from an archive was already distributed through --py-files.
        if sc.applicationId in _shipped_to or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        fs, path = _resolve_hadoop_path(
            spark, f"{shared_folder(spark)}/tabflow-{uuid.uuid4().hex}.zip"
        )
        stream = fs.create(path, False)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(path.toString())
        _shipped_to.add(sc.applicationId)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _resolve_hadoop_path(spark, source)
    if not fs.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession | SparkContext, location: str):
    """Return the Hadoop ``FileSystem`` and qualified ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)
