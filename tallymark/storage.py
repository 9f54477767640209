"""Shared storage utilities: scratch directories, completion markers and table overwrites."""

import re
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_intermediate_tables: ContextVar[list | None] = ContextVar(
    "working_tables", default=None
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, so it resolves identically on every executor."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entry names, sorted and excluding ``.draft*`` staging entries; empty if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(".draft"))


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker or an index. New files are created atomically."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{hadoop_path.getParent()}/.draft-{uuid.uuid4().hex}"
    )
    is_new = not fs.exists(hadoop_path)
    stream = fs.create(temp_path if is_new else hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if is_new and not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by ``write_text``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, used for intermediate data.

    In local mode, fall back to Spark's temporary directory if none is set. The configuration is not modified.
    """
    folder = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach."
        )
    return (folder or SparkFiles.getRootDirectory()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/tallymark/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write the DataFrame to an intermediate table and read it back, so it is computed once and survives executor loss.

    The table is deleted when the enclosing ``working_tables`` block exits, or otherwise when the session ends.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "work")
    rows.write.parquet(path, partitionBy=partition_by)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if (tracked_tables := _intermediate_tables.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        tracked_tables.append((fs, hadoop_path))
    return spark.read.schema(rows.schema).parquet(path)


def materialize_split(rows: DataFrame, condition: str) -> tuple[str, str]:
    """Split the DataFrame into two Parquet directories in one pass: rows matching the SQL condition, and all others.

    Each partition can then be read without scanning the other. The directories are cleaned up as in ``materialize``.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "work")
    previous_setting = spark.conf.get(_MAX_CONCURRENT_WRITERS_SETTING)
    # Spark sorts a task's rows by partition column unless its number of open files stays below this limit.
    spark.conf.set(_MAX_CONCURRENT_WRITERS_SETTING, "3")
    try:
        rows.selectExpr("*", f"({condition}) IS TRUE AS meets").write.parquet(
            path, partitionBy="meets"
        )
    finally:
        spark.conf.set(_MAX_CONCURRENT_WRITERS_SETTING, previous_setting)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if (tracked_tables := _intermediate_tables.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        tracked_tables.append((fs, hadoop_path))
    partition_paths = f"{path}/meets=true", f"{path}/meets=false"
    for partition_path in partition_paths:
        fs.mkdirs(_get_fs_and_path(spark, partition_path)[1])
    return partition_paths


@contextmanager
def working_tables() -> Iterator[None]:
    """Delete the intermediate tables created in this block on exit. Results must be persisted elsewhere."""
    tracked_tables = []
    token = _intermediate_tables.set(tracked_tables)
    try:
        yield
    finally:
        _intermediate_tables.reset(token)
        for fs, hadoop_path in tracked_tables:
            fs.delete(hadoop_path, True)


def run_with_cleanup(
    spark: SparkSession, pipeline: Callable[[], DataFrame]
) -> DataFrame:
    """Run a pipeline of materialized steps and keep only the final result, as a single intermediate table.

    A step's shuffle files are not needed once its table is written, so eager shuffle cleanup is enabled. The
    pipeline then needs the disk space of its largest step rather than that of all steps combined.
    """
    outer_context = copy_context()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with working_tables():
            return outer_context.run(materialize, pipeline())
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


@contextmanager
def drafts_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden staging directory and delete it on exit, including any files left by failed tasks."""
    path = qualify_path(spark, f"{parent}/.drafts-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def new_run(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the name of the next run's subdirectory. Point the ``LATEST`` file at it only if the block succeeds."""
    run_numbers = [
        int(name[4:])
        for name in children(spark, folder)
        if re.fullmatch(r"run-[0-9]+", name)
    ]
    run_name = f"run-{max(run_numbers, default=0) + 1:04d}"
    yield run_name
    write_text(spark, f"{folder}/LATEST", f"{run_name}\n")


def latest_run(spark: SparkSession, folder: str) -> str:
    """Return the directory of the latest successful ``new_run``."""
    return f"{folder}/{read_text(spark, f'{folder}/LATEST').strip()}"


def validate_overwrite_target(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if the directory contains anything other than output from a previous Spark write."""
    unexpected_files = [
        name
        for name in children(spark, folder)
        if not name.startswith(("part-", "_SUCCESS", "_temporary"))
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{folder} is not an earlier output and will not be replaced: it holds {unexpected_files[0]}"
        )


def replace_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet table at ``<folder>/<name>`` with the DataFrame and read it back."""
    path = f"{folder}/{name}"
    validate_overwrite_target(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_catalog_table(
    rows: DataFrame, folder: str, namespace: str, name: str
) -> DataFrame:
    """Overwrite a table like ``replace_table`` and register it in the session catalog as ``<namespace>.<name>``."""
    spark = rows.sparkSession
    table_name = f"{namespace}.{name}"
    validate_overwrite_target(spark, f"{folder}/{name}")
    spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [namespace])
    rows.write.saveAsTable(
        table_name, "parquet", "overwrite", path=qualify_path(spark, f"{folder}/{name}")
    )
    return spark.table(table_name)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
