"""Spark session settings and the shared work folder of a run."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the package relies on.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state on disk, written in changes, so it can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let Spark delete checkpoint files once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "racelake", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution (runtime join choice, partition coalescing,
    skew splitting) and UTC time. On a cluster leave master unset."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    A local session (master local[...]) that names none gets a private folder, so
    checkpoints and written tables always have a home. On a cluster the setting is
    required: a folder on the driver's disk would be invisible to the executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        folder = tempfile.mkdtemp(prefix="racelake-checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's tables and checkpoints, under the shared folder."""
    return f"{checkpoint_folder(spark)}/racelake/{purpose}-{uuid.uuid4().hex}"


# For rows that take far more memory in a task than in the shuffle: what one task reads at
# most, as long as the shuffle has enough partitions.
SMALL_TASKS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8MB",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Runs what is inside with other settings of the session."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def listing_in_few_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Lists folders of many files with a few tasks for each core. Spark's own choice is a
    task for every folder or file, which takes far longer to start than to run."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    return session_settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(tasks)})


def temporary_table(spark: SparkSession, rows: DataFrame, name: str, small_tasks: bool = False) -> DataFrame:
    """rows written once to a fresh folder of the shared storage and read back.

    Cuts the lineage (a lost executor costs a re-read, not a recomputation) and lets
    several readers share one computation. The folder goes when the application ends.
    With small_tasks, more tasks of less memory each compute the rows.
    """
    with session_settings(spark, SMALL_TASKS if small_tasks else {}):
        return _stored(spark, rows, name)[0]


def step_tables(spark: SparkSession, name: str, kept: int = 2) -> Callable[[DataFrame], DataFrame]:
    """Like temporary_table, for the steps of one iterative job: as soon as a step is
    stored, the table of `kept` steps before is removed."""
    folders = []

    def store(rows: DataFrame) -> DataFrame:
        table, folder = _stored(spark, rows, name)
        folders.append(folder)
        if len(folders) > kept:
            folder = folders.pop(0)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        return table

    return store


def _stored(spark: SparkSession, rows: DataFrame, name: str) -> tuple[DataFrame, Any]:
    folder = new_work_folder(spark, name)
    rows.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder), path


_applications_with_package: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Sends this package to the executors, once per application. Operators that run
    Python in tasks need it there, and a session may have started without it."""
    if spark.sparkContext.applicationId not in _applications_with_package:
        _applications_with_package.add(spark.sparkContext.applicationId)
        folder = tempfile.mkdtemp(prefix="racelake-package-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
        package = Path(__file__).resolve().parent
        spark.sparkContext.addPyFile(shutil.make_archive(f"{folder}/{package.name}", "zip", package.parent, package.name))
