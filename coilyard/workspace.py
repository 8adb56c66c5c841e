"""The shared workspace folder for checkpoints, materialized tables and outputs without an explicit path."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

_setup_lock = threading.Lock()
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_intermediate_folders: ContextVar[list[str]] = ContextVar("helper_folders")


def is_local_mode(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*])?", spark.sparkContext.master))


def get_workspace_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    with _setup_lock:
        root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not root:
            if not is_local_mode(spark):
                raise ValueError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            root = tempfile.mkdtemp(prefix="coilyard-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_job_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared workspace."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_workspace_root(spark)}/run-{uuid.uuid4().hex}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared workspace, so that it survives executor loss."""
    get_workspace_root(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but through Parquet, which allows column pruning and gives Catalyst the actual size.

    Iterative jobs need this: a checkpoint retains the size estimate, whose digit count multiplies with each join pass.
    """
    path = resolve_job_folder(frame.sparkSession)
    frame.write.parquet(path)
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _materialized_folders[table] = path
    _intermediate_folders.get([]).append(path)
    return table


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it materialized, even on failure."""
    intermediate_paths, context = [], copy_context()
    context.run(_intermediate_folders.set, intermediate_paths)
    try:
        return materialize(context.run(build))
    finally:
        for path in intermediate_paths:
            _delete_workspace_folder(spark, path)


def release(table: DataFrame) -> None:
    """Delete the folder that ``materialize`` created for a table in this run. The table must not be read afterwards."""
    _delete_workspace_folder(table.sparkSession, _materialized_folders.pop(table))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder path in the shared workspace, and delete the folder on exit."""
    path = resolve_job_folder(spark)
    try:
        yield path
    finally:
        _delete_workspace_folder(spark, path)


def _delete_workspace_folder(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def rematerialize(previous: DataFrame, frame: DataFrame) -> DataFrame:
    """Materialize the next iteration's state and release the previous one."""
    table = materialize(frame)
    release(previous)
    return table


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``frame`` and release it on exit."""
    table = materialize(frame)
    try:
        yield table
    finally:
        release(table)


@contextmanager
def persisted(frame: DataFrame | RDD) -> Iterator[DataFrame | RDD]:
    """Persist ``frame`` and unpersist it on exit. Partitions on a lost executor are recomputed."""
    try:
        yield frame.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        frame.unpersist()


def map_concurrently(
    spark: SparkSession,
    func: Callable,
    items: Iterable,
    max_workers: int = CONCURRENT_JOBS,
) -> list:
    """Apply ``func`` to every item, submitting their Spark jobs concurrently to keep the cluster fully utilized."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
