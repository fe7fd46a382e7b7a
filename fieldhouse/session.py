"""Spark session configuration, the shared working directory and concurrent job submission."""

from __future__ import annotations

import io
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, as_completed, wait
from contextlib import contextmanager, suppress
from importlib import resources
from importlib.resources.abc import Traversable

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from fieldhouse.errors import ConfigurationError
from fieldhouse.sources.folders import Folder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These settings only affect performance and cleanup, never results.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full load runs a few hundred distinct stages; the default cache holds only 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, codegen queries the driver for every unresolved class name.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the call site of each column expression takes several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.scheduler.mode": "FAIR",
}
# The JVM does not JIT-compile methods above this size, which the wide stat tables would generate.
CODEGEN_METHOD_LIMIT_CONFIG = {"spark.sql.codegen.hugeMethodLimit": "8000"}
_TUNING_CONFIG = {
    # Documents can be hundreds of kilobytes and grow tenfold when decompressed.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    **CODEGEN_METHOD_LIMIT_CONFIG,
    # Spark rebuilds the plan description for listeners after every stage, even with the UI off.
    "spark.sql.ui.explainMode": "simple",
}
_SHUFFLE_PARTITIONS_PER_CORE = 64

_checkpoint_lock = threading.Lock()
_distribution_lock = threading.Lock()
_apps_with_package: set[str] = set()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. SQL settings passed here or to spark-submit take precedence."""
    builder = SparkSession.builder.appName("fieldhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    for name, value in _TUNING_CONFIG.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def tuned(
    spark: SparkSession, settings: Mapping[str, str] = _TUNING_CONFIG
) -> Iterator[None]:
    """Temporarily apply any SQL `settings` not already set. Defaults to `_TUNING_CONFIG`."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def materialize_in_small_partitions(rows: DataFrame) -> DataFrame:
    """Run `materialize_to_files` tuned for shuffling narrow rows that grow tenfold in task memory.

    Shuffles start with many partitions, which AQE coalesces only up to a few megabytes each.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    initial_partitions = max(
        shuffle_partitions,
        _SHUFFLE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            initial_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    with tuned(spark, settings):
        return materialize_to_files(rows)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM, sharing its memory and disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session that runs in one process may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
            if not checkpoint_dir and not is_local_mode(spark):
                raise ConfigurationError(
                    f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder on shared storage"
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="fieldhouse-")
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_files(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, for use in iterative self-joins.

    A checkpoint retains Spark's size estimate, which each self-join raises to a power until
    query planning takes hours. Reading from files resets the estimate to the actual size.
    """
    path = new_scratch_path(rows.sparkSession, "pass")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def written_for_a_while(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize_to_files`, but delete the files on exit. Use for large temporary tables."""
    folder = Folder(rows.sparkSession, new_scratch_path(rows.sparkSession, "interim"))
    try:
        rows.write.parquet(folder.uri)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)
    finally:
        folder.discard("")


def observed(observation: Observation, timeout: float = 10) -> dict:
    """Return a completed action's observed metrics, or an empty dict if unavailable.

    Metrics are missing if Spark optimised away the observed rows or the metrics event was lost.
    """
    metrics = {}

    def fetch_metrics() -> None:
        with suppress(Py4JJavaError):
            metrics.update(observation.get)

    fetch_thread = threading.Thread(target=fetch_metrics, daemon=True)
    fetch_thread.start()
    fetch_thread.join(timeout)
    return dict(metrics)


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in tasks, whether or not the executors have it installed."""
    sc = spark.sparkContext
    with _distribution_lock:
        if sc.applicationId in _apps_with_package:
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for name, module in _iter_module_files(
                resources.files(__package__), __package__
            ):
                zip_file.writestr(name, module.read_bytes())
        folder, name = (
            Folder(spark, get_shared_dir(spark)),
            f"code-{uuid.uuid4().hex[:12]}.zip",
        )
        folder.create_bytes(name, archive.getvalue())
        sc.addPyFile(folder.child(name))
        _apps_with_package.add(sc.applicationId)


def _iter_module_files(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each action's shuffle files as soon as it completes.

    Otherwise they remain until garbage collection, and disk usage accumulates across jobs.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def use_priority_pool(spark: SparkSession) -> None:
    """Assign the current `concurrent_jobs` thread to the scheduler pool for critical-path jobs.

    Under fair scheduling, its jobs get the next free cores ahead of bulk work submitted earlier.
    """
    spark.sparkContext.setLocalProperty("spark.scheduler.pool", "awaited")


@contextmanager
def concurrent_jobs(
    spark: SparkSession, width: int = 32
) -> Iterator[Callable[..., Future]]:
    """Yield `submit(function, *args)`, which runs Spark actions on up to `width` threads.

    Exiting the block waits for all of them. The first failure cancels the rest and is re-raised.
    """
    sc = spark.sparkContext
    tag = f"fieldhouse-{uuid.uuid4().hex}"
    futures: list[Future] = []

    def run_with_tag(function: Callable, *args: object) -> object:
        sc.addJobTag(tag)
        return function(*args)

    def submit(function: Callable, *args: object) -> Future:
        futures.append(
            pool.submit(inheritable_thread_target(spark)(run_with_tag), function, *args)
        )
        return futures[-1]

    with ThreadPoolExecutor(width) as pool:
        try:
            yield submit
            for future in as_completed(futures):
                future.result()
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            while running := [future for future in futures if not future.done()]:
                sc.cancelJobsWithTag(tag)
                wait(running, timeout=1)
            raise
