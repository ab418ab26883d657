"""Spark session configuration and shared storage for intermediate results."""

import atexit
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from tempfile import TemporaryDirectory
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from heftbook.sources.folders import Folder, TemporaryFolder

# These settings do not affect results. Streaming jobs apply them unless the session already sets them.
JOB_SETTINGS = {
    # Faster to read and write than the default encoding, and lets timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use a shuffled hash join to avoid sorting when one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

SESSION_SETTINGS = {
    **JOB_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Delete unreferenced checkpoints so they do not accumulate in a long-lived session.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A streaming job runs the same few hundred generated classes in every micro-batch. They are compiled
    # only once if they fit in the codegen cache and the stream shares the session's class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SCRATCH_DIR_KEY = "heftbook.scratch.dir"
_settings_lock = RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the library's Spark session. Master and resources come from `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName("heftbook")
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, defaulting to one per core in local mode."""
    key = "spark.sql.shuffle.partitions"
    if is_local(spark) and spark.conf.get(key, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(key))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may go without that setting. It gets a temporary folder that ends with the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_dir = TemporaryDirectory(prefix="heftbook-", ignore_cleanup_errors=True)
        atexit.register(temp_dir.cleanup)
        folder = temp_dir.name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a folder under the shared folder. When used as a context manager, it is deleted on exit."""
    return TemporaryFolder(
        Folder(
            spark, spark.conf.get(_SCRATCH_DIR_KEY, None) or get_shared_folder(spark)
        ),
        purpose,
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss.

    The upstream shuffle files are never read again, so Spark is configured to clean them up immediately.
    """
    get_shared_folder(df.sparkSession)
    with default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        cleanup_enabled_df = df.select("*")
    return cleanup_enabled_df.checkpoint()


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect checkpoints and scratch folders to a dedicated folder that is deleted on exit."""
    sc = spark.sparkContext
    shared_folder = get_shared_folder(spark)
    with create_scratch_folder(spark, "run") as path:
        spark.conf.set(_SCRATCH_DIR_KEY, path)
        sc.setCheckpointDir(path)
        try:
            yield
        finally:
            spark.conf.unset(_SCRATCH_DIR_KEY)
            sc.setCheckpointDir(shared_folder)


@contextmanager
def staged(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Stage `df` as Parquet and yield it as a DataFrame bound to `spark`. The files are deleted on exit."""
    with create_scratch_folder(spark, "staged") as path:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, holding a lock to serialize threads that share the session."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` like `session_settings`, but without overriding keys that are already set."""
    with _settings_lock:
        missing_settings = {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        }
        with session_settings(spark, missing_settings):
            yield


@contextmanager
def job_settings(spark: SparkSession) -> Iterator[None]:
    """Apply `JOB_SETTINGS` like `default_settings`, but without the lock, which the job's caller may already hold."""
    missing_keys = [key for key in JOB_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in missing_keys:
            spark.conf.set(key, JOB_SETTINGS[key])
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all to finish, then return their results or raise."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
