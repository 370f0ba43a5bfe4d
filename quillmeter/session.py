"""SparkSession builders and configuration helpers for this library's jobs.

The jobs run on any session; the CLI and the tests use the one built here.
"""

import os
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "quillmeter",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Iterative jobs checkpoint often to truncate lineage; let Spark clean up stale checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce planning and codegen overhead, which is significant for jobs with many small steps.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}

LOCAL_SETTINGS = {
    # Inputs are small in local mode, so use smaller partitions to keep all cores busy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.buffer.pageSize": "4m",
    # With a single user, streaming queries can share generated code with their parent session.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}

MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 1_000_000


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource settings come from `spark-submit`."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    return get_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
            **LOCAL_SETTINGS,
            **(settings or {}),
        }
    )


@contextmanager
def tuned(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    Overrides are visible to all threads sharing the session, so use this for performance only.
    """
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


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the PYTHONPATH of local workers, so it need not be installed.

    On a cluster, install the package or ship it with `spark-submit --py-files`.
    """
    if is_local(spark):
        env = spark.sparkContext.environment
        import_root = str(Path(__file__).parents[1])
        existing_paths = [
            path for path in env.get("PYTHONPATH", "").split(os.pathsep) if path
        ]
        env["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys([*existing_paths, import_root])
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that Spark cannot coalesce automatically.

    Uses the session's setting, capped at the number of cores in local mode.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(configured, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else configured
    )


def compute_task_count(
    spark: SparkSession, rows: int, rows_per_task: int | None = None
) -> int:
    """Return a task count that caps rows per task and, given enough `rows`, uses all cores."""
    min_tasks = min(
        rows // MIN_ROWS_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    return max(rows // (rows_per_task or MAX_ROWS_PER_TASK) + 1, min_tasks)


def bounded_task_config(spark: SparkSession, rows: int) -> AbstractContextManager:
    """Temporarily scale scan and shuffle partition counts with `rows` to keep task size bounded.

    Spark sizes tasks by compressed bytes, which underestimates rows of repetitive words and names.
    """
    num_tasks = compute_task_count(spark, rows)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.shuffle.partitions": num_tasks,
    }
    return tuned(spark, settings)


def iterative_config(spark: SparkSession, rows: int) -> AbstractContextManager:
    """Temporarily tune the session for an iterative job over approximately `rows` rows.

    The partition count is set once instead of after every stage, and iterations reuse generated
    code. Size estimates for iteration state are unreliable, so broadcasts require an explicit hint.
    """
    num_partitions = min(rows // MIN_ROWS_PER_TASK + 1, get_shuffle_partitions(spark))
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.codegen.useIdInClassName": False,
        "spark.sql.shuffle.partitions": num_partitions,
    }
    return tuned(spark, settings)
