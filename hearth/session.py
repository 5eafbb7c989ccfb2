"""Session settings and the shared working folder used by the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock time, adaptive execution with runtime
# broadcast decisions and skew splitting, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splits hot keys in chained joins too, at the price of another shuffle where there are any.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition sizing for a job reading ``input_bytes`` on ``total_cores`` executor cores.

    Shuffles start with enough partitions that each holds about ``target_partition_bytes``
    of the input (never fewer than two per core); adaptive execution then
    coalesces small stages and splits skewed partitions, so the same settings serve the
    small reports and the wide joins of one run. File splits are sized alike. At 100 TB on
    4,000 cores this gives about 410,000 initial shuffle partitions,
    of which projection and filtering usually leave a fraction.
    """
    wanted = -(-input_bytes // target_partition_bytes)
    partitions = int(max(wanted, 2 * total_cores))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def build_session(
    master: str | None = None, app_name: str = "hearth", conf: dict[str, str] | None = None, **extra: str
) -> SparkSession:
    """Create (or get) a session with the recommended settings, overridden by ``conf`` and by
    keywords (``spark__sql__shuffle__partitions="64"`` names ``spark.sql.shuffle.partitions``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **(conf or {}), **{k.replace("__", "."): v for k, v in extra.items()}}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Meanwhile each query's shuffle files go when it ends, for jobs of many writes. They would
    otherwise stay until Spark's driver happens to collect its garbage, and add up."""
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and result tables below it, so the folder must be visible to
    every executor (HDFS, object store, shared volume).
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/hearth/{job}-{uuid.uuid4().hex[:12]}"
