"""Spark session settings and the shared working folder.

Analyses never depend on session settings; these helpers are for the command
line, scheduled jobs and tests.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the analyses: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and splits skewed join
# partitions (one hot track or customer) into several tasks.
# Streaming totals keep their state in RocksDB, which spills to local disk
# and snapshots to the checkpoint, instead of executor heap.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Target size of one shuffle partition of a fact-level stage.
PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(input_bytes: int, total_cores: int, shuffle_fraction: float = 0.25) -> dict[str, str]:
    """Settings for a store of ``input_bytes`` on ``total_cores`` executor cores.

    ``shuffle_fraction`` is the share of the input a wide stage moves after
    column pruning (the line fact keeps a few narrow columns).  The initial
    shuffle width gives such a stage partitions of about
    :data:`PARTITION_BYTES` and at least two waves of tasks; adaptive execution then coalesces the
    small shuffles of aggregated results to the same advisory size, so one
    setting suits both.  Scans read splits of the same size.
    """
    shuffled = int(input_bytes * shuffle_fraction)
    width = max(2 * int(total_cores), -(-shuffled // PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    }


def build_session(
    app: str = "cadenza", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``.

    Intermediate tables, streaming checkpoints and staged results go there, so
    every executor can reach them and they survive the loss of one.  Only a
    local-mode session without the setting gets a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        checkpoint = spark.sparkContext.getCheckpointDir()
        configured = checkpoint or None
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder all executors share"
        )
    folder = tempfile.mkdtemp(prefix="cadenza-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under :func:`shared_dir` for one run."""
    import uuid

    return f"{shared_dir(spark)}/cadenza/{purpose}-{uuid.uuid4().hex}"


def save_shared(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, computed once and kept as Parquet under :func:`shared_dir`.

    Later steps read it with column pruning and pushed-down filters, and a
    lost executor costs only a new read.
    """
    spark = df.sparkSession
    folder = fresh_dir(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


__all__ = [
    "PARTITION_BYTES",
    "RECOMMENDED_CONF",
    "build_session",
    "cluster_conf",
    "fresh_dir",
    "save_shared",
    "shared_dir",
]

