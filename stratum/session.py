"""Session helpers: a tuned local session for development and the shared work folder.

On a cluster the session comes from the platform and names ``spark.checkpoint.dir``,
a folder every executor can reach. The warehouse, lineage checkpoints and streaming
progress all live below it. A private folder is created only when the setting is
absent and Spark runs in local mode, as in tests.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the warehouse jobs expect.

    Adaptive execution re-plans joins from runtime sizes (a small side becomes a
    broadcast only after it was measured) and splits skewed shuffle partitions.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("stratum")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Target bytes per scan split and per shuffle partition on a cluster.
PARTITION_BYTES = 256 * 1024 * 1024


def cluster_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Session settings sized for a run over ``input_bytes`` of feeds on ``total_cores``.

    Scan splits and shuffle partitions target about 256 MB, so each task's share of a
    shuffle fits in executor memory without spilling much, with at least two
    partitions per core. Adaptive execution merges small partitions, splits skewed
    ones, and turns a join into a broadcast only after measuring the small side.
    """
    partitions = max(2 * total_cores, -(-input_bytes // PARTITION_BYTES))
    return {
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * PARTITION_BYTES),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on an existing session."""
    for key, value in settings.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder: ``spark.checkpoint.dir`` of the session.

    When it is unset (only allowed in local mode) a private folder is created and
    registered, so that ``DataFrame.checkpoint`` and the warehouse find it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="stratum-work-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the shared work folder, e.g. ``work_dir(spark, 'warehouse')``."""
    return "/".join([shared_dir(spark), *parts])


def folder_tag(path: str) -> str:
    """A short stable tag for an input folder, to keep runs over different inputs apart."""
    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:10]


def run_clock() -> tuple[_dt.datetime, _dt.date]:
    """The load timestamp and business date of a run, fixed once on the driver.

    Every row of a run carries the same load time, and every rule that compares
    against "now" uses the same date, however long the run takes.
    """
    now = _dt.datetime.now().replace(microsecond=0)
    return now, now.date()
