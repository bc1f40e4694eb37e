"""Spark session settings and the shared work folder used by jobs that write.

Jobs never pick a machine-local folder on a cluster: they write under the
folder named by ``spark.checkpoint.dir``, which a cluster points at shared
storage.  Only a local-mode session without that setting gets a fresh
temporary folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Target bytes per task for scans and shuffles: large enough to keep task
# overhead low, small enough to sort and aggregate in executor memory.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Scan and shuffle sizing for a job reading about ``input_bytes``.

    Scans split files into ``partition_bytes`` pieces.  Shuffles start with
    one partition per ``partition_bytes`` of input (at least 200) so no
    reducer receives more than it can sort in memory, and adaptive execution
    merges the small ones back to about ``partition_bytes`` and splits skewed
    ones.  At 100 TB this starts near 400,000 shuffle partitions.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(
    master: str | None = None,
    app_name: str = "courselens",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
    input_bytes: int | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on.

    UTC session time keeps timestamp-without-zone columns and calendar
    fields stable; AQE re-plans joins and coalesces small shuffle output at
    run time; the web UI stays off.  ``input_bytes`` sizes scans and shuffles
    with :func:`scale_settings`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if input_bytes:
        conf.update(scale_settings(input_bytes))
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` from the session, or else the checkpoint
    folder of the SparkContext.  When neither is set and the session runs on
    this machine alone, a fresh temporary folder becomes the context's
    checkpoint folder; on a cluster the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
        return root
    if context.getCheckpointDir() is None:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="courselens-"))
    return context.getCheckpointDir()


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the work root."""
    return os.path.join(work_root(spark), "jobs", job, uuid.uuid4().hex[:12])
