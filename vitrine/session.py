"""Session settings and the shared work folder.

Jobs that write (tables, manifests, stream checkpoints) put their files under
the folder the cluster names in ``spark.checkpoint.dir``; on a cluster that is
shared storage visible to every executor, so lost executors or a restarted
driver find the files again.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "vitrine", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``shuffle_partitions`` sizes the shuffles; adaptive execution then
    coalesces small partitions and splits skewed ones at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared work folder: the session's checkpoint directory.

    It is the context's checkpoint directory, set from ``spark.checkpoint.dir``
    if need be. Only a local-mode session without one gets a fresh folder of
    its own, since there every task runs on this machine; a cluster session
    without a shared folder is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not _is_local(spark):
                raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
            folder = tempfile.mkdtemp(prefix="vitrine-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the work folder."""
    return f"{work_dir(spark)}/vitrine-runs/{label}-{uuid.uuid4().hex[:12]}"
