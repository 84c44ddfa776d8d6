"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings a job session should carry. Adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions and turns
# a sort-merge join into a broadcast join only when the measured side is small.
# Stream state (current reading per site day, line ids seen) lives in RocksDB,
# which keeps it on local disk instead of the executor heap; the provider of a
# stream cannot change once its checkpoint exists, so it is chosen up front.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "daybook") -> SparkSession:
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write durable tables and streaming checkpoints below it, so they
    survive the loss of any executor. A session without the setting is an
    error: a machine-local scratch folder is not visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path


NAMESPACE_CONF = "spark.daybook.namespace"


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs.

    The same job over the same inputs always gets the same folder, so a rerun
    or a restart finds the ledger and the outputs of the earlier run. The
    session option ``spark.daybook.namespace`` (default ``default``) keeps
    separate environments, such as a test run and production, apart.
    """
    namespace = spark.conf.get(NAMESPACE_CONF, "default")
    digest = hashlib.sha1("|".join(str(i).rstrip("/") for i in inputs).encode()).hexdigest()[:12]
    return f"{shared_dir(spark).rstrip('/')}/daybook/{namespace}/{job}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark).rstrip('/')}/daybook/lineage")
