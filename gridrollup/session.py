"""Session settings and the shared working folder.

Every job assumes UTC: bucket boundaries (``date_trunc``) and month keys are
computed in the session time zone, so :func:`configure` pins it.  Jobs that
must cut lineage or stage files use :func:`work_dir`, which lives under the
cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet INT96 timestamps carry no usable min/max statistics; micros do,
    # so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A message object naming a field twice is still one JSON object; like
    # common JSON readers, the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on (UTC, micros, AQE)."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "gridrollup",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    On a cluster leave ``master`` unset so spark-submit decides.  Local runs
    get a private checkpoint folder when none is configured.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in _SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a folder already registered with
    ``setCheckpointDir`` is used.  Failing both, a local session (tests,
    laptops) gets a private folder; on a cluster an absent setting is an
    error, because a machine-local folder is invisible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    registered = sc.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridrollup-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job run, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/gridrollup/{purpose}-{uuid.uuid4().hex[:12]}"
