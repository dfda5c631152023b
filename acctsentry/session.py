"""Session settings and shared storage locations.

Jobs that write tables, models or streaming checkpoints take their base
location from the session's ``spark.checkpoint.dir`` (the shared folder a
cluster names for reliable storage).  Nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the operators rely on: ANSI arithmetic, UTC wall clock, adaptive
# execution with skew splitting, JSON objects that may repeat a key, and writes
# that keep a file open for each of a few folders instead of sorting all rows.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options the library expects on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static options can only be set at start-up
            pass


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: writing reliable state to a
    machine-local folder would not survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "checkpoints and job outputs"
        )
    return base.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint base."""
    return f"{checkpoint_base(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the configured base."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_base(spark) + "/rdd")


OUTPUT_DIR_CONF = "spark.acctsentry.outputDir"


def output_base(spark: SparkSession) -> str:
    """Where jobs deliver their files: ``spark.acctsentry.outputDir`` (for
    example an object-store location) if set, else the checkpoint base."""
    named = spark.conf.get(OUTPUT_DIR_CONF, None)
    return named.rstrip("/") if named else checkpoint_base(spark)


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one delivery of a job's files."""
    return f"{output_base(spark)}/{name}-{uuid.uuid4().hex[:12]}"
