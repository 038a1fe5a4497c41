"""Session settings and the shared work folder every writing job uses."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the cleaners rely on.  Duplicate JSON keys must be
# accepted with the last one winning, as a JSON column in a database keeps it.
SESSION_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_session_settings(spark: SparkSession) -> None:
    """Apply the runtime settings every job of this library needs."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def plain_local_path(path: str) -> str:
    """A local folder given as a ``file:`` URI as a plain path; other URIs unchanged."""
    return re.sub("^file:/+", "/", path).rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for tables, checkpoints and run directories.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh folder of its own, which is then
    recorded in the session so later jobs reuse it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return plain_local_path(root)
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder the executors can reach"
        )
    root = tempfile.mkdtemp(prefix="orderstar-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable checkpoints have a folder (the shared work root)."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, never reused folder under the work root for one job run."""
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def ship_by_value(module) -> None:
    """Pickle a module's functions by value, so Python workers need not import it.

    Used by the few modules that define pandas UDFs or per-partition
    functions; the rest of the library runs as JVM expressions only.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
