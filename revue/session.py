"""Session set-up and the shared folder that jobs write their tables to.

Jobs that must cut lineage or keep state (checkpoints, sink tables of a
streaming run) write under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets
a fresh temporary folder, as tests and single-machine runs need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def build_session(app_name: str = "revue", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are planned for (AQE, UTC, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if value:
        return value
    getter = getattr(spark.sparkContext, "getCheckpointDir", None)
    current = getter() if getter else None
    return os.path.dirname(current) if current else None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir``.

    On a local session without it, a new temporary folder is made and set
    as the checkpoint folder, so ``DataFrame.checkpoint`` works too.
    """
    configured = _configured_dir(spark)
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="revue-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
        _LOCAL_ROOTS[key] = root
    return _LOCAL_ROOTS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    root = shared_root(spark)
    getter = getattr(spark.sparkContext, "getCheckpointDir", None)
    if getter and not getter():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "revue-runs", f"{job}-{uuid.uuid4().hex[:12]}")
