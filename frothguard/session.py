"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that persist intermediate tables, models or streaming checkpoints write
them under the folder the cluster names in ``spark.checkpoint.dir``. It is read
from the session; only when it is unset (a local run) is a folder under the
session's warehouse directory used instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "frothguard", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for persisted intermediates (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/frothguard_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work root for one run's outputs."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
