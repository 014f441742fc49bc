"""Session helpers: a local session for tests and tools, and the shared scratch folder.

Jobs that cut lineage or keep state (Ward merge rounds, streaming checkpoints) need a
folder every executor can reach. That folder is the cluster's ``spark.checkpoint.dir``;
it is read from the session, and only a local session without one gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.sql.codegen.wholeStage": "true",
}


def local_session(cores: int = 8, app: str = "kindred", conf: dict | None = None) -> SparkSession:
    """A local[N] session with the settings the library expects (UTC, AQE, small shuffles)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in {**LOCAL_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder already set on the context or ``spark.checkpoint.dir``. Only a
    local session without either gets a new temporary folder; on a cluster a missing
    setting is an error, as a machine-local folder would not be seen by executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="kindred-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def tables_root(spark: SparkSession) -> str:
    """The folder of the tables that jobs store: ``spark.kindred.tables``, else one beside the checkpoints."""
    return spark.conf.get("spark.kindred.tables", None) or f"{checkpoint_root(spark)}/tables"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder, for one run's outputs."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
