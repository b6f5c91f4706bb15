"""Session helpers: a tuned local session for tests and tools, shared folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "widelab") -> SparkSession:
    """A session with AQE on and the UI off, for tests and command-line runs.

    On a cluster the session comes from the platform; nothing here is needed.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Clusters name a shared folder there; every executor can read it.  The
    setting is static, so a session without it (a local test run) uses the
    context's checkpoint folder, set once to a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    import tempfile

    root = tempfile.mkdtemp(prefix="widelab-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


STORE_ROOT_KEY = "widelab.store.root"


def store_root(spark: SparkSession) -> str:
    """Folder for stored intermediates and outputs: the session's store setting or the checkpoint folder.

    A caller can point one session at its own subfolder of the shared folder
    (``use_store_root``), for example to run a study without reusing earlier
    stored copies.
    """
    return spark.conf.get(STORE_ROOT_KEY, None) or checkpoint_root(spark)


def use_store_root(spark: SparkSession, root: str) -> None:
    spark.conf.set(STORE_ROOT_KEY, root)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the shared checkpoint folder for one write."""
    root = store_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` finished (its commit marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").schema
        return True
    except Exception:
        return False
