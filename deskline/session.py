"""Session settings and the shared work folder for job outputs.

Jobs write their snapshots, rejects and outboxes under the folder the cluster
names in ``spark.checkpoint.dir``: a shared, fault-tolerant location that every
executor can reach.  Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins at run
# time (broadcasting sides that turn out small, splitting skewed partitions)
# and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "deskline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    local = {"spark.driver.memory": "8g"} if master.startswith("local") else {}
    for key, value in {**RECOMMENDED_CONF, **local, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for local sessions.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a
    machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running deskline jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deskline-checkpoints-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their outputs."""
    root = ensure_checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of a job; inputs are never overwritten."""
    path = os.path.join(work_root(spark), "deskline-runs", f"{job}-{uuid.uuid4().hex[:12]}")
    return path


def session_time_zone(spark: SparkSession | None = None) -> str:
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return "UTC"
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


_SHIPPED: set[str] = set()


def _importable_on_worker(_):
    return True


def _workers_import_package(spark: SparkSession) -> bool:
    """True when Python workers can already import deskline (installed or shipped with --py-files).

    The probe function is pickled by reference to this module, so a worker
    without the package fails to unpickle it.
    """
    try:
        return all(spark.sparkContext.parallelize([0], 1).map(_importable_on_worker).collect())
    except Exception:
        return False


def ship_package(spark: SparkSession) -> None:
    """Make the deskline package importable by Python workers (pandas functions, data sources).

    Nothing is done when the workers already import it.  Otherwise the package
    is zipped once per application into the work folder and added with
    ``addPyFile``, which copies it to every executor, including executors that
    join later.  On a cluster whose work folder is not a local path, ship the
    package with ``--py-files`` or install it on the workers instead.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    if _workers_import_package(spark):
        _SHIPPED.add(sc.applicationId)
        return
    root = work_root(spark)
    if "://" in root:
        raise RuntimeError("Python workers cannot import deskline: ship it with --py-files or install it")
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target_dir = os.path.join(root, "deskline-code")
    os.makedirs(target_dir, exist_ok=True)
    archive = os.path.join(target_dir, f"deskline-{uuid.uuid4().hex[:12]}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
