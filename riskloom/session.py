"""Session helpers: a configured local session and the shared scratch area."""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

from riskloom import __version__

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Profiling jobs aggregate many statistics in one pass (a correlation
    # matrix keeps over 300 buffer fields); above this limit Spark drops
    # whole-stage code generation for the aggregate and runs it about four
    # times slower.
    "spark.sql.codegen.maxFields": "1000",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "riskloom") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage and is used as is.
    Only when it is unset (a local run or a test) a private folder is made
    and registered, so lineage cuts and job outputs still have a home.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="riskloom-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(configured, "rdd"))
    return configured


def workspace(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable output folder for ``job`` over the given input locations.

    The same job over the same inputs always maps to the same folder, which
    is what makes reruns and restarts idempotent. The library version is
    part of the key, so a release that changes what a job writes starts
    from fresh folders instead of merging into an older layout.
    """
    key = hashlib.sha1("\x1f".join((__version__,) + inputs).encode("utf-8")).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "riskloom", job, key)


_shipped: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``.

    Jobs with Python steps (file text extraction, summarisers, tree Shapley
    values) send functions of this package to the executors by reference,
    so the workers must be able to import it. A session started with the
    package installed on every node, or passed with ``--py-files``, already
    has it; for any other session the package is zipped once on the driver
    and added with ``addPyFile`` (``addArtifacts`` over Spark Connect), the
    same way ``--py-files`` distributes it. Safe to call from every job.
    """
    try:
        context_id = spark.sparkContext.applicationId
    except Exception:
        context_id = f"connect-{spark.conf.get('spark.app.id', '')}-{id(spark)}"
    with _ship_lock:
        if context_id in _shipped:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="riskloom-lib-"), f"riskloom-{__version__}.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
        try:
            spark.sparkContext.addPyFile(archive)
        except Exception:
            spark.addArtifacts(archive, pyfile=True)
        _shipped.add(context_id)
