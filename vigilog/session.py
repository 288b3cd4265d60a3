"""Session settings the jobs rely on, and resolution of the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs for its results to be right:
# - all time texts are UTC wall-clock texts;
# - a JSON object with a repeated key keeps the key's last value (the producers' parsers do the same).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in REQUIRED_CONF to the session and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output: the cluster's ``spark.checkpoint.dir``.

    When the setting is absent (a local session, as in tests) a fresh folder is created and registered as the
    session's checkpoint folder. On a cluster the setting must name storage every executor can reach.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="vigilog-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor (once per application).

    Jobs that run Python inside tasks (``mapInPandas`` senders) call this; it zips the installed package into
    the shared folder and registers it with ``SparkContext.addPyFile``.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = run_dir(spark, "package")
    if "://" in target and not target.startswith("file:"):
        # addPyFile reads the archive on the driver and serves it to the executors itself.
        target = tempfile.mkdtemp(prefix="vigilog-package-")
    target = target.removeprefix("file://").removeprefix("file:")
    os.makedirs(target, exist_ok=True)
    archive = os.path.join(target, "vigilog.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.join("vigilog", os.path.relpath(path, package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
