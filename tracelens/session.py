"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings that suit the trace analyses on any cluster size.  AQE coalesces
# small shuffle partitions, splits skewed join partitions and turns a
# sort-merge join into a broadcast join only after measuring the smaller side.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tracelens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, result stores and streaming state live below it, so every
    executor can reach them and they survive the loss of an executor.  When
    the setting is missing on a local-mode session a fresh temporary folder
    is used (a single machine has no other executors to share with); on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tracelens-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def ship_package(spark: SparkSession) -> None:
    """Make ``tracelens`` importable by Python workers of a local session.

    Pandas-backed operators run the package's functions inside Python
    workers.  On a cluster the package is installed on the executors or
    passed with ``--py-files``; a local session started from a source tree
    gets a zip of the package added once.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.getConf().get("spark.tracelens.shipped", "") == "1":
        return
    if getattr(sc, "_tracelens_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tracelens-pkg-"), "tracelens.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    sc._tracelens_shipped = True
