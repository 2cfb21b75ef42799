"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Render and truncate timestamps in UTC, whatever the cluster default is."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it. The setting
    is read from the session; it is only filled in here when nobody set it,
    which is the case in local tests.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        root = tempfile.mkdtemp(prefix="tributary-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Functions handed to pandas UDFs, UDTFs and ``applyInPandas`` may live in
    this package; workers then need to import it.  The package is zipped on
    the driver and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tributary_shipped", False):
        return
    import shutil
    import tempfile

    import tributary

    package_dir = os.path.dirname(os.path.abspath(tributary.__file__))
    base = os.path.join(tempfile.mkdtemp(prefix="tributary-pkg-"), "tributary")
    archive = shutil.make_archive(base, "zip", os.path.dirname(package_dir), "tributary")
    sc.addPyFile(archive)
    sc._tributary_shipped = True
