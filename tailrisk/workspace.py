"""Where jobs put the tables, stream checkpoints and lineage cuts they own.

The root is the session's ``spark.checkpoint.dir``: on a cluster that names a
shared, fault-tolerant folder (HDFS, object store), so written tables and
checkpoints survive the loss of any executor.  Only a local-mode session
without that setting gets a fresh folder of its own under the system
temporary directory; a cluster session without it is an error.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def workspace_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="tailrisk-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(workspace_root(spark))


def workspace_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([workspace_root(spark), *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store holds the path."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def input_tag(*paths: str) -> str:
    """Short stable tag for a set of input paths, so outputs of different inputs never mix."""
    digest = hashlib.sha1("|".join(paths).encode()).hexdigest()
    return digest[:12]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """In local mode, hand this package to the Python workers that run the
    pandas steps (a cluster installs it on the executors instead)."""
    key = spark.sparkContext.applicationId
    if key in _SHIPPED or not _is_local(spark):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tailrisk-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "tailrisk"), "zip", os.path.dirname(pkg_dir), os.path.basename(pkg_dir)
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)


def materialize(df):
    """Fix a DataFrame that is read more than once into the reliable
    checkpoint folder, cutting its lineage (never a local checkpoint)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
