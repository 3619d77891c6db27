"""Session helpers: where jobs may write their tables and checkpoints.

Jobs write intermediate and result tables under the shared folder that the
cluster names in ``spark.checkpoint.dir``. A run gets its own fresh subfolder,
so concurrent or repeated runs never clobber one another.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the running context (``SparkContext.getCheckpointDir``) or the
    ``spark.checkpoint.dir`` setting. Only a local-mode session without one
    gets a fresh temporary folder: on a cluster a machine-local folder is
    invisible to the executors, so that case is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder "
                "for their tables and checkpoints")
        root = tempfile.mkdtemp(prefix="tidewords-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def _as_local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of the job ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/tidewords/{name}-{uuid.uuid4().hex[:12]}"
    local = _as_local(path)
    if local.startswith("/"):
        os.makedirs(local, exist_ok=True)
    return path


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """The names in the folder ``path``, or none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path for a file stream over table ``name``: its folder, or, when the
    table is a single file, a glob matching just that file (a file stream
    source needs a folder or a pattern)."""
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return path
    return path[:-1] + "[" + path[-1] + "]"
