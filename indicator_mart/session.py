"""Session helpers: building a session for local runs and finding shared storage.

Cluster jobs get their session from the platform.  The only thing the library
needs from it is a shared folder for checkpoints and intermediate tables,
which the cluster names in ``spark.checkpoint.dir``.  A local session (tests,
a laptop) may leave it unset; only then do we pick a folder ourselves.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "indicator_mart") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getConf().get(_CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError(f"set {_CHECKPOINT_CONF} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="indicator-mart-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's tables."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan must see one fixed copy of data whose recomputation
    could differ (partition ids, generated ids), and survives executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code running in tasks can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def filesystem_for(root: str):
    """A pyarrow file system and base path for ``root`` (local, ``file:``, or any URI pyarrow supports)."""
    from pyarrow import fs

    if is_local_path(root):
        return fs.LocalFileSystem(), local_path(root).rstrip("/")
    filesystem, base = fs.FileSystem.from_uri(root)
    return filesystem, base.rstrip("/")


def _package_zip() -> bytes:
    """This package as a zip archive, built in memory."""
    import io
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, parent))
    return buffer.getvalue()


def ensure_importable(spark: SparkSession) -> None:
    """Ship this package to Python workers once per application (``addPyFile``).

    Operators that run Python in tasks (page writers, paged readers) import
    the package on executors, which may not share the driver's file system
    or working directory.  The archive is written to the shared checkpoint
    folder through the cluster's file system, then added to the job.
    """
    sc = spark.sparkContext
    if getattr(sc, "indicator_mart_shipped", False):
        return
    root = ensure_checkpoint_dir(spark).rstrip("/")
    name = f"indicator_mart-{uuid.uuid4().hex[:8]}.zip"
    filesystem, base = filesystem_for(root)
    filesystem.create_dir(base, recursive=True)
    with filesystem.open_output_stream(f"{base}/{name}") as out:
        out.write(_package_zip())
    sc.addPyFile(f"{root}/{name}")
    sc.indicator_mart_shipped = True
