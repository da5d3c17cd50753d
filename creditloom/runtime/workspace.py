"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Everything placed there is readable from every machine and outlives the loss of an executor.
"""

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from creditloom.runtime import filesystem

_PACKAGE_DIR = Path(__file__).parents[1]
_setup_lock = threading.RLock()
_contexts_with_package = weakref.WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="creditloom-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to Python workers, unless it was already submitted as a ``--py-files`` archive."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = f"{new_workspace(spark, _PACKAGE_DIR.name)}.zip"
        filesystem.write_file(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _contexts_with_package.add(sc)
