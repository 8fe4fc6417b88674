"""Shared storage for checkpoints and other data that must survive executor loss."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chainring.sources import files

_lock = threading.RLock()
_shipped_to: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    context = spark.sparkContext
    with _lock:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if not folder:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            folder = tempfile.mkdtemp(prefix="chainring-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder, for jobs without an explicit output folder."""
    return f"{get_shared_folder(spark)}/chainring/{prefix}-{uuid.uuid4().hex[:12]}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder for intermediate tables under the shared folder. It is removed when the application exits."""
    folder = generate_output_path(spark, prefix)
    files.make_temporary_folder(spark, folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not it is installed on the executors."""
    context = spark.sparkContext
    with _lock:
        if context.applicationId in _shipped_to:
            return
        root = Path(__file__).parent
        # If imported from an archive, the package was distributed with --py-files and is already on the executors.
        if root.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in root.rglob("*.py"):
                    archive.writestr(
                        module.relative_to(root.parent).as_posix(), module.read_bytes()
                    )
            path = f"{generate_output_path(spark, 'code')}/{root.name}.zip"
            files.write_bytes(spark, path, buffer.getvalue())
            context.addPyFile(files.qualify_path(spark, path))
        _shipped_to.add(context.applicationId)
