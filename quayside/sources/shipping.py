"""Distribute code and models to executors as archives on shared storage."""

import io
import uuid
import zipfile
from functools import cache
from pathlib import Path
from threading import Lock

from pyspark import SparkContext
from pyspark.sql import SparkSession

from quayside.sources import files
from quayside.sources.scratch import create_scratch_dir

_PACKAGE_DIR = Path(__file__).parent.parent
_distribution_lock = Lock()


def distribute_package() -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    # If the package was imported from an archive, it was already submitted with the job.
    if _PACKAGE_DIR.is_dir():
        with _distribution_lock:
            _distribute_package_once(SparkSession.active().sparkContext)


@cache
def _distribute_package_once(sc: SparkContext) -> None:
    spark = SparkSession.active()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    archive_path = _new_archive_path(spark, "library")
    files.write_bytes(spark, archive_path, buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, archive_path))


def distribute_folder(spark: SparkSession, directory: str) -> str:
    """Distribute a directory to all current and future executors and return its `SparkFiles` name."""
    archive_path = _new_archive_path(spark, "folder")
    files.zip_folder(spark, directory, archive_path)
    spark.sparkContext.addArchive(files.qualify_path(spark, archive_path))
    return archive_path.rpartition("/")[2]


def _new_archive_path(spark: SparkSession, prefix: str) -> str:
    return f"{create_scratch_dir(spark, prefix)}/{prefix}-{uuid.uuid4().hex}.zip"
