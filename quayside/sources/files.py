"""File listing and metadata I/O, using the Hadoop FileSystem API to support any cluster storage."""

import json
import uuid
from contextlib import closing
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from quayside.errors import MissingInputError

_FINISHED = "_FINISHED.json"


class FileEntry(NamedTuple):
    """A file or directory in a listing."""

    path: str
    is_folder: bool
    n_bytes: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its scheme and host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def require_path(spark: SparkSession, path: str, description: str) -> None:
    if not exists(spark, path):
        raise MissingInputError(f"{description} not found at {path}")


def list_folder(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a directory's entries sorted by name, skipping hidden entries as Spark's readers do.

    A file path returns that file's entry, and a nonexistent path returns an empty list.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    status_array = fs.listStatus(hadoop_path)
    statuses = (status_array[index] for index in range(len(status_array)))
    entries = (
        FileEntry(status.getPath().toString(), status.isDirectory(), status.getLen())
        for status in statuses
    )
    return sorted(entry for entry in entries if not entry.name.startswith(("_", ".")))


def list_files_recursively(spark: SparkSession, directory: str) -> dict[str, str]:
    """Return a mapping of relative path to full path for all files under a directory."""
    paths = {}
    for entry in list_folder(spark, directory):
        if entry.is_folder:
            paths |= {
                f"{entry.name}/{name}": path
                for name, path in list_files_recursively(spark, entry.path).items()
            }
        else:
            paths[entry.name] = entry.path
    return paths


def zip_folder(spark: SparkSession, directory: str, archive_path: str) -> None:
    """Stream a directory's files into a new ZIP archive."""
    fs, hadoop_path = _get_filesystem_and_path(spark, archive_path)
    with closing(
        _java_class(spark, "java.util.zip.ZipOutputStream")(
            fs.create(hadoop_path, False)
        )
    ) as archive:
        archive.setLevel(0)
        for name, file_path in list_files_recursively(spark, directory).items():
            archive.putNextEntry(_java_class(spark, "java.util.zip.ZipEntry")(name))
            with _open_stream(spark, file_path) as stream:
                stream.transferTo(archive)


def sha256(spark: SparkSession, path: str) -> str:
    with _open_stream(spark, path) as stream:
        return _java_class(
            spark, "org.apache.commons.codec.digest.DigestUtils"
        ).sha256Hex(stream)


def _open_stream(spark: SparkSession, path: str) -> closing:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return closing(fs.open(hadoop_path))


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under `parent` that is deleted when the application exits."""
    directory = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return directory


def remove_own_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    fs.delete(hadoop_path, True)


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 text file, decompressing it if necessary."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    codec_factory = _java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    with closing(
        _java_class(spark, "java.io.InputStreamReader")(stream, "UTF-8")
    ) as reader:
        return _java_class(spark, "java.io.BufferedReader")(reader).readLine() or ""


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise MissingInputError(f"{path} not found")
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(
            _java_class(spark, "org.apache.commons.io.IOUtils").toByteArray(stream)
        )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def write_completion_marker(
    spark: SparkSession, directory: str, **metadata: Any
) -> None:
    """Mark a directory as complete. The marker is stored inside it, so an overwrite removes the marker."""
    write_json(spark, f"{directory}/{_FINISHED}", metadata)


def remove_completion_marker(spark: SparkSession, directory: str) -> None:
    """Invalidate a directory's completion marker before a multi-step update."""
    write_json(spark, f"{directory}/{_FINISHED}", None)


def read_completion_marker(
    spark: SparkSession, directory: str
) -> dict[str, Any] | None:
    """The facts recorded when a folder was completed, or None if it is absent or half-written."""
    try:
        return read_json(spark, f"{directory}/{_FINISHED}")
    except (MissingInputError, json.JSONDecodeError):
        return None
