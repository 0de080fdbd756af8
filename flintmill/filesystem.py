"""File system operations missing from the DataFrame API, for any Hadoop-compatible URI."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``, or 0 if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return (
        file_system.getContentSummary(path).getLength()
        if file_system.exists(path)
        else 0
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def path_exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists, without listing its parent."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def read_small_file(spark: SparkSession, location: str) -> str:
    """Read an entire metadata file into a string."""
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_small_file_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Write a new metadata file atomically, so readers never see a partial write."""
    file_system, temp_path = _get_filesystem_and_path(
        spark, f"{location}.{uuid.uuid4().hex}.draft"
    )
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    require_path_absent(spark, location)
    if not file_system.rename(temp_path, _get_filesystem_and_path(spark, location)[1]):
        raise OSError(f"{location} could not be written.")


def require_path_absent(spark: SparkSession, location: str) -> None:
    """Raise ``FileExistsError`` if the path exists, so long jobs fail fast instead of at write time."""
    if path_exists(spark, location):
        raise FileExistsError(f"{location} exists already.")


def create_temp_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a folder that is deleted when the application exits. It must not already exist."""
    folder = join_path(parent, name)
    require_path_absent(spark, folder)
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
