"""File utilities not covered by Spark's readers and writers, for any Hadoop file system."""

from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of `df`."""
    files = (
        resolve_hadoop_path(df.sparkSession, unquote(uri)) for uri in df.inputFiles()
    )
    return sum(fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in files)


def list_folder_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the folders that match a glob pattern."""
    fs, glob_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(glob_path) or []
    )


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the folders in `parent` that have a `_SUCCESS` marker."""
    fs, marker_glob = resolve_hadoop_path(spark, f"{parent}/*/_SUCCESS")
    markers = fs.globStatus(marker_glob) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a status file."""
    write_bytes(spark, path, text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
