"""Helpers for small marker files on any Hadoop-compatible file system (HDFS, object store, local disk)."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def iter_file_names_desc(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over file names matching a glob pattern in descending order, fetching each lazily from the JVM."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return (
        statuses[index].getPath().getName() for index in reversed(range(len(statuses)))
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file matches a glob pattern."""
    return any(iter_file_names_desc(spark, pattern))


def create(spark: SparkSession, path: str, content: str | bytes = "") -> None:
    """Create a file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for a path, using Spark's default scheme and host if it has none."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    fs, src_path = get_fs_and_path(spark, path)
    _, dst_path = get_fs_and_path(spark, new_path)
    if fs.exists(dst_path):
        raise FileExistsError(new_path)
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not rename {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
