"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's config."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def exists(spark: SparkSession, file: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = resolve_hadoop_path(spark, file)
    return fs.exists(path)


def create_marker(spark: SparkSession, file: str, content: str) -> None:
    """Create a marker by renaming a temporary file, so readers never see a partial write.

    Raises ``FileExistsError`` if the marker already exists, which detects a concurrent writer.
    """
    folder, _, name = file.rpartition("/")
    (fs, path), (_, temp_path) = resolve_hadoop_path(spark, file), resolve_hadoop_path(
        spark, f"{folder}/.{name}"
    )
    with closing(fs.create(temp_path, True)) as stream:
        stream.write(content.encode())
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(file)


def read_marker(spark: SparkSession, file: str) -> str:
    """Read the contents of a marker file written by :func:`create_marker`."""
    fs, path = resolve_hadoop_path(spark, file)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()
