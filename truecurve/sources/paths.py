"""Path helpers for the session's configured file system: local, HDFS or an object store."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def java_paths_to_strings(spark: SparkSession, java_array: JavaObject) -> list[str]:
    """Convert a Java array of paths to sorted strings without a Py4J call per element."""
    joined = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(java_array).mkString("\0")
    )
    return sorted(joined.split("\0")) if joined else []


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern, sorted."""
    file_system, hadoop_path = get_fs_and_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    if statuses is None:
        return []
    return java_paths_to_strings(
        spark, getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def parquet_sql(spark: SparkSession, pattern: str) -> str:
    """Return a SQL table reference to the Parquet files under a path or glob pattern."""
    return "parquet.`" + qualify_path(spark, pattern).replace("`", "``") + "`"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, which is independent of the working directory."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small file, failing if it exists."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
