"""File system operations that Spark's readers and writers do not provide, for any Hadoop-compatible storage."""

from collections.abc import Iterable

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_hadoop_path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's credentials."""
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path segments from the file system root to ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def find_existing_paths(
    spark: SparkSession, folder: str, relative_paths: Iterable[str]
) -> list[str]:
    """Return the ``relative_paths`` that exist under ``folder``, sorted, without listing the folder."""
    (fs, _), path_class = get_filesystem_and_path(
        spark, folder
    ), _get_hadoop_path_class(spark)
    return sorted(
        path
        for path in set(relative_paths)
        if fs.exists(path_class(f"{folder}/{path}"))
    )


def list_folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def ensure_folder_exists(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
