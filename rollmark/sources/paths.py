"""Path utilities built on the Hadoop FileSystem API, so they work on any file system the cluster can read."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

WILDCARDS = "*?[]{}\\"


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def child(folder: str, *segments: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so that non-Hadoop libraries resolve it to the same location."""
    file_system, hadoop_path = _resolve(spark, str(path))
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` with the path if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return _extract_names(spark, file_system.listStatus(hadoop_path))


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's hidden files (`_` or `.` prefix), which Spark's readers skip."""
    file_system, pattern = _resolve(spark, child(literal(folder), "[_.]*"))
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(pattern)
        if status.isFile()
    )


def _extract_names(spark: SparkSession, statuses: JavaObject) -> list[str]:
    """Extract sorted names from file statuses. Paths are joined in the JVM to avoid three Py4J calls per path."""
    hadoop_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(hadoop_paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file and any missing parent folders."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def literal(path: str) -> str:
    """Escape glob wildcards so that Spark's readers treat the path literally."""
    return str(path).translate(
        {ord(character): f"\\{character}" for character in WILDCARDS}
    )


def to_glob_pattern(path: str) -> str:
    """Build a glob that matches only this path. File streams reject a plain path to a single file but accept a glob."""
    path = str(path).rstrip("/")
    return f"{literal(path[:-1])}[{literal(path[-1])}]"
