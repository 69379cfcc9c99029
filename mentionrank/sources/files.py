"""Hadoop FileSystem helpers for file metadata and marker files on any Spark-supported storage."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a mounted disk rather than in HDFS or an object store."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def write_marker(spark: SparkSession, directory: str, name: str) -> None:
    """Create an empty marker file. Its name holds all the metadata, so the write is atomic."""
    fs, marker_path = _resolve_hadoop_path(spark, f"{directory}/{name}")
    fs.create(marker_path).close()


def entries(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid Py4J round trips for every entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def size_in_bytes(spark: SparkSession, path: str, stop_at: float = float("inf")) -> int:
    """Return the size of a file or directory tree, stopping early once it reaches ``stop_at``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    total_bytes, pending_paths = 0, [hadoop_path]
    while pending_paths and total_bytes < stop_at:
        statuses = fs.listStatusIterator(pending_paths.pop())
        while total_bytes < stop_at and statuses.hasNext():
            status = statuses.next()
            if status.isDirectory():
                pending_paths.append(status.getPath())
            else:
                total_bytes += status.getLen()
    return total_bytes
