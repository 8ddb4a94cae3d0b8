"""File system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _resolve_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = _resolve_fs_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    fs, path = _resolve_fs_and_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, path = _resolve_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    # Concatenate in the JVM: one Py4J call per entry would be slow for a long-running stream.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(line.rpartition("/")[2] for line in listing.splitlines())


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file and its parent directories; fail if the file already exists."""
    fs, path = _resolve_fs_and_path(spark, location)
    fs.create(path, False).close()


def fingerprint(spark: SparkSession, location: str, read_as: object = None) -> str:
    """Return a short hash that changes when a file at the location is added, removed or modified.

    Only paths, sizes and modification times are read, in a distributed scan.
    The hash also covers ``read_as``, the options used to read the files.
    """
    files_df = spark.read.format("binaryFile").load(location, recursiveFileLookup=True)
    checksum = F.bit_xor(
        F.xxhash64("path", "length", "modificationTime", F.lit(repr(read_as)))
    )
    return files_df.agg(F.hex(F.coalesce(checksum, F.lit(0)))).first()[0]
