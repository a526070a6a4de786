"""File utilities for whichever Hadoop file system Spark is configured to use."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_FINISHED = "_FINISHED"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list each data file's path, size and modification time without opening it."""
    files_df = spark.read.format("binaryFile").load(
        sorted(set(paths)), recursiveFileLookup=True
    )
    return files_df.select("path", "length", "modificationTime", "_metadata.file_path")


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's input files without opening them."""
    spark, total_bytes = df.sparkSession, 0
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    uri_cls = spark._jvm.java.net.URI
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for file_uri in df.inputFiles():
        hadoop_path = path_cls(uri_cls(file_uri))
        total_bytes += (
            hadoop_path.getFileSystem(hadoop_conf).getFileStatus(hadoop_path).getLen()
        )
    return total_bytes


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a fingerprint of the file metadata from :func:`list_data_files`."""
    files_df = list_data_files(spark, paths)
    digest_expr = "bit_xor(xxhash64(path, length, modificationTime))"
    file_count, digest = files_df.selectExpr("count(*)", f"hex({digest_expr})").first()
    return f"{', '.join(paths)}: {file_count} files, digest {digest}"


def reserve_output_dir(spark: SparkSession, folder: str) -> str:
    """Reserve an output directory that reruns may overwrite, and return its path.

    Existing directories not created by this library are rejected to protect unrelated data.
    """
    parent, _, name = folder.rpartition("/")
    marker = f"{parent}/.{name}.propensa"
    if not exists(spark, marker):
        if exists(spark, folder):
            raise FileExistsError(
                f"{folder} was not written by propensa and will not be replaced"
            )
        write_text(spark, marker, "")
    return folder


def mark_finished(spark: SparkSession, folder: str, stamp: str = "") -> None:
    """Write a completion marker containing ``stamp``, the fingerprint of the directory's inputs.

    Spark's own success marker is not used, because clusters can disable it. The marker is renamed
    from a temporary file, so readers never see a partial write.
    """
    marker = f"{folder}/{_FINISHED}"
    write_text(spark, f"{marker}.draft", stamp)
    fs, temp_path = _get_fs_and_path(spark, f"{marker}.draft")
    if not fs.rename(temp_path, _get_fs_and_path(spark, marker)[1]):
        raise OSError(f"could not mark {folder} as finished")


def read_completion_fingerprint(spark: SparkSession, folder: str) -> str | None:
    """Return the fingerprint in a directory's completion marker, or None if there is no marker."""
    marker = f"{folder}/{_FINISHED}"
    return read_text(spark, marker) if exists(spark, marker) else None


def is_complete(spark: SparkSession, folder: str, stamp: str | None = None) -> bool:
    """Return whether a directory is complete and its fingerprint matches ``stamp``, if given."""
    stored_fingerprint = read_completion_fingerprint(spark, folder)
    return stored_fingerprint is not None and stamp in (None, stored_fingerprint)


def list_partition_values(
    spark: SparkSession, folder: str, partition_col: str
) -> list[str]:
    """List the numeric or date values of the ``<partition_col>=<value>`` subdirectories."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/{partition_col}=*")
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(pattern))
    # Fetch all paths as one string to avoid a JVM round trip per path.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return re.findall(rf"/{partition_col}=([\w-]+)[,}}]", listing)


class ManagedDirectories:
    """Tracks the directories created by the current job and allows only those to be deleted."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._made = spark, set()

    def reserve(self, folder: str) -> str:
        """Register a directory that does not exist yet as owned by this job, and return it."""
        if exists(self._spark, folder):
            raise FileExistsError(f"{folder} already exists")
        self._made.add(folder)
        return folder

    def remove(self, folder: str) -> None:
        """Delete a reserved directory or one of its immediate subdirectories."""
        if self._made.isdisjoint([folder, folder.rpartition("/")[0]]):
            raise PermissionError(
                f"{folder} was not made by this run and will not be removed"
            )
        fs, hadoop_path = _get_fs_and_path(self._spark, folder)
        fs.delete(hadoop_path, True)
        self._made.discard(folder)

    def __contains__(self, folder: str) -> bool:
        return folder in self._made
