"""Hadoop FileSystem helpers for file and directory operations that Spark has no API for."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in ``path``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match ``pattern``."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_completed_dirs(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the sorted names of matching directories in ``parent`` with a ``_SUCCESS`` marker."""
    markers = glob(spark, parent, f"{pattern}/{SUCCESS_MARKER}")
    return [marker.split("/")[-2] for marker in markers]


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Create a ``_SUCCESS`` marker in ``folder``, as Spark does when a write completes."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{SUCCESS_MARKER}")
    fs.createNewFile(hadoop_path)


def read_first_line(spark: SparkSession, uri: str) -> str | None:
    """Return the first line of a possibly compressed text file, or None if the file is empty."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    fs, hadoop_path = _get_fs_and_path(spark, jvm.java.net.URI(uri))
    codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        hadoop_conf
    )
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(stream, "UTF-8")
        ).readLine()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_scratch_dir(spark: SparkSession, parent: str) -> str:
    """Create a scratch directory in ``parent`` that is removed on application exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()
