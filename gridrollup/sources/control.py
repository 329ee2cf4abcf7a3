"""Small control files (a refresh's saved cutoff) on the cluster file system.

Written and read through the Hadoop FileSystem API of the session, so they
live on the same shared storage as the tables (HDFS, S3, local) without
running a Spark job for a few bytes.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_json_once(spark: SparkSession, path: str, payload: dict) -> None:
    """Create ``path`` holding ``payload`` as JSON; fails if it already exists.

    The text is written under another name first, so a crash leaves no broken file.
    """
    fs, hpath = _fs_path(spark, path)
    _, draft = _fs_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(payload, sort_keys=True).encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(hpath) or not fs.rename(draft, hpath):
        fs.delete(draft, False)
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str) -> dict | None:
    """The JSON object stored at ``path``; None when the file does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a table's top-level partition column, from one folder listing.

    Empty when the table does not exist.  Hidden and staging entries are
    skipped.
    """
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(name[len(prefix):])
    return values
