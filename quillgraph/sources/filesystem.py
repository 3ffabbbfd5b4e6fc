"""Path utilities for any Hadoop file system configured in Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Write option that controls whether Spark adds a _SUCCESS marker to the output directory.
MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Spark treats a name containing "=" as a partition directory, even if it starts with an underscore.
HIDDEN_PATH_PATTERN = re.compile(r"/(\.[^/]*|_[^/=]*)\Z")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the full paths under ``folder`` that Spark's readers skip because their names start with ``_`` or ``.``.

    Runs one Hadoop glob for hidden names per directory level.
    """
    fs, _ = _resolve_hadoop_path(spark, folder)
    hadoop = spark._jvm.org.apache.hadoop
    hidden_paths = []
    while fs.globStatus(hadoop.fs.Path(f"{folder}/*")):
        paths = hadoop.fs.FileUtil.stat2Paths(
            fs.globStatus(hadoop.fs.Path(f"{folder}/[._]*"))
        )
        hidden_paths += filter(
            HIDDEN_PATH_PATTERN.search,
            _to_scala_list(spark, paths).mkString("\0").split("\0"),
        )
        folder += "/[^._]*"
    return hidden_paths


def list_scanned_files(scan_df: DataFrame) -> DataFrame:
    """Return the URI of each input file as ``path``, including empty files, without opening any of them."""
    spark = scan_df.sparkSession
    uris = _to_scala_list(spark, scan_df._jdf.inputFiles())
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("path")


def mount_files(
    spark: SparkSession, paths_by_alias: Mapping[str, str]
) -> tuple[list[str], dict[str, str]]:
    """Alias files through ViewFS without copying them. Return the aliased paths and the required reader options."""
    mount_table = uuid.uuid4().hex
    mount_options = {
        f"fs.viewfs.mounttable.{mount_table}.link./{alias}": _resolve_hadoop_path(
            spark, path
        )[1]
        .toUri()
        .toString()
        for alias, path in paths_by_alias.items()
    }
    return [
        f"viewfs://{mount_table}/{alias}" for alias in paths_by_alias
    ], mount_options


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or a descendant of it, comparing fully qualified paths."""
    return f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/")


def create_temp_subfolder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted when the application exits."""
    path = f"{parent}/quillgraph-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch directory created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def _to_scala_list(spark: SparkSession, java_array):
    return spark._jvm.scala.Predef.genericWrapArray(java_array).toList()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
