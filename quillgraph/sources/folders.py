"""Readers that load directories of export files into rows of bounded size.

Each row has the file's relative ``path``, its ``file_name``, and ``content`` holding the header and complete
records. Most files produce one row; large files produce several, numbered from 0 by ``part``. All reads use
Spark's text reader, so any configured file system is supported and large files are read in parallel.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.sources import filesystem
from quillgraph.sources.pieces import assemble_records

log = logging.getLogger(__name__)

# A carriage return may be part of a field, so only the line feed ends a line.
LINE_SEPARATOR = "\n"
TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": LINE_SEPARATOR}
# Success markers and checksum files that Spark and Hadoop write alongside their output.
METADATA_FILE_PATTERN = re.compile(r"/(_SUCCESS|\.[^/]*\.crc)\Z")
SCHEME_AND_HOST = r"\A[^:/]+:(?://[^/]*)?"
VISIBLE_PREFIX = "shown-"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the UTF-8 files in ``folder``, including empty ones.

    Hidden files (names starting with ``_`` or ``.``) are read if they are CSV, and otherwise skipped with a warning.
    """
    scans = [(spark.read.options(**TEXT_OPTIONS).text(folder), _within(spark, folder))]
    if hidden_paths := list_hidden_csv_files(spark, folder):
        paths, options = filesystem.mount_files(
            spark,
            {VISIBLE_PREFIX + quote(path, safe=""): path for path in hidden_paths},
        )
        original_path = F.url_decode(
            F.regexp_extract(_decode_uri("path"), f"/{VISIBLE_PREFIX}(.*)", 1)
        )
        scans.append(
            (
                spark.read.options(**TEXT_OPTIONS, **options).text(paths),
                _within(spark, folder, original_path),
            )
        )
    return reduce(
        DataFrame.union,
        [_with_path_columns(_read_all_parts(scan_df), path) for scan_df, path in scans],
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read only the files that Spark's readers resolve ``path`` to, returning their parts with full paths."""
    return _with_path_columns(
        assemble_records(_select_lines(spark.read.text(path, lineSep=LINE_SEPARATOR))),
        _decode_uri("path"),
    )


def stream_folder(
    spark: SparkSession, folder: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream the lines of existing and new files in ``folder``, excluding those in ``list_hidden_csv_files``."""
    return _select_lines(
        spark.readStream.options(**TEXT_OPTIONS, **options).text(folder)
    )


def assemble_batch_files(lines_df: DataFrame, folder: str) -> DataFrame:
    """Convert a ``stream_folder`` micro-batch, which always holds complete files, to the ``read_folder`` format."""
    return _with_path_columns(
        assemble_records(lines_df), _within(lines_df.sparkSession, folder)
    )


def list_hidden_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """List the full paths of the hidden CSV files that Spark's readers would skip."""
    hidden_paths = [
        path
        for path in filesystem.list_hidden_paths(spark, folder)
        if not METADATA_FILE_PATTERN.search(path)
    ]
    if non_csv_paths := [
        path for path in hidden_paths if not path.lower().endswith(".csv")
    ]:
        log.warning(
            "%d entries, such as %s, are hidden and no CSV files, and are not read.",
            len(non_csv_paths),
            non_csv_paths[0],
        )
    return sorted(set(hidden_paths) - set(non_csv_paths))


def require_output_outside_input(
    spark: SparkSession, out_dir: str | None, input_dir: str
) -> None:
    """Raise ``ValueError`` if the output directory is inside the input directory."""
    if out_dir and filesystem.is_within(spark, str(out_dir), input_dir):
        raise ValueError(
            f"{out_dir} lies inside {input_dir}, so the next run would read this one's output."
        )


def _select_lines(scan_df: DataFrame) -> DataFrame:
    return scan_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS range_start",
        "make_valid_utf8(value) AS line",
    )


def _read_all_parts(scan_df: DataFrame) -> DataFrame:
    """Return the parts of all scanned files, adding an empty part for each listed file with no lines."""
    parts, manifest_df = (
        df.withColumn("path", F.regexp_replace("path", SCHEME_AND_HOST, ""))
        for df in (
            assemble_records(_select_lines(scan_df)),
            filesystem.list_scanned_files(scan_df),
        )
    )
    empty_files_df = manifest_df.join(
        parts.where("part = 0").select("path"), "path", "left_anti"
    )
    return parts.union(empty_files_df.selectExpr("path", "'' AS content", "0L AS part"))


def _decode_uri(uri_column: str) -> Column:
    return F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B")))


def _within(spark: SparkSession, folder: str, path: Column | None = None) -> Column:
    """Make a full path relative by stripping as many levels as ``folder`` has. Defaults to the URI in column ``path``."""
    depth = re.sub(SCHEME_AND_HOST, "", filesystem.qualify_path(spark, folder)).count(
        "/"
    )
    prefix_pattern = rf"\A(?:{SCHEME_AND_HOST})?+(?:/[^/]*){{0,{depth}}}/"
    return F.regexp_replace(
        _decode_uri("path") if path is None else path, prefix_pattern, ""
    )


def _with_path_columns(parts: DataFrame, path: Column) -> DataFrame:
    return parts.select(
        path.alias("path"),
        F.substring_index(path, "/", -1).alias("file_name"),
        "content",
        "part",
    )
