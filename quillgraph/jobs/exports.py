"""Jobs that ingest folders of CSV export files.

Each job reads a folder and passes the rows to a function that also accepts file contents stored in a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.functions.text import EXTERNAL_TITLE, parse_non_negative_int
from quillgraph.graph.model import ENDPOINT_COLUMNS, Graph
from quillgraph.jobs.common import collaboration_weight, rename_endpoints_for_storage
from quillgraph.operators.joins import lookup
from quillgraph.operators.records import (
    as_column_names,
    parse_csv_records,
    unpack_array,
)
from quillgraph.plans.workspace import stash
from quillgraph.registry import job
from quillgraph.sources.catalog import (
    LISTING_COLUMNS,
    REPOSITORY_COLUMNS,
    DataSource,
    read_table,
    read_malformed_rows,
)
from quillgraph.sources.folders import read_folder, require_output_outside_input
from quillgraph.sources.store import Outputs

POSITION_HEADERS = {"researcher": "Researcher", "position_text": "Position"}
EDGE_ID_COLUMNS = ("src_id", "dst_id")
EDGE_COUNT_COLUMNS = ("papers", "citations")
MAX_EDGE_DIGITS = 18
DECIMAL_COUNT_PATTERN = rf"\A[0-9]{{1,{MAX_EDGE_DIGITS}}}(?:\.[0-9]+)?\z"
# Load statuses for edge records, in order of precedence: the first match applies.
EDGE_STATUSES = ("bad_shape", "bad_id", "bad_count", "unknown_end", "loaded")


@job
def repository_folder_combine(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Combine a folder of repository exports with differing headers into one table."""
    require_output_outside_input(spark, out_dir, folder)
    return combine_repository_files(read_folder(spark, folder), out_dir)


@job
def profile_folder_load(
    spark: SparkSession, data: DataSource, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Load each staff member's publication file from a folder and return load statistics."""
    require_output_outside_input(spark, out_dir, folder)
    return load_profile_files(
        read_folder(spark, folder), read_table(spark, data, "staff"), out_dir
    )


@job
def positions_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of CSV files listing researchers and their positions."""
    return load_position_files(read_folder(spark, folder))


@job
def edge_csv_typed_load(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Load a folder of edge files into a typed table and flag records that do not match the schema."""
    require_output_outside_input(spark, out_dir, folder)
    return load_edge_files(read_folder(spark, folder), out_dir)


@job
def graph_files_reconcile(
    spark: SparkSession, data: DataSource, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Load a network from a folder of edge files with decimal counts, and report every rejected record."""
    require_output_outside_input(spark, out_dir, folder)
    _, file_stats = reconcile_edge_files(
        read_folder(spark, folder), data, Outputs(spark, out_dir)
    )
    return file_stats


def combine_repository_files(files: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Combine the records of all files into the repository schema, matching columns by header.

    Writes valid records to the CSV ``combined`` and those with the wrong field count to ``quarantine``.
    Each run writes complete new versions, so rerunning does not duplicate rows.
    """
    records = parse_csv_records(files, REPOSITORY_COLUMNS, as_column_names)
    out = Outputs(files.sparkSession, out_dir)
    combined, _ = _quarantine_invalid_records(
        records, F.col("fits_header"), unpack_array("named", REPOSITORY_COLUMNS), out
    )
    out["combined"].write_csv(combined)
    return combined


def load_profile_files(
    files: DataFrame, staff: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Load each staff row's ``Given_Surname.csv`` and count its files, records, rejected records and citations.

    A missing file is not an error, and files that match no staff member are ignored. Writes the tables
    ``records`` and ``quarantine``.
    """
    expected_files = staff.select(
        "staff_no",
        F.concat(F.translate(F.trim("researcher"), " ", "_"), F.lit(".csv")).alias(
            "file_name"
        ),
    )
    files = lookup(
        files, expected_files.select("file_name").distinct(), "file_name", "left_semi"
    )
    out = Outputs(files.sparkSession, out_dir)
    loaded, rejected = _quarantine_invalid_records(
        parse_csv_records(files),
        F.col("fits_header"),
        unpack_array("fields", LISTING_COLUMNS),
        out,
    )
    loaded = out["records"].write(loaded)
    metrics = (
        files.selectExpr(
            "file_name",
            "int(part = 0) AS files",
            "0 AS records",
            "0 AS rejected",
            "0 AS citations",
        )
        .union(
            loaded.select(
                "file_name",
                F.lit(0),
                F.lit(1),
                F.lit(0),
                parse_non_negative_int("citation_count"),
            )
        )
        .union(rejected.selectExpr("file_name", "0", "0", "1", "0"))
    )
    totals = metrics.groupBy("file_name").agg(
        *[F.sum(metric).alias(metric) for metric in metrics.columns[1:]]
    )
    return lookup(expected_files, totals, "file_name").fillna(0)


def load_position_files(files: DataFrame) -> DataFrame:
    """Return the researcher and position of each valid record, dropping extra columns such as an unnamed index."""
    records = parse_csv_records(files, list(POSITION_HEADERS.values()))
    return records.where("fits_header").select(
        "file_name", *unpack_array("named", list(POSITION_HEADERS))
    )


def load_edge_files(files: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Parse each record by position into two ids and two counts, and add a ``weight`` and a ``status``.

    A count may be missing; any other non-numeric value invalidates the record and sets all its values
    to null. Writes valid records to ``edges`` and the raw text of invalid ones to ``quarantine``.
    """
    column_names = [*EDGE_ID_COLUMNS, *EDGE_COUNT_COLUMNS]
    parsed_values = {
        name: parse_non_negative_int(name, MAX_EDGE_DIGITS) for name in column_names
    }
    status = F.when(F.size("fields") != len(column_names), "bad_shape")
    for name in EDGE_ID_COLUMNS:
        status = status.when(parsed_values[name].isNull(), "bad_value")
    for name in EDGE_COUNT_COLUMNS:
        status = status.when(
            parsed_values[name].isNull() & (F.col(name) != EXTERNAL_TITLE), "bad_value"
        )
    is_valid = F.col("status") == "ok"
    validated = stash(
        parse_csv_records(files)
        .select("*", *unpack_array("fields", column_names))
        .withColumn("status", status.otherwise("ok"))
        .withColumns(
            {name: F.when(is_valid, value) for name, value in parsed_values.items()}
        )
        .select(
            "file_name",
            *column_names,
            collaboration_weight().alias("weight"),
            "status",
            "record",
        )
    )
    out = Outputs(files.sparkSession, out_dir)
    out["edges"].write(validated.where(is_valid).drop("status", "record"))
    out["quarantine"].write(
        validated.where(~is_valid).select("file_name", "status", "record")
    )
    return validated.drop("record")


def reconcile_edge_files(
    files: DataFrame, data: DataSource, out: Outputs
) -> tuple[Graph, DataFrame]:
    """Return the loaded network and, per file, the record count for each of ``EDGE_STATUSES`` and the total weight.

    Fields are read by position as two ids and two counts. A count may be a decimal or missing, and both
    endpoints must exist in ``author_nodes``. Writes the tables ``vertices`` and ``edges``, and the
    reports ``left_out`` and ``unparsed_vertices``; the latter holds the vertex file rows that have no id.
    File names can repeat across subfolders, so ``file_name`` holds the file's ``path`` throughout.
    """
    spark = files.sparkSession
    files = files.withColumn("file_name", F.col("path"))
    vertices = out["vertices"].write(
        read_table(spark, data, "author_nodes").dropna(subset="author_id")
    )
    ids = {
        endpoint: parse_non_negative_int(name, MAX_EDGE_DIGITS)
        for endpoint, name in zip(ENDPOINT_COLUMNS, EDGE_ID_COLUMNS)
    }
    counts = {
        name: F.regexp_extract(name, DECIMAL_COUNT_PATTERN, 0).try_cast("double")
        for name in EDGE_COUNT_COLUMNS
    }
    is_malformed = [
        count.isNull() & (F.col(name) != EXTERNAL_TITLE)
        for name, count in counts.items()
    ]
    status_conditions = [
        F.size("fields") != len(ids) + len(counts),
        F.expr("src IS NULL OR dst IS NULL"),
        is_malformed[0] | is_malformed[1],
        F.col("is_dangling"),
        F.lit(True),
    ]
    records = (
        parse_csv_records(files)
        .select("*", *unpack_array("fields", [*EDGE_ID_COLUMNS, *EDGE_COUNT_COLUMNS]))
        .withColumns(ids)
    )
    validated = stash(
        Graph(vertices.selectExpr("author_id AS id").distinct(), records)
        .flag_dangling()
        .withColumn(
            "outcome", F.coalesce(*map(F.when, status_conditions, EDGE_STATUSES))
        )
        .withColumns(counts)
        .select(
            "file_name",
            *ENDPOINT_COLUMNS,
            *EDGE_COUNT_COLUMNS,
            collaboration_weight().alias("weight"),
            "outcome",
            "record",
        )
    )
    is_loaded = F.col("outcome") == "loaded"
    network = Graph(
        vertices.withColumnRenamed("author_id", "id"),
        validated.where(is_loaded).drop("outcome", "record"),
    )
    out.write(
        tables={"edges": rename_endpoints_for_storage(network.edges)},
        csv={
            "left_out": validated.where(~is_loaded).selectExpr(
                "file_name", "outcome AS reason", "record"
            ),
            "unparsed_vertices": read_malformed_rows(spark, data, "author_nodes"),
        },
    )
    file_stats = validated.groupBy("file_name").agg(
        *[
            F.count_if(F.col("outcome") == status).alias(status)
            for status in EDGE_STATUSES
        ],
        F.count_if(is_loaded & F.col("weight").isNull()).alias("unweighted"),
        F.sum(F.when(is_loaded, F.col("weight"))).alias("total_weight"),
    )
    return network, files.select("file_name").distinct().join(
        file_stats, "file_name", "left"
    ).fillna(0)


def _quarantine_invalid_records(
    records: DataFrame, is_valid: Column, columns: list[Column], out: Outputs
) -> tuple[DataFrame, DataFrame]:
    """Quarantine the raw text of invalid records. Return the valid records' ``columns`` and the quarantined rows."""
    parsed = stash(
        records.select(
            "file_name", *columns, F.when(~is_valid, F.col("record")).alias("record")
        )
    )
    rejected = out["quarantine"].write(parsed.select("file_name", "record").dropna())
    return parsed.where("record IS NULL").drop("record"), rejected
