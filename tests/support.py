"""Test helpers for writing input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quillgraph.graph.model import Graph
from quillgraph.sources.catalog import SCHEMAS
from quillgraph.sources.csv import READ_OPTIONS
from quillgraph.sources.store import Outputs

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def build_arrow_table(table_name: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    columns = dict(column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables to a folder as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return to_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns) or None)
    )


def to_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET enable_progress_bar = false")
        for table_name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def read_csv_output(spark: SparkSession, out_dir: Path, name: str) -> DataFrame:
    """Read the latest version of a job's named CSV output."""
    return spark.read.options(**READ_OPTIONS, multiLine=True).csv(
        Outputs(spark, out_dir)[name].latest().path
    )


def build_graph(
    spark: SparkSession, vertices: Iterable[int], edges: Iterable[tuple]
) -> Graph:
    """Build a graph from vertex IDs and edges. Edge weights default to 1.0."""
    weighted_edges = [(*edge, 1.0)[:3] for edge in edges]
    return Graph(
        create_dataframe(spark, [(vertex,) for vertex in vertices], "id bigint"),
        create_dataframe(
            spark, weighted_edges, "src bigint, dst bigint, weight double"
        ),
    )


def build_graph_copies(spark: SparkSession, edge_lists: list[list[tuple]]) -> Graph:
    """Build one graph per edge list, keyed by the ``copy`` column. Edge weights default to 1.0."""
    edges = [
        (copy_id, *edge, 1.0)[:4]
        for copy_id, edge_list in enumerate(edge_lists)
        for edge in edge_list
    ]
    vertices_df = create_dataframe(
        spark,
        {(edge[0], endpoint) for edge in edges for endpoint in edge[1:3]},
        "copy bigint, id bigint",
    )
    return Graph(
        vertices_df,
        create_dataframe(
            spark, edges, "copy bigint, src bigint, dst bigint, weight double"
        ),
        ("copy",),
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow. The data is sent to the JVM up front, so it scans much faster than Python rows."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    table = pa.Table.from_pylist([dict(zip(column_names, row)) for row in rows])
    return spark.createDataFrame(table if table.num_rows else [], schema)


def normalize_to_unit_mean(*values: float) -> list[float]:
    """Scale values to a mean of 1, matching how ranks are normalized."""
    return [value * len(values) / sum(values) for value in values]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle write bytes of a local-mode application."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def get_result_bytes(spark: SparkSession, job_group: str) -> int:
    """Return the total size in bytes of the task results a job group has sent to the driver."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        context.statusStore().lastStageAttempt(stage_id).resultSize()
        for stage_id in tracked_stage_ids
    )


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance=1e-9,
) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance."""
    actual = to_tuples(actual) if isinstance(actual, DataFrame | pa.Table) else actual
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _is_close(*values, tolerance) for values in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [float(f"{value:.6g}") for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected
