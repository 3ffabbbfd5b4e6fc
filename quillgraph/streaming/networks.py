"""Streaming jobs that update the author and keyword networks as new edges arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.functions.keywords import KEYWORD_SEPARATOR
from quillgraph.functions.text import NO_KEYWORDS, digest
from quillgraph.graph.model import ENDPOINT_COLUMNS, canonicalize_edges
from quillgraph.jobs.common import read_author_graph
from quillgraph.jobs.keywords import keyword_pairs
from quillgraph.registry import job
from quillgraph.sources.catalog import DataSource, stream_table
from quillgraph.sources.store import KeyedTable, Outputs, merge_by_sum
from quillgraph.streaming.runner import (
    FILES_PER_BATCH,
    upsert_stream,
    build_source_options,
)
from quillgraph.streaming.state import first_seen

DEGREES_SCHEMA = "author_id bigint, total_degree bigint, partners bigint"
KEYWORD_EDGES_SCHEMA = "keyword_a string, keyword_b string, shared_papers bigint"


@job
def stream_author_degrees(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each author's degree and distinct partner count in the ``degrees`` table as collaborations arrive."""
    graph = read_author_graph(spark, data)
    outputs = Outputs(spark, out_dir)
    degrees = KeyedTable(
        outputs["degrees"],
        DEGREES_SCHEMA,
        ["author_id"],
        merge_by_sum("total_degree", "partners"),
    )

    def compute_degree_deltas(batch_df: DataFrame) -> DataFrame:
        endpoints = (
            graph.with_edges(batch_df)
            .without_dangling()
            .edges.withColumn("author_id", F.explode(F.array(*ENDPOINT_COLUMNS)))
        )
        is_pair = F.col("is_pair")
        return endpoints.groupBy("author_id").agg(
            F.count_if(~is_pair).alias("total_degree"),
            F.count_if(is_pair).alias("partners"),
        )

    collaborations = stream_table(
        spark, data, "collaborations", build_source_options(files_per_batch)
    )
    edges = collaborations.select("src_id", "dst_id").toDF(*ENDPOINT_COLUMNS)
    new_pairs = first_seen(canonicalize_edges(edges.where("src != dst")))
    edge_events = edges.withColumn("is_pair", F.lit(False)).union(
        new_pairs.withColumn("is_pair", F.lit(True))
    )
    author_names = graph.vertices.selectExpr("id AS author_id", "author_name")
    return author_names.join(
        upsert_stream(edge_events, outputs, degrees, compute_degree_deltas), "author_id"
    )


@job
def stream_keyword_pairs(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    separator: str = KEYWORD_SEPARATOR,
) -> DataFrame:
    """Maintain keyword co-occurrence counts in the ``edges`` table, ignoring duplicate papers."""
    outputs = Outputs(spark, out_dir)
    edges = KeyedTable(
        outputs["edges"],
        KEYWORD_EDGES_SCHEMA,
        ["keyword_a", "keyword_b"],
        merge_by_sum("shared_papers"),
    )
    records = stream_table(
        spark, data, "repository_records", build_source_options(files_per_batch)
    )
    papers = records.where(F.col("keywords") != NO_KEYWORDS).select(
        digest("title").alias("title"), "keywords"
    )
    return upsert_stream(
        first_seen(papers), outputs, edges, partial(keyword_pairs, separator=separator)
    )
