"""Input table loaders and column helpers shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.functions.text import EXTERNAL_TITLE, paper_key
from quillgraph.graph.model import ENDPOINT_COLUMNS, Graph
from quillgraph.operators.aliases import NameNormalizer
from quillgraph.sources.catalog import DataSource, read_table

FULL, INTERNAL = "full", "internal"


def is_internal(external_title: str = EXTERNAL_TITLE) -> Column:
    """Return a predicate that is true when ``job_title`` is null or differs from ``external_title``."""
    return ~F.col("job_title").eqNullSafe(external_title)


def collaboration_weight() -> Column:
    """Return the edge weight: 1 per joint paper plus 0.5 per citation, or null if either count is null."""
    return F.col("papers") + 0.5 * F.col("citations")


def read_author_graph(spark: SparkSession, data: DataSource) -> Graph:
    """Read the raw collaboration network and add a ``weight`` per edge. May contain dangling edges."""
    vertices = read_table(spark, data, "author_nodes").withColumnRenamed(
        "author_id", "id"
    )
    edges = read_table(spark, data, "collaborations").toDF(
        *ENDPOINT_COLUMNS, "papers", "citations"
    )
    return Graph(
        vertices.dropna(subset="id"), edges.withColumn("weight", collaboration_weight())
    )


def read_keyword_graph(spark: SparkSession, data: DataSource) -> Graph:
    """Read the raw keyword network. May contain dangling edges."""
    vertices = read_table(spark, data, "keyword_nodes").withColumnRenamed(
        "keyword_id", "id"
    )
    edges = read_table(spark, data, "keyword_links").toDF(
        *ENDPOINT_COLUMNS, "shared_papers"
    )
    return Graph(vertices.dropna(subset="id"), edges)


def load_author_network(spark: SparkSession, data: DataSource) -> Graph:
    """Load the collaboration network with dangling edges removed."""
    return read_author_graph(spark, data).without_dangling()


def build_scoped_graph(
    author_graph: Graph, external_title: str = EXTERNAL_TITLE
) -> Graph:
    """Return the full network and its internal-author subgraph, distinguished by the ``scope`` column."""
    return author_graph.subgraphs(
        "scope", {FULL: F.lit(True), INTERNAL: is_internal(external_title)}
    )


def value_by_scope(full: int, internal: int) -> Column:
    """Return ``full`` for rows in the full network and ``internal`` for rows in the internal subgraph."""
    return F.when(F.col("scope") == FULL, full).otherwise(internal)


def select_author_metrics(vertices: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``scope`` (if present), ``id`` as ``author_id``, and then ``columns`` from the vertices."""
    scope = ["scope"] if "scope" in vertices.columns else []
    return vertices.select(*scope, F.col("id").alias("author_id"), *columns)


def rename_endpoints_for_storage(edges: DataFrame) -> DataFrame:
    """Rename the endpoint columns to match the stored table schema."""
    return edges.withColumnsRenamed({"src": "src_id", "dst": "dst_id"})


def load_name_cleaner(spark: SparkSession, data: DataSource) -> NameNormalizer:
    """Create a ``NameNormalizer`` from the ``author_aliases`` table."""
    return NameNormalizer(read_table(spark, data, "author_aliases"))


def read_staff_names(
    spark: SparkSession, data: DataSource, column: str = "researcher"
) -> DataFrame:
    """Return the distinct staff names, trimmed but not otherwise normalized."""
    return (
        read_table(spark, data, "staff")
        .select(F.trim("researcher").alias(column))
        .distinct()
    )


def load_cleaned_staff(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each normalized staff ``name`` with its last non-null ``job_title``."""
    staff = load_name_cleaner(spark, data).clean(
        read_table(spark, data, "staff"), "researcher"
    )
    return staff.groupBy(F.col("researcher").alias("name")).agg(last_job_title())


def last_job_title() -> Column:
    """Return an aggregate expression for the last non-null ``job_title``, ordered by ``staff_no``."""
    return F.max_by(
        "job_title", F.when(F.col("job_title").isNotNull(), F.col("staff_no"))
    ).alias("job_title")


def with_paper_key(listings: DataFrame) -> DataFrame:
    """Drop listings with a null or blank title and add the ``paper`` key derived from the title."""
    return listings.where(F.trim("title") != "").withColumn("paper", paper_key("title"))
