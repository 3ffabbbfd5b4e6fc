"""A property graph and its basic transformations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillgraph.operators.joins import lookup
from quillgraph.plans.workspace import stash

ENDPOINT_COLUMNS = ("src", "dst")


def symmetrize_edges(edges: DataFrame, flag: str | None = None) -> DataFrame:
    """Return each edge in both directions, in one pass. ``flag`` names an optional column marking reversed edges."""
    attribute_columns = [
        column for column in edges.columns if column not in ENDPOINT_COLUMNS
    ]
    directions = "array(struct(src, dst, false AS _turned), struct(dst AS src, src AS dst, true AS _turned))"
    symmetrized = edges.selectExpr(*attribute_columns, f"inline({directions})")
    return symmetrized.selectExpr(
        *edges.columns, *([f"_turned AS {flag}"] if flag else [])
    )


def canonicalize_edges(
    edges: DataFrame, src_column: str = "src", dst_column: str = "dst"
) -> DataFrame:
    """Orient each edge so that its smaller endpoint comes first."""
    return edges.withColumns(
        {
            src_column: F.least(src_column, dst_column),
            dst_column: F.greatest(src_column, dst_column),
        }
    )


@dataclass(frozen=True)
class Graph:
    """Vertices with a unique ``id`` and edges from ``src`` to ``dst``. Both may have additional columns.

    Duplicate edges and self-loops are allowed. The grouping columns in ``by`` appear in both
    DataFrames and split them into independent graphs, which every algorithm processes in one run.
    """

    vertices: DataFrame
    edges: DataFrame
    by: tuple[str, ...] = ()

    def key(self, *columns: Column | str) -> list[Column | str]:
        """Return ``columns`` prefixed with the grouping columns."""
        return [*self.by, *columns]

    def with_edges(self, edges: DataFrame) -> Graph:
        """Return a copy of the graph with its edges replaced."""
        return replace(self, edges=edges)

    def stashed(self) -> Graph:
        """Return the graph with its edges materialized for reuse across algorithms."""
        return self.with_edges(stash(self.edges))

    def at_ends(
        self, edges: DataFrame, vertex_values: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a table keyed by ``id`` to both endpoints, adding its columns as ``src_<name>`` and ``dst_<name>``."""
        value_columns = [
            column for column in vertex_values.columns if column not in self.key("id")
        ]
        for endpoint in ENDPOINT_COLUMNS:
            endpoint_values = vertex_values.withColumnsRenamed(
                {
                    "id": endpoint,
                    **{name: f"{endpoint}_{name}" for name in value_columns},
                }
            )
            edges = lookup(edges, endpoint_values, self.key(endpoint), how)
        return edges

    def triplets(self, *attributes: str) -> DataFrame:
        """Return the non-dangling edges with the given vertex ``attributes`` of both endpoints."""
        return self.at_ends(
            self.edges, self.vertices.select(self.key("id", *attributes))
        )

    def without_dangling(self) -> Graph:
        """Drop edges that reference a missing vertex."""
        return self.with_edges(
            self.at_ends(self.edges, self.vertices.select(self.key("id")), "left_semi")
        )

    def flag_dangling(self) -> DataFrame:
        """Return the edges with an ``is_dangling`` column that is true if either endpoint is a missing vertex."""
        known_vertices = self.vertices.select(
            self.key("id", F.lit(True).alias("known"))
        )
        is_dangling = F.col("src_known").isNull() | F.col("dst_known").isNull()
        return self.at_ends(self.edges, known_vertices, "left").select(
            *self.edges.columns, is_dangling.alias("is_dangling")
        )

    def subgraph(self, condition: Column) -> Graph:
        """Return the subgraph induced by the vertices that match ``condition``."""
        return replace(self, vertices=self.vertices.where(condition)).without_dangling()

    def subgraphs(self, column: str, conditions: Mapping[str, Column]) -> Graph:
        """Build one induced subgraph per named condition, grouped by ``column``, in one pass over the edges."""
        subgraph_names = F.array_compact(
            F.array(
                *[F.when(condition, name) for name, condition in conditions.items()]
            )
        )
        edges = self.at_ends(
            self.edges,
            self.vertices.select(self.key("id", subgraph_names.alias("names"))),
        )
        shared_name = F.explode(F.array_intersect("src_names", "dst_names")).alias(
            column
        )
        return Graph(
            self.vertices.withColumn(column, F.explode(subgraph_names)),
            edges.select(*self.edges.columns, shared_name),
            (*self.by, column),
        )

    def without_isolated(self) -> Graph:
        """Drop vertices that have no edges."""
        endpoints = self.edges.select(
            self.key(F.explode(F.array(*ENDPOINT_COLUMNS)).alias("id"))
        ).distinct()
        return replace(
            self, vertices=self.vertices.join(endpoints, self.key("id"), "left_semi")
        )

    def simple_edges(self, *aggregates: Column) -> DataFrame:
        """Return deduplicated undirected edges with ``src < dst``, computing ``aggregates`` over each pair's rows."""
        pairs = canonicalize_edges(self.edges.where("src != dst"))
        if aggregates:
            return pairs.groupBy(self.key(*ENDPOINT_COLUMNS)).agg(*aggregates)
        return pairs.select(self.key(*ENDPOINT_COLUMNS)).distinct()

    def adjacency(self, *aggregates: Column) -> DataFrame:
        """Return ``simple_edges`` in both directions: one row per vertex ``src`` and neighbor ``dst``."""
        return symmetrize_edges(self.simple_edges(*aggregates))

    def annotate(self, vertex_values: DataFrame, **defaults: int | float) -> DataFrame:
        """Left join a table keyed by ``id`` to the vertices, filling nulls from ``defaults``."""
        annotated = self.vertices.join(vertex_values, self.key("id"), "left")
        return annotated.withColumns(
            {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
        )
