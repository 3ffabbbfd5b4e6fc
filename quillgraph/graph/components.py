"""Connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillgraph.graph.links import laid_out
from quillgraph.graph.model import ENDPOINT_COLUMNS, Graph, symmetrize_edges
from quillgraph.operators.joins import lookup
from quillgraph.plans.workspace import pin, release, stash

HOPS_PER_PHASE = 8


def connected_components(graph: Graph) -> DataFrame:
    """Return the vertices with their ``component`` (its smallest vertex id) and its size. Ids must be integers.

    In each phase, every vertex takes the minimum hash within a few hops, and vertices with equal hashes
    are contracted. Hashes are effectively random along a path, so even a long chain shrinks by a constant
    factor per phase. The hash is collision-free on 64-bit integers, which keeps the result exact.
    """
    edges = graph.edges.select(
        graph.key(*[F.col(endpoint).cast("bigint") for endpoint in ENDPOINT_COLUMNS])
    )
    simple_edges = stash(graph.with_edges(edges).simple_edges())
    contractions = []
    while not simple_edges.isEmpty():
        neighbors = stash(_symmetrize_with_self_loops(graph, simple_edges))
        contractions.append(_propagate_min_hash(graph, neighbors))
        edges = graph.at_ends(simple_edges, contractions[-1]).select(
            graph.key(F.col("src_fused").alias("src"), F.col("dst_fused").alias("dst"))
        )
        previous_edges = simple_edges
        simple_edges = stash(graph.with_edges(edges).simple_edges())
        release(previous_edges, neighbors)
    # Resolve labels backwards from the last (smallest) phase, so one vertex join covers any number of phases.
    labels = None
    label_key = graph.key("_phase", "_label")
    for phase, contraction in reversed(list(enumerate(contractions, start=1))):
        labels = _resolve_labels(
            graph, contraction.withColumnRenamed("fused", "_label"), phase, labels
        )
    labelled_vertices = pin(
        _resolve_labels(
            graph,
            graph.vertices.withColumn("_label", F.col("id").cast("bigint")),
            0,
            labels,
        )
    )
    components = labelled_vertices.groupBy(label_key).agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(labelled_vertices, components, label_key).drop("_phase", "_label")


def _resolve_labels(
    graph: Graph, df: DataFrame, phase: int, next_phase_labels: DataFrame | None
) -> DataFrame:
    """Replace ``_label`` with the final label it is contracted into, and add the ``_phase`` in which that happens."""
    if next_phase_labels is None:
        return df.withColumn("_phase", F.lit(phase))
    label_mapping = next_phase_labels.selectExpr(
        *graph.key("id AS _label", "_label AS _last", "_phase")
    )
    resolved_columns = {
        "_label": F.coalesce("_last", "_label"),
        "_phase": F.coalesce("_phase", F.lit(phase)),
    }
    return (
        lookup(df, label_mapping, graph.key("_label"))
        .withColumns(resolved_columns)
        .drop("_last")
    )


def _symmetrize_with_self_loops(graph: Graph, simple_edges: DataFrame) -> DataFrame:
    """Return the deduplicated input edges in both directions, plus a self-loop for each endpoint."""
    symmetric_edges = symmetrize_edges(simple_edges)
    return symmetric_edges.union(
        symmetric_edges.select(graph.key("src"))
        .distinct()
        .select(graph.key("src", "src"))
    )


def _propagate_min_hash(graph: Graph, neighbors: DataFrame) -> DataFrame:
    dst_key = graph.key(F.col("dst").alias("id"))
    min_hash = F.min("fused").alias("fused")
    state = neighbors.groupBy(dst_key).agg(F.min(F.xxhash64("src")).alias("fused"))
    with laid_out(neighbors, graph.by) as links:
        for _ in range(HOPS_PER_PHASE - 1):
            state = links.carry(state).groupBy(dst_key).agg(min_hash)
        return pin(state)
