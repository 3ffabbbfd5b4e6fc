"""Group linked near-duplicates into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillgraph.graph.components import connected_components
from quillgraph.graph.model import ENDPOINT_COLUMNS, Graph


def assign_component_ids(edges: DataFrame) -> DataFrame:
    """Return each endpoint ``id`` with the smallest id in its connected component as ``component``.

    ``edges`` should already be materialised with ``stash``.
    """
    vertices = edges.select(
        F.explode(F.array(*ENDPOINT_COLUMNS)).alias("id")
    ).distinct()
    return connected_components(Graph(vertices, edges)).select("id", "component")
