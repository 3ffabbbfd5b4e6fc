"""Tests for the shuffle volume and reported component sizes of connected components."""

from quillgraph.graph.components import connected_components
from quillgraph.graph.model import Graph
from quillgraph.plans.sizing import applied
from tests.support import assert_same_rows, get_shuffle_write_bytes


def test_vertex_attributes_are_not_shuffled_in_every_phase(spark):
    notes_expr = "array_join(transform(sequence(1, 100), part -> sha2(concat(id, '-', part), 256)), '') AS notes"
    # The path includes edge endpoints that are missing from the vertex table.
    path_graph = Graph(
        spark.range(2000).selectExpr("id", notes_expr),
        spark.range(-5, 1998).selectExpr("id src", "id + 1 dst"),
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    with applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        components_df = connected_components(path_graph)
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 1.5 * 6400 * 2000
    assert_same_rows(
        components_df.select("component", "component_size").distinct(),
        [(0, 1999), (1999, 1)],
    )
