"""Community detection by label propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillgraph.functions.text import set_digest
from quillgraph.graph.links import laid_out
from quillgraph.graph.model import ENDPOINT_COLUMNS, Graph, symmetrize_edges
from quillgraph.operators.joins import lookup
from quillgraph.operators.pairs import pairs_within
from quillgraph.operators.ranking import value_with_max_weight
from quillgraph.plans.workspace import pin, stash

STEPS_PER_CHECKPOINT = 5


def propagate_labels(
    graph: Graph, steps: int = 10, weight: Column | None = None
) -> DataFrame:
    """Return the vertices with their ``community`` (a vertex id) after exactly ``steps`` synchronous steps.

    Each edge row gives each endpoint one vote, or ``weight`` votes, for the other endpoint's label.
    The label with the most votes wins and ties go to the smallest, so the result is deterministic. The
    endpoints of an isolated edge swap labels at every step, so the result depends on the number of steps.
    """
    votes = F.count("*") if weight is None else F.sum(weight)
    weighted_links = stash(
        symmetrize_edges(graph.edges)
        .groupBy(graph.key(*ENDPOINT_COLUMNS))
        .agg(votes.alias("votes"))
    )
    initial_labels = graph.vertices.select(
        graph.key("id", F.col("id").alias("community"))
    )
    return graph.annotate(
        _run_label_propagation(graph, weighted_links, initial_labels, steps)
    ).withColumn("community", F.coalesce("community", "id"))


def propagate_labels_in_cliques(
    vertices: DataFrame, memberships: DataFrame, steps: int = 10
) -> DataFrame:
    """Run ``propagate_labels`` with one vote per neighbour, given stashed, distinct (``id``, ``clique``) rows.

    Avoids enumerating all pairs of a large clique. Among vertices that belong to exactly the same cliques, all but
    the smallest take the same label in the first step and agree from then on, so they merge into one weighted vertex.
    """
    if steps < 1:
        return vertices.withColumn("community", F.col("id"))

    def with_min_id(df: DataFrame, group_cols: list[str], output_col: str) -> DataFrame:
        return lookup(
            df, df.groupBy(group_cols).agg(F.min("id").alias(output_col)), group_cols
        )

    equivalence_classes = with_min_id(
        memberships.groupBy("id").agg(set_digest("clique").alias("cliques")),
        ["cliques"],
        "first",
    )
    representatives = stash(
        with_min_id(
            equivalence_classes.withColumn("is_first", F.expr("id = first")),
            ["first", "is_first"],
            "lead",
        )
    )
    merged_vertices = representatives.groupBy(F.col("lead").alias("id")).agg(
        F.count("*").alias("members")
    )
    cliques = (
        lookup(memberships, merged_vertices, "id", "left_semi")
        .groupBy("clique")
        .agg(F.sort_array(F.collect_list("id")))
    )
    graph = Graph(
        merged_vertices,
        pairs_within(cliques.drop("clique").toDF("ids"), "ids", *ENDPOINT_COLUMNS),
    )
    links = graph.adjacency().union(
        merged_vertices.where("members > 1").select("id", "id")
    )
    with_member_counts = lookup(
        links, merged_vertices.withColumnRenamed("id", "src"), "src"
    )
    weighted_links = stash(
        with_member_counts.selectExpr(
            *ENDPOINT_COLUMNS, "members - int(src = dst) AS votes"
        )
    )
    # In the first step every label has one vote, so the smallest wins.
    first_labels = weighted_links.groupBy(F.col("dst").alias("id")).agg(
        F.min("src").alias("community")
    )
    labels = lookup(
        representatives,
        _run_label_propagation(
            graph, weighted_links, first_labels, steps - 1
        ).withColumnRenamed("id", "lead"),
        "lead",
    )
    labelled = vertices.join(labels.select("id", "community"), "id", "left")
    return labelled.withColumn("community", F.coalesce("community", "id"))


def _run_label_propagation(
    graph: Graph, weighted_links: DataFrame, labels: DataFrame, steps: int
) -> DataFrame:
    """Propagate ``labels`` for ``steps`` steps and return the ``community`` of each ``id`` that receives ``votes``."""
    candidate_key = graph.key(F.col("dst").alias("id"), F.col("community"))
    vertex_key = graph.key(F.col("id"))
    total_votes = F.sum("votes").alias("votes")
    top_label = value_with_max_weight("community", "votes").alias("community")
    with laid_out(weighted_links, graph.by) as links:
        for step in range(1, steps + 1):
            labels = (
                links.carry(labels)
                .groupBy(candidate_key)
                .agg(total_votes)
                .groupBy(vertex_key)
                .agg(top_label)
            )
            if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
                labels = pin(labels)
    return labels
