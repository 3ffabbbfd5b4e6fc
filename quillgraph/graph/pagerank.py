"""PageRank by repeated multiplication of a tiled adjacency matrix with a vector of vertex values.

Each step reads the state only once, so many steps fit in a single query plan between checkpoints.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillgraph.graph.matrix import TiledMatrix, Vectors, as_matrix
from quillgraph.graph.model import Graph
from quillgraph.operators.joins import lookup
from quillgraph.plans.workspace import materialize_with_metrics, release, stash
from quillgraph.sources.store import VersionedFolder

RESET_PROBABILITY = 0.15
STEPS_PER_CHECKPOINT = 6
# While residual * reset exceeds this threshold, single-precision rounding does not slow convergence.
COARSE_RESIDUAL = 3e-6

RANK_COLUMNS = ("pagerank", "previous")


def incremental_pagerank(
    graph: Graph, tolerance: float = 0.0001, reset: float = RESET_PROBABILITY
) -> DataFrame:
    """Return the vertices with their ``pagerank`` over directed, unweighted edges, counting duplicate edges.

    Each vertex starts with an increment of ``reset`` and propagates damped increments while they
    exceed ``tolerance``. The accumulated increments are normalized to a mean of 1.
    """

    def send(vectors: Vectors) -> np.ndarray:
        return np.where(
            vectors["increment"] > tolerance,
            vectors["increment"] * vectors["share"],
            0.0,
        )

    def receive(vectors: Vectors, incoming: np.ndarray) -> Vectors:
        return {"increment": incoming, "pagerank": vectors["pagerank"] + incoming}

    with as_matrix(graph) as matrix:
        state = matrix.outflows().select(
            "number", _damped_ratio("1", "outflow", reset).alias("share")
        )
        state, stale_checkpoints = (
            state.withColumns(dict.fromkeys(("increment", "pagerank"), F.lit(reset))),
            [],
        )
        while True:
            next_state = matrix.run(state, send, receive, STEPS_PER_CHECKPOINT)
            state, (max_increment,) = materialize_with_metrics(
                stash, next_state, "nvl(max(increment), 0)"
            )
            release(*stale_checkpoints)
            stale_checkpoints = [state]
            if max_increment <= tolerance:
                break
        ranks = _map_to_vertex_ids(graph, matrix, state, "pagerank")
    return graph.annotate(_normalize_ranks(graph, ranks))


def converged_pagerank(
    graph: Graph,
    weight: Column | None = None,
    progress: VersionedFolder | None = None,
    precision: float = 1e-8,
    reset: float = RESET_PROBABILITY,
) -> DataFrame:
    """Return the vertices with their unnormalized ``pagerank`` over undirected edges, to a relative ``precision``.

    Each pair of neighbors has weight 1, or the sum of a positive ``weight`` over its rows. If a
    ``progress`` folder is given, intermediate ranks are checkpointed there and later runs resume from them.
    """
    edges = (
        graph.simple_edges()
        if weight is None
        else graph.simple_edges(F.sum(weight).alias("weight"))
    )
    with as_matrix(
        graph.with_edges(edges), None if weight is None else "weight", mirrored=True
    ) as matrix:
        shares = matrix.outflows().withColumns(
            {"share": _damped_ratio("1", "outflow", reset), "kept": F.lit(0.0)}
        )
        return graph.annotate(
            _iterate_until_converged(graph, matrix, shares, progress, precision, reset)
        )


def compressed_pagerank(
    graph: Graph, precision: float = 1e-8, reset: float = RESET_PROBABILITY
) -> DataFrame:
    """Compute ``converged_pagerank`` on a graph where each vertex represents a clique of size ``members``.

    An edge connects every member of one endpoint to every member of the other. Members of a vertex share
    the same ``neighbors`` count and ``pagerank``, so both are computed without enumerating member pairs.
    """
    vertex_key = graph.key("id")
    with as_matrix(graph.with_edges(graph.simple_edges()), mirrored=True) as matrix:
        indexed = matrix.numbers.join(
            graph.vertices.select(*vertex_key, "members"), vertex_key
        )
        internal_degrees = indexed.selectExpr(
            "number", "members", "members - 1 AS neighbors"
        ).join(matrix.outflows(), "number")
        degrees = stash(
            matrix.run(
                internal_degrees,
                lambda vectors: vectors["members"],
                lambda vectors, incoming: {
                    "neighbors": vectors["neighbors"] + incoming
                },
                1,
            )
        )
        shares = degrees.withColumns(
            {
                "share": _damped_ratio("members", "neighbors", reset),
                "kept": _damped_ratio("members - 1", "neighbors", reset),
            }
        )
        ranks = _iterate_until_converged(graph, matrix, shares, None, precision, reset)
        return graph.annotate(
            _map_to_vertex_ids(
                graph, matrix, degrees, "bigint(neighbors) AS neighbors"
            ).join(ranks, vertex_key)
        )


def _iterate_until_converged(
    graph: Graph,
    matrix: TiledMatrix,
    shares: DataFrame,
    progress: VersionedFolder | None,
    precision: float,
    reset: float,
) -> DataFrame:
    """Return ``pagerank`` per ``id`` for an undirected graph, given the fractions sent (``share``) and retained (``kept``).

    The transition matrix has real eigenvalues, which allows over-relaxation by a fixed factor (Golub and
    Varga, 1961). This needs a third of the usual iterations. The final ones always run in double precision.
    """
    relaxation_factor = 2 / (1 + math.sqrt(1 - (1 - reset) ** 2))

    def send(vectors: Vectors) -> np.ndarray:
        return vectors["pagerank"] * vectors["share"]

    def receive(vectors: Vectors, incoming: np.ndarray) -> Vectors:
        unrelaxed_rank = reset + incoming + vectors["pagerank"] * vectors["kept"]
        return {
            "pagerank": vectors["previous"]
            + relaxation_factor * (unrelaxed_rank - vectors["previous"]),
            "previous": vectors["pagerank"],
            "residual": np.abs(unrelaxed_rank / vectors["pagerank"] - 1),
        }

    state = _initial_ranks(graph, matrix, shares, reset, progress)
    stale_checkpoints = []
    residual = (
        progress.read().selectExpr("nvl(max(residual), 0)").first()[0]
        if progress and progress.has()
        else 1.0
    )
    while True:
        float32_columns = RANK_COLUMNS if residual * reset > COARSE_RESIDUAL else ()
        next_state = matrix.run(
            state.drop("residual"),
            send,
            receive,
            STEPS_PER_CHECKPOINT,
            ["residual"],
            float32_columns,
        )
        state, (residual,) = materialize_with_metrics(
            stash, next_state, "nvl(max(residual), 0)"
        )
        release(*stale_checkpoints)
        stale_checkpoints = [state]
        if progress:
            progress.write(
                matrix.numbers.join(state, "number").select(
                    graph.key("id", *RANK_COLUMNS, "residual")
                )
            )
        if residual <= precision and not float32_columns:
            return _map_to_vertex_ids(graph, matrix, state, "pagerank")


def _damped_ratio(numerator: str, denominator: str, reset: float) -> Column:
    return F.when(
        F.col(denominator) > 0, (1 - reset) * F.expr(numerator) / F.col(denominator)
    ).otherwise(0.0)


def _map_to_vertex_ids(
    graph: Graph, matrix: TiledMatrix, state: DataFrame, value_expr: str
) -> DataFrame:
    """Materialize ``value_expr`` for each vertex key, then release the materialized ``state``."""
    vertex_values = stash(
        matrix.numbers.join(state, "number").select(graph.key("id", F.expr(value_expr)))
    )
    release(state)
    return vertex_values


def _initial_ranks(
    graph: Graph,
    matrix: TiledMatrix,
    shares: DataFrame,
    reset: float,
    progress: VersionedFolder | None,
) -> DataFrame:
    """Initialize ranks from the checkpoint where available, otherwise to 1 or, for isolated vertices, the final value."""
    default_rank = reset + F.expr("share * outflow + kept")
    ranks = [default_rank.alias(name) for name in RANK_COLUMNS]
    if progress and progress.has():
        saved_ranks = matrix.numbers.join(progress.read(), graph.key("id")).select(
            "number", *RANK_COLUMNS
        )
        shares = shares.join(saved_ranks, "number", "left")
        ranks = [F.coalesce(name, default_rank).alias(name) for name in RANK_COLUMNS]
    return shares.select("number", "share", "kept", *ranks)


def _normalize_ranks(graph: Graph, ranks: DataFrame) -> DataFrame:
    means = ranks.groupBy(*graph.by).agg(F.avg("pagerank").alias("mean"))
    if graph.by:
        ranks = lookup(ranks, means, graph.by)
    else:
        ranks = ranks.withColumn("mean", F.lit(means.first()["mean"]))
    return ranks.withColumn("pagerank", F.col("pagerank") / F.col("mean")).drop("mean")
