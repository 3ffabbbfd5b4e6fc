"""Louvain community detection (Blondel et al., 2008) with Leiden refinement (Traag et al., 2019).

On each level, all vertices evaluate their neighbouring communities in parallel. Those that can improve
modularity are *active*, and a subset moves in each sweep until few remain. Each community is then refined
into connected subcommunities (*parts*), and every part is contracted into one vertex of the next level.
There it can move as a unit, which is how a community splits. Active vertices join no part, so they stay free
to move, while settled ones are never evaluated individually again. The algorithm stops when no vertex is active
and no part grows. No rule depends on the size of a gain, so dense graphs are handled as well as sparse ones,
and all levels use the same joins.

A level is a table of links in both directions, whose weights sum to 1 within each *trial* (one attempt
on one graph). Each vertex has a self-loop holding the total weight of its internal links.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillgraph.graph.links import PartitionedLinks, laid_out
from quillgraph.graph.model import ENDPOINT_COLUMNS, Graph
from quillgraph.operators.joins import with_hash_join_hint, lookup
from quillgraph.operators.ranking import value_with_max_weight
from quillgraph.plans.sizing import sized_to
from quillgraph.plans.workspace import materialize_with_metrics, pin, release, stash

DEFAULT_ATTEMPTS = 16
# The effect of move order averages out over this many links of equal weight.
STABLE_MIN_LINKS = 2000
# Sweep a level until the active vertices are at most this fraction of those about to merge, or up to MAX_SWEEPS times.
CONVERGED_ACTIVE_FRACTION = 0.2
MAX_SWEEPS = 10
# Maximum number of hops from a vertex to the leader of its part.
MAX_REFINEMENT_HOPS = 4

VERTEX_KEY = ["trial", "id"]


class SweepStats(NamedTuple):
    """Counts for one sweep: ``vertices`` evaluated, those still ``active``, and those ``joining`` a part."""

    vertices: int
    active: int
    joining: int


def louvain(
    graph: Graph,
    weight: Column | None = None,
    attempts: int = DEFAULT_ATTEMPTS,
    start: Column | None = None,
) -> DataFrame:
    """Return the non-isolated vertices with their ``community``, its size and their graph's ``modularity``.

    Each pair of neighbours has weight 1, or the sum of a positive ``weight`` over its edge rows. Each
    community is connected and identified by its smallest id. Vertices with the same value of ``start``
    begin in the same community, which allows a warm start from earlier results.

    When a few links hold much of a graph's weight, the result depends on the move order. Such a graph gets
    up to ``attempts`` parallel trials, more as the weight is more concentrated, and the best one is kept.
    """
    graph_key = F.xxhash64(F.lit(0), *graph.by).alias("graph")
    link_weight = (F.lit(1.0) if weight is None else F.sum(weight)).alias("weight")
    links = stash(
        graph.adjacency(link_weight).select(graph_key, *ENDPOINT_COLUMNS, "weight")
    )
    trials, (num_links,) = materialize_with_metrics(
        stash, _expand_trials(links, attempts), "nvl(sum(links), 0)"
    )
    normalized = lookup(links, trials, "graph", "inner").selectExpr(
        "graph", "trial", *ENDPOINT_COLUMNS, "weight / total AS weight"
    )
    state = normalized.groupBy("graph", "trial", F.col("src").alias("id")).agg(
        F.sum("weight").alias("strength")
    )
    if start is None:
        state = state.withColumn("label", F.col("id").cast("bigint"))
    else:
        state = state.join(
            graph.vertices.select(graph_key, "id", F.xxhash64(start).alias("label")),
            ["graph", "id"],
        )
    with sized_to(links.sparkSession, 2 * num_links):
        state = state.selectExpr(
            *VERTEX_KEY, "strength", "label", "0 AS moves", "0 AS sweep"
        )
        assignments = _detect_communities(
            normalized.drop("graph").union(state.select(*VERTEX_KEY, "id", F.lit(0.0))),
            state,
        )
    release(links)

    best_trials = (
        assignments.groupBy("trial")
        .agg(F.round(F.sum("worth"), 12).alias("modularity"))
        .join(trials, "trial")
        .groupBy("graph")
        .agg(
            value_with_max_weight("trial", "modularity").alias("trial"),
            F.max("modularity").alias("modularity"),
        )
    )
    label_key = ["trial", "label"]
    communities = assignments.groupBy(label_key).agg(
        F.min("id").alias("community"), F.count("*").alias("community_size")
    )
    best_assignments = lookup(
        lookup(assignments, best_trials, "trial", "inner"), communities, label_key
    )
    results = best_assignments.select(
        F.col("graph").alias("_graph"),
        "id",
        "community",
        "community_size",
        "modularity",
    )
    members = graph.vertices.withColumn("_graph", graph_key).join(
        results, ["_graph", "id"]
    )
    return members.select(*graph.vertices.columns, *results.columns[2:])


def _expand_trials(links: DataFrame, attempts: int) -> DataFrame:
    """Return one row per ``graph`` and ``trial``, with the graph's number of ``links`` and their ``total`` weight."""
    agg_exprs = (
        "sum(weight) AS total",
        "sum(weight * weight) AS squares",
        "count(*) AS links",
    )
    num_trials = f"least({attempts}, greatest(1, ceil({STABLE_MIN_LINKS} * (squares / total / total))))"
    totals = links.groupBy("graph").agg(*map(F.expr, agg_exprs))
    numbered = totals.selectExpr("*", f"explode(sequence(1L, {num_trials})) AS attempt")
    return numbered.selectExpr(
        "graph", "total", "links", "xxhash64(graph, attempt) AS trial"
    )


def _detect_communities(level: DataFrame, state: DataFrame) -> DataFrame:
    """Return the final ``label`` of each first-level vertex. The ``worth`` column sums to the modularity."""
    part_mappings = []
    level, (num_links,) = materialize_with_metrics(
        stash, _described(level, state), "count(*)"
    )
    while True:
        prev_level = level
        with laid_out(level, ["trial"], count=num_links) as links:
            state = links.rows.where("id = dst").selectExpr(
                *VERTEX_KEY, "dst_strength AS strength", "start.*"
            )
            moves, stats = _run_local_moving(links, state)
            if not stats.active and not stats.joining:
                assignments = stash(_unfold_labels(moves, part_mappings))
                release(prev_level, *part_mappings)
                return assignments
            part_mappings.append(stash(_refine_communities(moves, stats.vertices)))
            level, (num_links,) = materialize_with_metrics(
                stash,
                _described(*_contract_graph(links, part_mappings[-1])),
                "count(*)",
            )
        release(prev_level)


def _described(level: DataFrame, state: DataFrame) -> DataFrame:
    """Annotate links with the strength of ``dst``, and a ``bond`` score if ``dst`` would gain by merging into ``src``.

    A vertex only merges into a stronger one, with a hash breaking ties between similar strengths. This rules
    out cycles and keeps merge chains short. Each vertex's self-loop stores its initial state in ``start``.
    """
    rank = "floor(log2(strength)) + xxhash64(id, trial, sweep) / 2e19 AS rank"
    vertex_attrs = state.selectExpr(
        *VERTEX_KEY, "strength", rank, "struct(label, moves, sweep) AS start"
    )
    triplets = Graph(state, level, ("trial",)).at_ends(
        level, vertex_attrs.hint("shuffle_hash")
    )
    gain = "weight - src_strength * dst_strength"
    # Break ties between bonds by highest rank, so that a clique merges into one part in a single step.
    bond = f"if(src_rank > dst_rank AND {gain} >= 0, ({gain}) * (1 + src_rank * 1e-6), NULL) AS bond"
    return triplets.selectExpr(
        "trial",
        *ENDPOINT_COLUMNS,
        "weight",
        "dst_strength",
        bond,
        "if(src = dst, dst_start, NULL) AS start",
    )


def _run_local_moving(
    links: PartitionedLinks, state: DataFrame
) -> tuple[DataFrame, SweepStats]:
    """Move active vertices until few remain. Return the last sweep's moves, not yet applied, and its stats."""
    for _ in range(MAX_SWEEPS):
        moves, counts = materialize_with_metrics(
            pin,
            _choose_moves(links, state),
            "count(*)",
            "count_if(is_active)",
            "count(partner)",
        )
        stats = SweepStats(*counts)
        if stats.active <= CONVERGED_ACTIVE_FRACTION * stats.joining:
            break
        state = moves.selectExpr(
            *VERTEX_KEY, "strength", "next_label AS label", "moves", "sweep"
        )
    return moves, stats


def _choose_moves(links: PartitionedLinks, state: DataFrame) -> DataFrame:
    """Return each vertex's ``label``, ``worth``, ``next_label`` and, if it is settled, a ``partner`` to merge into.

    If all vertices moved at once, neighbours would swap communities. Moves between two communities therefore
    alternate direction from one sweep to the next, and a vertex that stays active backs off as its ``moves`` grow.
    """
    volumes = state.groupBy("trial", "label").agg(F.sum("strength").alias("volume"))
    messages = links.carry(
        lookup(state, with_hash_join_hint(volumes, links.count), ["trial", "label"])
    )
    if links.hubs is None:
        # Without skew each vertex's messages fit in one task, so one shuffle serves both aggregations.
        messages = messages.repartition("trial", "dst")
    label_weights = messages.groupBy("trial", "dst", "sweep", "label").agg(
        F.expr("sum(weight) AS pull"),
        F.expr("max(volume) AS volume"),
        F.expr("max(dst_strength) AS dst_strength"),
        F.expr(
            "sum(if(id = dst, weight - dst_strength * dst_strength, NULL)) AS inner_worth"
        ),
        F.expr("max(if(id = dst, moves, NULL)) AS moves"),
        F.expr("max_by(id, bond) AS partner"),
    )
    candidates = label_weights.selectExpr(
        "*",
        "pull - dst_strength * volume - nvl(inner_worth, 0) AS appeal",
        "moves IS NOT NULL AS is_own",
    )
    label_order = "(xxhash64({}, trial, sweep div 2) ^ -(sweep % 2))".format
    # Among gains that differ only by rounding, prefer the label furthest in this sweep's direction. In the first sweep
    # the jitter can halve or double a gain, or else all trials would follow the heaviest links to the same local optimum.
    jitter = f"({label_order('label')} / 9e18)"
    score = f"if(sweep = 0, appeal * pow(2, {jitter}), appeal + dst_strength * {jitter} * 1e-11)"
    best = candidates.groupBy("trial", F.expr("dst AS id")).agg(
        F.expr("max(dst_strength) AS strength"),
        F.expr("max(sweep) AS sweep"),
        F.expr("max(if(is_own, label, NULL)) AS label"),
        F.expr("max(if(is_own, partner, NULL)) AS partner"),
        F.expr("max(if(is_own, appeal, NULL)) AS own_appeal"),
        F.expr("max(appeal + inner_worth) AS worth"),
        F.expr("max(moves) AS moves"),
        F.expr("max(appeal) AS appeal"),
        F.expr(f"max_by(label, {score}) AS wanted"),
    )
    # A singleton community has a modularity gain (``appeal``) of 0.
    is_active = "greatest(appeal, 0) > own_appeal + strength * 1e-9"
    is_move_allowed = (
        f"(appeal <= 0 OR {label_order('wanted')} > {label_order('label')})"
    )
    should_move = f"{is_active} AND {is_move_allowed} AND pmod(xxhash64(id, trial, sweep), moves + 3) < 3"
    return best.selectExpr(
        *VERTEX_KEY,
        "strength",
        "label",
        "worth",
        f"{is_active} AS is_active",
        f"if({is_active}, NULL, partner) AS partner",
        f"if({should_move}, if(appeal > 0, wanted, xxhash64(id, sweep)), label) AS next_label",
        f"if({is_active}, moves + int({should_move}), 0) AS moves",
        "sweep + 1 AS sweep",
    )


def _refine_communities(moves: DataFrame, vertices: int) -> DataFrame:
    """Set each vertex's ``part`` to the leader reached by following partners for up to ``MAX_REFINEMENT_HOPS`` hops."""
    partners = with_hash_join_hint(
        moves.selectExpr("trial", "id AS part", "partner"), vertices
    )
    resolved = moves.withColumn("part", F.col("id"))
    for _ in range(MAX_REFINEMENT_HOPS):
        resolved = lookup(
            resolved.withColumn("part", F.expr("nvl(partner, part)")).drop("partner"),
            partners,
            ["trial", "part"],
        )
    return resolved.selectExpr(
        *VERTEX_KEY,
        "nvl2(partner, id, part) AS part",
        "strength",
        "next_label",
        "moves",
        "sweep",
    )


def _contract_graph(
    links: PartitionedLinks, parts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Contract each part into a vertex with its leader's ``next_label``. Return the next level and its state."""
    state = parts.groupBy("trial", F.expr("part AS id")).agg(
        F.expr("sum(strength) AS strength"),
        F.expr("max(if(id = part, next_label, NULL)) AS label"),
        F.expr("max(moves) AS moves"),
        F.expr("max(sweep) AS sweep"),
    )
    with_src_part = links.carry(parts.selectExpr(*VERTEX_KEY, "part AS src_part"))
    dst_parts = parts.selectExpr("trial", "id AS dst", "part AS dst_part")
    with_parts = lookup(with_src_part, dst_parts.hint("shuffle_hash"), ["trial", "dst"])
    by_part_pair = with_parts.groupBy(
        "trial",
        *[F.col(f"{endpoint}_part").alias(endpoint) for endpoint in ENDPOINT_COLUMNS],
    )
    return by_part_pair.agg(F.sum("weight").alias("weight")), state


def _unfold_labels(moves: DataFrame, part_mappings: list[DataFrame]) -> DataFrame:
    """Map the last level's labels back to the first-level vertices. Only a part's leader keeps its ``worth``."""
    assignments = moves.select(*VERTEX_KEY, "label", "worth")
    for parts in reversed(part_mappings):
        members = lookup(
            parts, assignments.withColumnRenamed("id", "part"), ["trial", "part"]
        )
        assignments = members.selectExpr(
            *VERTEX_KEY, "label", "if(id = part, worth, NULL) AS worth"
        )
    return assignments
