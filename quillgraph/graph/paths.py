"""Multi-source shortest paths using Brandes' algorithm (2001), with one join per hop.

Sources are processed in batches, identified by ``convoy``. A row holds a batch's state for one vertex at one
distance, with a separate column (*lane*) per source, so the sources share the cost of traversing a link
(Then et al., 2014). Distances are processed in *buckets* of a few hops, one Spark job each. A link may
represent a contracted chain of edges. Messages on it are deferred until their distance is reached, and
distances with no messages are skipped (Dial, 1969), so cost does not depend on link length.

Few of a vertex's links lead back towards a source. The forward pass therefore records each row's predecessors in
a Bloom filter (``senders``) with one hashed bit per vertex, and the backward pass sends only to those that match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillgraph.graph.links import laid_out
from quillgraph.graph.model import ENDPOINT_COLUMNS, Graph, symmetrize_edges
from quillgraph.operators.joins import lookup
from quillgraph.plans import sizing
from quillgraph.plans.evaluation import with_codegen_barrier
from quillgraph.plans.workspace import release, stash

# With more lanes, the generated code grows too large for the JVM to compile well.
MAX_LANES = 12
BUCKET_HOPS = 6
MAX_BROADCAST_LINKS = 1_000_000
MAX_ROWS_PER_TASK = 1_000_000
# A step has far more groups than fit in the first-level aggregation hash map, which Spark would probe for every row.
STEP_SPARK_CONF = {"spark.sql.codegen.aggregate.map.twolevel.enabled": "false"}

# Row roles: on the current frontier, one hop behind it, further behind, or pending at a later distance.
FRONT, RECENT, OLD, WAITING = range(4)
# Link kinds: propagate the row, retain it, or mark its vertex as settled so that longer paths to it are discarded.
SEND, KEEP, SETTLE = range(3)
SELF_LOOP_TRANSITIONS = (
    (FRONT, KEEP),
    (FRONT, SETTLE),
    (RECENT, KEEP),
    (RECENT, SETTLE),
    (OLD, KEEP),
    (WAITING, KEEP),
)


class DistanceBucket(NamedTuple):
    """The ``rows`` whose distance is between ``nearest`` and ``farthest``, inclusive."""

    nearest: int
    farthest: int
    rows: DataFrame


class SearchStep(NamedTuple):
    """Column expressions that define one hop of the search.

    ``role`` and ``prepared`` are added before the join with the links, and ``takes`` filters the joined rows.
    These are grouped by destination and ``arrival``, aggregated with ``sums`` and filtered by ``survives``.
    """

    role: Column
    prepared: dict[str, Column]
    takes: Column
    arrival: list[Column]
    sums: list[Column]
    survives: Column


def build_search_links(graph: Graph) -> DataFrame:
    """Materialize the links for ``PathSearch`` from undirected edges with ``length`` and vertices with ``is_watched``.

    Both endpoints of any edge longer than 1 must be watched. Parallel edges count as distinct paths.
    """
    columns = graph.key("src", "dst", "role", "kind", "length", "is_watched")
    send_links = symmetrize_edges(graph.edges).selectExpr(
        "*", f"{FRONT} AS role", f"{SEND} AS kind", "false AS is_watched"
    )
    self_loops = graph.vertices.selectExpr(
        *graph.key("id AS src", "id AS dst", "0 AS length", "is_watched")
    )
    transition_links = self_loops.selectExpr(
        "*",
        f"inline(array({', '.join(map(str, SELF_LOOP_TRANSITIONS))})) AS (role, kind)",
    )
    # A unit-length link leads back at most one hop. Only longer links can revisit a vertex reached before that.
    watched_settle_links = self_loops.where("is_watched").selectExpr(
        "*", f"{OLD} AS role", f"{SETTLE} AS kind"
    )
    return stash(
        reduce(
            DataFrame.union,
            [
                links.select(columns)
                for links in (send_links, transition_links, watched_settle_links)
            ],
        )
    )


class PathSearch:
    """Shortest-path search from ``sources``, which have ``id``, ``max_hops`` and any additional columns.

    An optional ``locality`` column only affects how sources are batched. Nearby sources reach a vertex
    at similar distances, so batching them together produces fewer rows.
    """

    def __init__(self, graph: Graph, links: DataFrame, sources: DataFrame):
        self._graph = graph
        self._links = links
        self._key = graph.key("convoy", "id", "hops")
        self._convoys = _convoys(sources)
        batch_stats = self._convoys.selectExpr(
            "count(*)", "max(size(sources))", "min(max_hops)", "max(max_hops)"
        )
        self._count, num_lanes, self._lowest_limit, self._highest_limit = (
            batch_stats.first()
        )
        self._lanes = range(num_lanes or 1)
        self._link_count = links.count()
        self._stored = [self._convoys]
        #: Number of rows the search has materialized.
        self.rows = 0
        initial_state = self._convoys.select(
            *graph.key("convoy"), F.posexplode("sources").alias("lane", "id")
        )
        path_counts = self._each("double(lane = {lane}) AS paths{lane}")
        initial_state = initial_state.withColumn("hops", F.lit(0)).selectExpr(
            *self._key, *path_counts, "0L AS senders"
        )
        # Each lane holds the number of shortest paths, or 0 if its source is at a different distance.
        self._buckets = [
            DistanceBucket(0, 0, initial_state),
            *(self._walk_out(initial_state) if self._count else ()),
        ]

    def reached(self) -> DataFrame:
        """Return all rows joined with their source and vertex columns, as input for ``visits``."""
        return self._described(
            reduce(DataFrame.union, [bucket.rows for bucket in self._buckets])
        )

    def visits(self, rows: DataFrame) -> DataFrame:
        """Explode the lanes into one row per ``source`` and reached vertex, with ``lane``, ``hops`` and ``paths``.

        Rows from ``walk_back`` also get ``dependency``: the vertex's share of the source's paths to all vertices beyond it.
        """
        dependency = (
            ", paths{lane} * beyond{lane} AS dependency"
            if "beyond0" in rows.columns
            else ""
        )
        lane_structs = ", ".join(
            self._each(f"struct(paths{{lane}} AS paths{dependency})")
        )
        exploded = rows.selectExpr(
            "*", f"posexplode(array({lane_structs})) AS (lane, visit)"
        ).where("visit.paths > 0")
        return exploded.selectExpr("*", "get(sources, lane) AS source", "visit.*")

    def walk_back(
        self, demand: Column, external_demand: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Run the backward pass. Return ``credit`` (dependency summed over sources) per ``id`` and the watched vertices' rows.

        ``demand`` is the number of pairs that a source and a vertex represent, computed from their columns and ``hops``.
        ``external_demand`` adds, for selected visits, the ``per_path`` demand that continues to vertices outside the graph.
        """
        beyond_columns = self._each("beyond{lane}")
        zero_columns = dict.fromkeys([*beyond_columns, "credit"], F.lit(0.0))
        value_columns = [
            *self._each("paths{lane}"),
            *beyond_columns,
            "demand",
            "credit",
            "senders",
        ]
        # Sending a row adds its own demand to its ``beyond`` columns, so subtract it again for the output.
        without_own_demand = self._each(
            "if(paths{lane} > 0, beyond{lane} - demand / paths{lane}, 0)"
        )
        restored_beyond = dict(zip(beyond_columns, map(F.expr, without_own_demand)))

        def init_backward_state(rows: DataFrame) -> DataFrame:
            return (
                self._described(rows)
                .withColumns({**zero_columns, "demand": demand})
                .select(*self._key, *value_columns)
            )

        finished = [init_backward_state(self._buckets[0].rows)]
        pending = []
        for nearest, farthest, rows in reversed(self._buckets[1:]):
            state = reduce(DataFrame.union, pending, init_backward_state(rows))
            if external_demand is not None:
                lane_demand = self._each("if(lane = {lane}, per_path, 0)")
                bucket_demand = external_demand.where(
                    F.col("hops").between(nearest, farthest)
                )
                state = state.union(
                    bucket_demand.selectExpr(
                        *self._key, *self._each("0D"), *lane_demand, "0D", "0D", "0L"
                    )
                )
            # Rows at the nearest distance are sent with the next bucket, which contains their receivers.
            steps = (
                farthest - nearest + (2 if nearest == self._buckets[1].nearest else 1)
            )
            state = state.withColumn("wait", F.expr(f"{farthest + 1} - hops"))
            result = self._run(state, self._step_back(), steps)
            finished.append(
                result.where("wait IS NULL")
                .withColumns(restored_beyond)
                .select(*self._key, *value_columns)
            )
            pending = [
                result.where("wait IS NOT NULL").select(*self._key, *value_columns)
            ]
        rows = reduce(DataFrame.union, finished)
        credits = rows.where("convoy IS NULL").select(self._graph.key("id", "credit"))
        return credits, self._described(rows.where("convoy IS NOT NULL"))

    def release(self) -> None:
        """Release the search's materialized data. Call this only once its results will not be read again."""
        release(*self._stored)

    def _described(self, rows: DataFrame) -> DataFrame:
        with_sources = lookup(rows, self._convoys, self._graph.key("convoy"), "inner")
        return lookup(
            with_sources, self._graph.vertices, self._graph.key("id"), "inner"
        )

    def _walk_out(self, state: DataFrame) -> Iterator[DistanceBucket]:
        distance = 0
        while distance < self._highest_limit:
            nearest = distance + 1
            steps = min(BUCKET_HOPS, self._highest_limit - distance)
            rows = self._run(
                state.withColumn("wait", F.col("hops") - distance),
                self._step_out(),
                steps,
            ).drop("wait")
            distance += steps
            if distance > self._lowest_limit:
                with_limits = lookup(rows, self._convoys, self._graph.key("convoy"))
                rows = with_limits.where("hops <= max_hops").select(rows.columns)
            is_new = f"hops BETWEEN {nearest} AND {distance}"
            bucket_stats = rows.selectExpr(
                f"count_if({is_new})", f"max(if({is_new}, hops, 0))", "max(hops)"
            )
            new_row_count, farthest, max_distance = bucket_stats.first()
            if new_row_count:
                self.rows += new_row_count
                yield DistanceBucket(nearest, farthest, rows.where(is_new))
            if max_distance is None or max_distance < distance:
                return
            state, pending = self._carried_over(rows, distance)
            if max_distance > distance:
                self._stored.append(pending := stash(pending))
                state = state.union(pending)
            if farthest < distance:
                next_distance = pending.agg(F.min("hops")).first()[0]
                if next_distance is None:
                    return
                distance = next_distance - 1

    def _carried_over(
        self, rows: DataFrame, distance: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows that can still settle a vertex, and pending rows on long links with no shorter path yet."""
        watched_ids = self._graph.vertices.where("is_watched").select(
            self._graph.key("id")
        )
        watched_rows = lookup(
            rows.where(f"hops <= {distance}"),
            watched_ids,
            self._graph.key("id"),
            "left_semi",
        )
        join_key = self._graph.key("convoy", "id")
        known_paths = watched_rows.groupBy(join_key).agg(
            *map(F.expr, self._each("max(paths{lane}) AS known{lane}"))
        )
        unsettled_paths = self._each(
            "if(known{lane} > 0, 0, paths{lane}) AS paths{lane}"
        )
        pending = lookup(
            rows.where(f"hops > {distance}"), known_paths, join_key
        ).selectExpr(*self._key, *unsettled_paths, "senders")
        settling_rows = rows.where(f"hops IN ({distance - 1}, {distance})").union(
            watched_rows.where(f"hops < {distance - 1}")
        )
        return settling_rows.withColumn("senders", F.expr("0L")), pending.where(
            self._any("paths{lane} > 0")
        )

    def _step_out(self) -> SearchStep:
        """Build the forward step. In settled lanes, a large negative factor cancels any incoming path counts."""
        path_counts = self._each(
            "greatest(sum(paths{lane} * factor), 0) AS paths{lane}"
        )
        return SearchStep(
            role=F.expr(f"if(wait > 0, {WAITING}, least(-wait, {OLD}))"),
            prepared={},
            # A row without senders is already materialized, so retain it only while it can still settle its vertex.
            takes=F.expr(
                f"kind != {KEEP} OR senders != 0 OR role = {FRONT} OR is_watched"
            ),
            arrival=[
                F.col("convoy"),
                F.expr(f"if(kind = {SETTLE}, hops - wait + 1, hops + length) AS hops"),
                F.expr(f"if(kind = {SETTLE}, 0, wait + length - 1) AS wait"),
            ],
            sums=[
                *map(
                    F.expr,
                    [
                        *path_counts,
                        f"nvl(bit_or(if(kind = {KEEP}, senders, src_bit)), 0) AS senders",
                    ],
                )
            ],
            survives=self._any("paths{lane} > 0"),
        )

    def _step_back(self) -> SearchStep:
        """Build the backward step. Frontier rows send their demand per path and emit their credit with a null ``convoy``."""
        is_frontier = f"role = {FRONT}"
        updated_beyond = self._each(
            "if(wait <= 0, if(paths{lane} > 0, beyond{lane} + demand / paths{lane}, 0), beyond{lane})"
        )
        dependency = " + ".join(self._each("paths{lane} * beyond{lane}"))
        # Rows of unwatched vertices are no longer needed once they have been sent.
        is_credit_only = (
            f"kind = {SETTLE} OR (kind = {KEEP} AND {is_frontier} AND NOT is_watched)"
        )
        aggregates = [
            *self._each("nvl(sum(paths{lane} * keeps), 0) AS paths{lane}"),
            *self._each("nvl(sum(beyond{lane}), 0) AS beyond{lane}"),
            "nvl(sum(demand * keeps), 0) AS demand",
            f"nvl(sum(if(kind = {SETTLE}, dependency, credit)), 0) AS credit",
            f"nvl(bit_or(if(kind = {KEEP}, senders, 0)), 0) AS senders",
        ]
        return SearchStep(
            role=F.expr(f"if(wait <= 0, {FRONT}, {WAITING})"),
            prepared={
                "dependency": F.expr(dependency),
                **dict(zip(self._each("beyond{lane}"), map(F.expr, updated_beyond))),
            },
            takes=F.expr("senders & dst_bit = dst_bit"),
            arrival=[
                F.expr(f"if({is_credit_only}, NULL, convoy) AS convoy"),
                F.expr(f"if({is_credit_only}, 0, hops - length) AS hops"),
                F.expr(
                    f"if({is_frontier} AND kind != {SEND}, NULL, wait + length - 1) AS wait"
                ),
            ],
            sums=[*map(F.expr, aggregates)],
            survives=F.expr("convoy IS NULL OR wait > 0")
            | self._any("paths{lane} > 0"),
        )

    def _run(self, state: DataFrame, step: SearchStep, num_steps: int) -> DataFrame:
        """Apply ``step`` ``num_steps`` times in one job and materialize the result."""
        group_key = self._graph.key("task", F.col("dst").alias("id"), *step.arrival)
        derived_columns = {"role": step.role, **step.prepared}
        output_filter = with_codegen_barrier(step.survives)
        # Non-nullable lanes halve the number of arguments in the generated code, so the JVM compiles it well.
        state = state.fillna(
            0.0, [name for name, dtype in state.dtypes if dtype == "double"]
        )
        with sizing.applied(state.sparkSession, STEP_SPARK_CONF), self._carrier(
            state
        ) as (state, join_links):
            for _ in range(num_steps):
                messages = join_links(state.withColumns(derived_columns)).where(
                    step.takes
                )
                state = messages.groupBy(group_key).agg(*step.sums).where(output_filter)
            self._stored.append(stash(state.drop("task")))
        return self._stored[-1].select(
            *self._key, "wait", *state.columns[len(group_key) :]
        )

    @contextmanager
    def _carrier(
        self, state: DataFrame
    ) -> Iterator[tuple[DataFrame, Callable[[DataFrame], DataFrame]]]:
        """Yield the state with a ``task`` assigned to each batch, and a function that joins its rows to the links.

        If the links are small enough to broadcast and there are enough batches to saturate the cluster, each batch
        stays in its partition for a whole bucket. Otherwise the rows are shuffled to their links, and the links of
        high-degree vertices are split into slices to limit skew.
        """
        spark = state.sparkSession
        role_key = self._graph.key("role")
        factors = (
            f"if(kind = {SETTLE}, -1e308D, 1D) AS factor",
            f"if(kind = {KEEP}, 1D, 0D) AS keeps",
        )
        hash_bits = [
            f"if(kind = {SEND}, shiftleft(1L, hash({endpoint})), 0) AS {endpoint}_bit"
            for endpoint in ENDPOINT_COLUMNS
        ]
        links = self._links.selectExpr("*", *factors, *hash_bits)
        if (
            self._link_count > MAX_BROADCAST_LINKS
            or self._count < sizing.get_cluster_parallelism(spark)
        ):
            with laid_out(links, role_key, states_per_vertex=self._count) as layout:
                yield state.withColumn("task", F.lit(0)), layout.carry
        else:
            num_partitions = sizing.compute_num_partitions(
                spark,
                self._count * self._link_count / len(SELF_LOOP_TRANSITIONS),
                MAX_ROWS_PER_TASK,
            )
            partitioned = state.withColumn(
                "task", (F.col("convoy") % num_partitions).cast("int")
            ).repartitionById(num_partitions, "task")
            broadcast_links = F.broadcast(links.withColumnRenamed("src", "id"))
            with sizing.sized_to(spark, self._link_count):
                yield partitioned, lambda rows: rows.join(
                    broadcast_links, [*role_key, "id"]
                )

    def _each(self, template: str) -> list[str]:
        return [template.format(lane=lane) for lane in self._lanes]

    def _any(self, template: str) -> Column:
        return F.expr(" OR ".join(self._each(template)))


def _convoys(sources: DataFrame) -> DataFrame:
    """Batch sources that match on all columns except ``id`` and ``locality`` into id arrays, keyed by ``convoy``."""
    group_columns = sources.drop("id", "locality").columns
    sort_columns = (
        [*group_columns, "locality", "id"]
        if "locality" in sources.columns
        else [*group_columns, "id"]
    )
    sorted_sources = sources.orderBy(sort_columns).withColumn(
        "turn", F.expr(f"monotonically_increasing_id() div {MAX_LANES}")
    )
    batches = sorted_sources.groupBy(*group_columns, "turn").agg(
        F.collect_list("id").alias("sources")
    )
    return stash(
        batches.drop("turn").withColumn("convoy", F.monotonically_increasing_id())
    )


def shortest_paths(graph: Graph, sources: DataFrame) -> Graph:
    """Return the subgraph within ``max_hops`` of each of the ``sources``, grouped by the ``source`` column.

    Vertices have their distance in ``hops``, the number of shortest ``paths``, their smallest predecessor
    as ``via_id``, and the source's ``dependency`` on them. Edges are the pairs of neighbors, smaller id
    first, with at least one endpoint fewer than ``max_hops`` away.
    """
    edges = stash(graph.simple_edges()).withColumn("length", F.lit(1))
    search_graph = Graph(
        graph.vertices.withColumn("is_watched", F.lit(True)), edges, graph.by
    )
    search = PathSearch(
        search_graph,
        build_search_links(search_graph),
        sources.select(graph.key("id", "max_hops")),
    )
    _, watched_rows = search.walk_back(demand=F.lit(1.0))
    visits = search.visits(watched_rows).select(
        *graph.vertices.columns, "source", "max_hops", "hops", "paths", "dependency"
    )
    visits = stash(visits)
    search.release()
    source_key = graph.key("source")
    src_visits = visits.where("hops < max_hops").selectExpr(
        *source_key, "id AS src", "hops AS src_hops"
    )
    dst_visits = visits.selectExpr(*source_key, "id AS dst", "hops AS dst_hops")
    edges_with_hops = lookup(
        lookup(symmetrize_edges(edges), src_visits, graph.key("src"), "inner"),
        dst_visits,
        [*source_key, "dst"],
    )
    forward_edges = stash(
        edges_with_hops.where(
            "src_hops < dst_hops OR (src_hops = dst_hops AND src < dst)"
        )
    )

    neighborhoods = Graph(visits.drop("max_hops"), forward_edges, tuple(source_key))
    predecessors = forward_edges.where("src_hops < dst_hops").groupBy(
        neighborhoods.key(F.col("dst").alias("id"))
    )
    edges = forward_edges.selectExpr(
        *source_key, "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return Graph(
        neighborhoods.annotate(predecessors.agg(F.min("src").alias("via_id"))),
        edges,
        neighborhoods.by,
    )
