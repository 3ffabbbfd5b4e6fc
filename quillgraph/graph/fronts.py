"""Shortest paths by Brandes' algorithm (2001), for sources that each reach much of the graph.

One row per (source, vertex) visit would cost far more than the visit itself. Vertices are therefore split into
partitions (``part``) and sources into groups (``convoy``), and all visits of a group to a partition at one distance
are packed into one row of arrays, a *frontier*. Each hop is one shuffle, which co-locates each frontier with the
links from its partition into every other. A task holds the links into one partition and streams frontiers through
them. Messages on links longer than one hop are buffered at the receiver, and distances with no arrivals are skipped.

Sources are grouped by locality, so many in a group reach a vertex at the same distance. Their values are stored
contiguously, which compresses well and lets them be propagated along each link of that vertex together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quillgraph.graph.model import Graph, symmetrize_edges
from quillgraph.operators.joins import lookup
from quillgraph.operators.ranking import number_rows
from quillgraph.plans import sizing
from quillgraph.plans.workspace import materialize_with_metrics, release, stash

LINKS_PER_PARTITION = 8_000_000
# Source groups are sized to produce about this many visits. A source's index within its group is its *lane*.
VISITS_PER_SOURCE_GROUP = 2**20
VISITS_PER_TASK = 8_000_000
BATCH_VISITS = 2**13
BATCH_VALUES = 2**21
# Dense propagation of all lanes along a link costs this many single visits, plus this fraction of a visit per lane.
DENSE_MIN_VISITS = 3
DENSE_MIN_FRACTION = 1 / 16
# A row can be megabytes in size, so files are read and written a few rows at a time.
SPARK_CONF = {
    **sizing.LOOP_SETTINGS,
    sizing.AQE_ENABLED_KEY: "false",
    "spark.sql.parquet.columnarReaderBatchSize": "4",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "parquet.enable.dictionary": "false",
}

# A visit's key is its vertex position times the number of lanes, plus its lane.
FRONTIER_SCHEMA = "convoy bigint, part int, size bigint, next int, keys binary, values binary, waiting binary"
WATCHED_SCHEMA = (
    "watched array<struct<key bigint, paths double, demand double, dependency double>>"
)
PENDING_DTYPE = np.dtype([("key", np.int64), ("hops", np.int64), ("value", np.float64)])


class FrontierLevel(NamedTuple):
    """The materialized frontiers (``fronts``) at distance ``hops``, containing ``size`` visits in total."""

    hops: int
    size: int
    fronts: DataFrame


class TiledGraph:
    """A graph stored by partition: undirected edges with ``length``, vertices with ``is_watched`` and ``weight``."""

    def __init__(self, graph: Graph):
        self.parts = num_partitions = max(
            2, math.ceil(2 * graph.edges.count() / LINKS_PER_PARTITION)
        )
        location_exprs = (
            f"int(number % {num_partitions}) AS part",
            f"int(number div {num_partitions}) AS position",
        )
        self.vertices = stash(
            number_rows(graph.vertices, ["id"], "number").selectExpr(
                "*", *location_exprs
            )
        )
        self.width = width = max(1, math.ceil(self.vertices.count() / num_partitions))

        def pack_links(links: pa.Table) -> pa.Table:
            links = links.sort_by("src_position")
            counts = np.bincount(
                links["src_position"].to_numpy(), minlength=width
            ).astype(np.int32)
            lengths = (
                _to_binary_column(links["length"])
                if links["is_long"][0].as_py()
                else pa.nulls(1, pa.binary())
            )
            arrays = {
                "counts": _to_binary_column(counts),
                "targets": _to_binary_column(links["dst_position"]),
                "lengths": lengths,
            }
            return pa.table(
                {
                    "part": links["dst_part"][:1],
                    "origin": links["src_part"][:1],
                    **arrays,
                }
            )

        def pack_vertices(vertices: pa.Table) -> pa.Table:
            vertices = vertices.sort_by("position")
            arrays = {
                name: _to_binary_column(vertices[name])
                for name in ("weight", "is_watched")
            }
            return pa.table({"part": vertices["part"][:1], **arrays})

        links = graph.at_ends(
            symmetrize_edges(graph.edges),
            self.vertices.select("id", "part", "position"),
        )
        tiles = links.withColumn("is_long", F.col("length") > 1).groupBy(
            "src_part", "dst_part", "is_long"
        )
        tiles = tiles.applyInArrow(
            pack_links,
            "part int, origin int, counts binary, targets binary, lengths binary",
        )
        vertex_attrs = self.vertices.groupBy("part").applyInArrow(
            pack_vertices, "part int, weight binary, is_watched binary"
        )
        self.tiles = stash(tiles.unionByName(vertex_attrs, True))


class FrontierSearch:
    """Shortest-path search with no hop limit from ``sources``, which have ``id``, ``weight`` and ``locality``.

    The *demand* of a source and a vertex is the number of pairs they represent: the product of their weights.
    """

    def __init__(self, graph: TiledGraph, sources: DataFrame):
        self._graph = graph
        self._spark = sources.sparkSession
        numbered = number_rows(sources, ["locality", "id"], "number")
        num_sources = numbered.count()
        self._lanes = lanes = max(
            1, min(num_sources, VISITS_PER_SOURCE_GROUP // (graph.parts * graph.width))
        )
        self._convoys = math.ceil(num_sources / lanes)
        group_exprs = f"number div {lanes} AS convoy", f"int(number % {lanes}) AS lane"
        self._sources = stash(
            numbered.selectExpr("id AS source", "weight", *group_exprs)
        )
        self._stored, self._levels = [self._sources], []
        if num_sources:
            self._walk_out()
        #: Total number of visits stored by the search.
        self.rows = sum(level.size for level in self._levels)

    def reached(self) -> DataFrame:
        """Return ``hops`` and the shortest ``paths`` count per ``source`` (with its ``lane``) and reached watched vertex."""
        return self._watched([level.fronts for level in self._levels])

    @staticmethod
    def visits(df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, as ``reached`` and ``walk_back`` already produce one row per visit."""
        return df

    def passages(self) -> DataFrame:
        """Return each ``source``'s total demand, weighted by the number of intermediate vertices to each target."""
        frontiers = reduce(
            DataFrame.union, [level.fronts for level in self._levels]
        ).where("hops > 1")
        by_lane = frontiers.selectExpr(
            "convoy", "hops", "posexplode(reach) AS (lane, reach)"
        ).groupBy("convoy", "lane")
        sums = by_lane.agg(F.expr("sum(reach * (hops - 1)) AS passed")).join(
            self._sources, ["convoy", "lane"]
        )
        return sums.selectExpr("source", "weight * passed AS passed")

    def walk_back(
        self, external_demand: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Run the backward pass and return the ``credit`` per ``id``: its dependency summed over all sources.

        ``external_demand`` adds to selected visits the ``per_path`` demand that continues to vertices outside the
        graph. If it is given, also return the visits to watched vertices, with their ``demand`` and ``dependency``.
        """
        graph, level, outputs = self._graph, None, []
        lane_weights = F.sort_array(F.collect_list(F.struct("lane", "weight")))[
            "weight"
        ].alias("lanes")
        weights = self._to_all(
            self._stash(self._sources.groupBy("convoy").agg(lane_weights))
        )
        added = None if external_demand is None else self._addressed(external_demand)
        for hops, size, frontiers in reversed(self._levels):
            forward = frontiers.selectExpr(
                "convoy", "part", "keys AS own_keys", "values AS own_paths"
            )
            inputs = (
                [forward, weights]
                if added is None
                else [forward, weights, added.where(F.col("hops") == hops)]
            )
            prev_level, (level, _) = level, self._hop(
                _GraphPartition.back, "credit binary", hops, level, inputs, size
            )
            output_rows = level.fronts.where("convoy IS NULL OR size(watched) > 0")
            outputs.append(
                output_rows.select("convoy", "part", "hops", "watched", "credit")
            )
            if prev_level and prev_level.size > VISITS_PER_TASK:
                with sizing.applied(self._spark, SPARK_CONF):
                    outputs[-2] = self._stash(outputs[-2])
                self._stored.remove(prev_level.fronts)
                release(prev_level.fronts)
        credits = (
            reduce(DataFrame.union, outputs)
            .where("convoy IS NULL AND hops > 0")
            .select("part", "credit")
        )
        credits = credits.groupBy("part").applyInArrow(
            _sum_credits, "part int, position int, credit double"
        )
        with sizing.applied(
            self._spark,
            {**SPARK_CONF, sizing.SHUFFLE_PARTITIONS_KEY: str(2 * graph.parts)},
        ):
            credits = self._stash(credits)
        credits = credits.join(graph.vertices, ["part", "position"]).select(
            "id", "credit"
        )
        return credits, None if external_demand is None else self._watched(outputs)

    def release(self) -> None:
        """Delete the search's stored data. Call this only once its results will no longer be read."""
        release(*self._stored)

    def _walk_out(self) -> None:
        seeds = self._sources.selectExpr(
            "convoy", "lane", "source AS id", "0 AS hops", "1D AS per_path"
        )
        hops = 0
        level = None
        inputs = [self._addressed(seeds)]
        while hops is not None:
            level, next_arrival = self._hop(
                _GraphPartition.out,
                "seen binary, reach array<double>",
                hops,
                level,
                inputs,
            )
            if level.size:
                self._levels.append(level)
            hops = hops + 1 if level.size else next_arrival
            inputs = []

    def _hop(
        self,
        step_fn: Callable,
        extra_schema: str,
        hops: int,
        prev_level: FrontierLevel | None,
        inputs: list[DataFrame],
        size: int = 0,
    ) -> tuple[FrontierLevel, int | None]:
        """Advance ``prev_level`` to ``hops`` with ``step_fn``. Also return the distance of the next pending arrival."""
        graph = self._graph
        if prev_level:
            frontiers = self._to_all(
                prev_level.fronts.where("convoy IS NOT NULL").withColumnRenamed(
                    "part", "origin"
                )
            )
            local_cols = [
                name for name in ("waiting", "seen") if name in frontiers.columns
            ]
            frontiers = frontiers.withColumns(
                {
                    name: F.expr(f"if(part = origin, {name}, NULL)")
                    for name in local_cols
                }
            )
            frontiers = frontiers.where("size > 0 OR part = origin")
            inputs = [
                *inputs,
                frontiers.select(
                    "convoy", "part", "origin", "keys", "values", *local_cols
                ),
            ]
            size += prev_level.size
        buckets_per_wave = math.ceil(
            self._spark.sparkContext.defaultParallelism / graph.parts
        )
        num_buckets = min(
            self._convoys,
            buckets_per_wave
            * max(1, math.ceil(size / (buckets_per_wave * VISITS_PER_TASK))),
        )
        tiles = graph.tiles.withColumn(
            "team", F.expr(f"explode(sequence(0L, {num_buckets - 1}))")
        )
        bucketed_inputs = [
            df.withColumn("team", F.col("convoy") % num_buckets) for df in inputs
        ]
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            bucketed_inputs,
            tiles,
        )
        partitioned = combined.withColumn(
            "task", F.expr(f"int(team * {graph.parts} + part)")
        )
        partitioned = partitioned.repartitionById(
            num_buckets * graph.parts, "task"
        ).sortWithinPartitions("task", "convoy")

        schema = StructType.fromDDL(
            f"{FRONTIER_SCHEMA}, {WATCHED_SCHEMA}, {extra_schema}"
        )
        arrow_schema = to_arrow_schema(schema)
        partition_args = (
            graph.width,
            self._lanes,
            prev_level.hops if prev_level else hops,
            hops,
        )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, task_rows in groupby(
                (row for batch in batches for row in batch.to_pylist()),
                itemgetter("task"),
            ):
                groups = (
                    list(rows) for _, rows in groupby(task_rows, itemgetter("convoy"))
                )
                for frontier in step_fn(
                    _GraphPartition(next(groups), *partition_args), groups
                ):
                    yield pa.RecordBatch.from_pylist([frontier], arrow_schema)

        with sizing.applied(self._spark, SPARK_CONF):
            frontiers = partitioned.mapInArrow(process_partition, schema).withColumn(
                "hops", F.lit(hops)
            )
            frontiers, (size, next_arrival) = materialize_with_metrics(
                self._stash, frontiers, "nvl(sum(size), 0)", "nvl(min(next), -1)"
            )
        return FrontierLevel(hops, size, frontiers), (
            next_arrival if next_arrival >= 0 else None
        )

    def _addressed(self, visits: DataFrame) -> DataFrame:
        """Sum ``per_path`` by visit key and collect the pairs into ``added`` per ``convoy``, ``part`` and ``hops``."""
        located = lookup(visits, self._graph.vertices, "id", "inner").where(
            "convoy IS NOT NULL"
        )
        by_key = located.groupBy(
            "convoy", "part", "hops", F.expr(f"position * {self._lanes} + lane AS key")
        )
        sums = by_key.agg(F.sum("per_path").alias("value")).groupBy(
            "convoy", "part", "hops"
        )
        return self._stash(
            sums.agg(F.collect_list(F.struct("key", "value")).alias("added"))
        )

    def _watched(self, frontiers: list[DataFrame]) -> DataFrame:
        lanes = self._lanes
        visits = reduce(DataFrame.union, frontiers).selectExpr(
            "convoy", "part", "hops", "inline(watched)"
        )
        visits = visits.selectExpr(
            "*", f"int(key % {lanes}) AS lane", f"int(key div {lanes}) AS position"
        )
        visits = lookup(
            visits, self._sources.drop("weight"), ["convoy", "lane"], "inner"
        )
        with_ids = lookup(visits, self._graph.vertices, ["part", "position"], "inner")
        return self._stash(with_ids.drop("key", "part", "position", "number", "weight"))

    def _to_all(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "part", F.expr(f"explode(sequence(0, {self._graph.parts - 1}))")
        )

    def _stash(self, df: DataFrame) -> DataFrame:
        self._stored.append(stash(df))
        return self._stored[-1]


class _Tile(NamedTuple):
    """The links between two partitions in CSR form: per sender, its link count (``degrees``) and end offset (``ends``)."""

    degrees: np.ndarray
    ends: np.ndarray
    targets: np.ndarray
    lengths: np.ndarray

    def links(self, positions: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the outgoing links of ``positions`` in batches of (sender indices into ``positions``, link indices)."""
        for start in range(0, len(positions), BATCH_VISITS):
            batch = positions[start : start + BATCH_VISITS]
            counts = self.degrees.take(batch)
            senders = np.repeat(np.arange(len(counts)), counts)
            yield start + senders, (self.ends.take(batch) - np.cumsum(counts)).take(
                senders
            ) + np.arange(len(senders))


class _GraphPartition:
    """One partition's vertices and incoming links, for the hop from distance ``before`` to ``hops``."""

    def __init__(
        self, rows: list[dict], width: int, lanes: int, before: int, hops: int
    ):
        self._number = rows[0]["part"]
        self._width = width
        self._lanes = lanes
        self._before = before
        self._hops = hops
        self._weights = _read_array(rows, "weight", float)
        self._is_watched = _read_array(rows, "is_watched", bool)
        self._arrived = np.zeros(width * lanes)
        self._tiles = {}
        for row in rows:
            if row["counts"]:
                counts, targets, lengths = (
                    _read_array([row], name, np.int32)
                    for name in ("counts", "targets", "lengths")
                )
                self._tiles.setdefault(row["origin"], []).append(
                    _Tile(counts, np.cumsum(counts), targets, lengths)
                )

    def out(self, source_groups: Iterator[list[dict]]) -> Iterator[dict]:
        """Forward step: yield each source group's first-time visits with their shortest-path counts."""
        for rows in source_groups:
            waiting = self._receive(rows)
            seen = _read_array(rows, "seen", np.uint8)
            seen = (
                np.unpackbits(seen).view(bool)
                if len(seen)
                else np.zeros(len(self._arrived), bool)
            )
            keys = np.flatnonzero((self._arrived > 0) > seen[: len(self._arrived)])
            seen[keys] = True
            (positions, lanes), paths = self._split(keys), self._arrived[keys]
            frontier = self._front(
                rows,
                keys,
                positions,
                _downcast_counts(paths),
                waiting[~seen[waiting["key"]]],
                paths=paths,
            )
            reach = np.bincount(lanes, self._weights[positions])
            yield frontier | {
                "seen": np.packbits(seen).tobytes(),
                "reach": reach.tolist(),
            }

    def back(self, source_groups: Iterator[list[dict]]) -> Iterator[dict]:
        """Backward step: yield each source group's visits with their own plus downstream demand per path.

        A final row holds the credit summed over all groups.
        """
        credit = np.zeros(self._width)
        for rows in source_groups:
            waiting = self._receive(rows)
            keys, paths = self._unpacked(
                _get_field(rows, "own_keys"), _get_field(rows, "own_paths")
            )
            (positions, lanes), downstream = self._split(keys), self._arrived[keys]
            demand = (
                np.array(_get_field(rows, "lanes"))[lanes] * self._weights[positions]
            )
            dependency = paths * downstream
            np.add.at(credit, positions, dependency)
            metrics = {"paths": paths, "demand": demand, "dependency": dependency}
            yield self._front(
                rows, keys, positions, downstream + demand / paths, waiting, **metrics
            )
        yield {"part": self._number, "credit": credit.tobytes()}

    def _receive(self, rows: list[dict]) -> np.ndarray:
        """Accumulate a source group's messages that arrive at this distance, and return those still pending."""
        direction = 1 if self._hops > self._before else -1
        waiting = [_read_array(rows, "waiting", PENDING_DTYPE)]
        self._arrived.fill(0)
        for frontier in rows:
            for tile in self._tiles.get(frontier["origin"], ()):
                visits = self._unpacked(frontier["keys"], frontier["values"])
                if len(tile.lengths):
                    for keys, values, links in self._followed(tile, *visits):
                        arrivals = self._before + direction * tile.lengths.take(links)
                        waiting.append(
                            np.rec.fromarrays([keys, arrivals, values], PENDING_DTYPE)
                        )
                elif self._before + direction == self._hops:
                    self._deliver(tile, *visits)
        for visit in _get_field(rows, "added") or ():
            self._arrived[visit["key"]] += visit["value"]
        waiting = np.concatenate(waiting)
        due = waiting[waiting["hops"] == self._hops]
        np.add.at(self._arrived, due["key"], due["value"])
        return waiting[direction * waiting["hops"] > direction * self._hops]

    def _deliver(self, tile: _Tile, keys: np.ndarray, values: np.ndarray) -> None:
        """Accumulate values sent along unit-length links: as dense rows if enough lanes are filled, else per visit."""
        positions, lanes = self._split(keys)
        is_first = np.diff(positions, prepend=-1) > 0
        visited = positions[is_first]
        if len(keys) <= len(visited) * (
            DENSE_MIN_VISITS + DENSE_MIN_FRACTION * self._lanes
        ):
            for target_keys, messages, _ in self._followed(tile, keys, values):
                np.add.at(self._arrived, target_keys, messages)
            return
        dense = np.zeros((len(visited), self._lanes))
        batch_size = math.ceil(BATCH_VALUES / self._lanes)
        dense.put((np.cumsum(is_first) - 1) * self._lanes + lanes, values)
        for senders, links in tile.links(visited):
            by_target = np.sort(
                tile.targets.take(links).astype(np.int64) * len(visited) + senders
            )
            for start in range(0, len(by_target), batch_size):
                endpoints = np.divmod(
                    by_target[start : start + batch_size], len(visited)
                )
                _scatter_add_rows(
                    self._arrived.reshape(-1, self._lanes), dense, *endpoints
                )

    def _followed(
        self, tile: _Tile, keys: np.ndarray, values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (target keys, values, link indices) for the messages that visits send into this partition."""
        positions, lanes = self._split(keys)
        for senders, links in tile.links(positions):
            yield tile.targets.take(links) * self._lanes + lanes.take(
                senders
            ), values.take(senders), links

    def _split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = keys // self._lanes
        return positions, keys - positions * self._lanes

    def _packed(self, keys: np.ndarray) -> bytes:
        """Encode sorted keys as an int32 array or a bitmap, whichever is smaller."""
        if 32 * len(keys) < len(self._arrived):
            return keys.astype(np.int32).tobytes()
        is_visited = np.zeros(len(self._arrived), bool)
        is_visited[keys] = True
        return np.packbits(is_visited).tobytes()

    def _unpacked(
        self, packed_keys: bytes | None, values: bytes | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode a frontier's keys and values, inferring their encodings from the buffer lengths."""
        if not values:
            return np.zeros(0, np.int64), np.zeros(0)
        if 8 * len(packed_keys) < len(self._arrived):
            keys = np.frombuffer(packed_keys, np.int32).astype(np.int64)
        else:
            keys = np.flatnonzero(
                np.unpackbits(np.frombuffer(packed_keys, np.uint8)).view(bool)
            )
        itemsize = len(values) // len(keys)
        return keys, np.frombuffer(
            values, float if itemsize == 8 else f"u{itemsize}"
        ).astype(float, copy=False)

    def _front(
        self,
        rows: list[dict],
        keys: np.ndarray,
        positions: np.ndarray,
        values: np.ndarray,
        waiting: np.ndarray,
        **metrics: np.ndarray,
    ) -> dict:
        watched = np.flatnonzero(self._is_watched[positions])
        return {
            "convoy": rows[0]["convoy"],
            "part": self._number,
            "size": len(keys),
            "next": int(waiting["hops"].min()) if len(waiting) else None,
            "keys": self._packed(keys),
            "values": values.tobytes(),
            "waiting": waiting.tobytes(),
            "watched": [
                {
                    "key": keys[i],
                    **{name: metric[i] for name, metric in metrics.items()},
                }
                for i in watched
            ],
        }


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast whole-number counts to the smallest dtype that holds them exactly."""
    max_count = counts.max(initial=0)
    return (
        counts.astype(np.min_scalar_type(int(max_count)))
        if max_count < 2**32
        else counts
    )


def _scatter_add_rows(
    totals: np.ndarray, rows: np.ndarray, targets: np.ndarray, senders: np.ndarray
) -> None:
    """Add ``rows[senders]`` to ``totals[targets]``, batching targets by sender count. ``targets`` must be sorted."""
    starts = np.flatnonzero(np.diff(targets, prepend=-1))
    counts = np.diff(starts, append=len(targets))
    for count in np.flatnonzero(np.bincount(counts)):
        offsets = starts[counts == count]
        totals[targets[offsets]] += rows.take(
            senders[offsets + np.arange(count)[:, None]], axis=0
        ).sum(axis=0)


def _sum_credits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in batches:
        for row in batch.to_pylist():
            partition_id = row["part"]
            total = total + np.frombuffer(row["credit"])
    positions = np.arange(len(total), dtype=np.int32)
    yield pa.record_batch(
        {
            "part": np.full_like(positions, partition_id),
            "position": positions,
            "credit": total,
        }
    )


def _to_binary_column(values: np.ndarray | pa.ChunkedArray) -> list[bytes]:
    return [np.asarray(values).tobytes()]


def _get_field(rows: list[dict], name: str) -> bytes | list | None:
    """Return the value of a column that is non-null in at most one of the rows, or None."""
    return next((row[name] for row in rows if row.get(name) is not None), None)


def _read_array(rows: list[dict], name: str, dtype: type | np.dtype) -> np.ndarray:
    return np.frombuffer(_get_field(rows, name) or b"", dtype)
