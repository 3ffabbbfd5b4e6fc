"""Tiled sparse adjacency matrix for iterative algorithms that sum a value over all edges in each step.

Vertices are hash-partitioned and indexed within each partition (``part``). A *tile* is one row holding the edges
from one partition to a block of vertices (``piece``) in another. Tiles stay in their source partition and are
streamed against its vertex state. Each tile emits one array of partial sums, one per destination, so a step
shuffles no vertex keys and builds no vertex hash table. The edges of a high-degree vertex are spread over the
tiles of all partitions, and a task holds only its partition's state and a few tiles in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillgraph.graph.model import ENDPOINT_COLUMNS, Graph, symmetrize_edges
from quillgraph.operators.ranking import POSITION_BITS
from quillgraph.plans import sizing
from quillgraph.plans.workspace import release, stash

MIN_VERTICES_PER_PARTITION = 4_000
MAX_PART_VERTICES = 3_000_000
# Each task occupies both the JVM and a Python worker, and each extra partition adds a partial sum per vertex.
CORES_PER_PARTITION = 2
# A tile holds roughly this many vertices' worth of edges.
TILE_VERTICES = 4096
BATCH_LINKS = 1_000_000
# Every table in the loop has one row per vertex or tile, so there is no key skew and no small side to broadcast.
SPARK_CONF = {
    **sizing.LOOP_SETTINGS,
    sizing.AQE_ENABLED_KEY: "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

POSITION_MASK = 2**POSITION_BITS - 1
TILE_KEY_SCHEMA = "part int, to int, piece int"
# A message holds partial sums for the ``receivers`` in a block or, if that is null, the state column at index ``place``.
MESSAGE_SCHEMA = "address int, place int, receivers binary, values binary"
MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "address": pa.int32(),
        "place": pa.int32(),
        "receivers": pa.binary(),
        "values": pa.binary(),
    }
)

# Vertex state of one partition, keyed by column name.
Vectors = dict[str, np.ndarray]
SendFn = Callable[[Vectors], np.ndarray]
ReceiveFn = Callable[[Vectors, np.ndarray], Vectors]


@dataclass(frozen=True)
class TiledMatrix:
    """Cached ``tiles`` in ``parts`` partitions, with ``numbers`` mapping each vertex key to its index, ``number``."""

    numbers: DataFrame
    tiles: DataFrame
    parts: int

    def outflows(self) -> DataFrame:
        """Return the total outgoing edge weight (``outflow``) for each vertex ``number``."""
        return self.tiles.mapInArrow(_sum_out_weights, "number bigint, outflow double")

    def run(
        self,
        state: DataFrame,
        send: SendFn,
        receive: ReceiveFn,
        steps: int,
        extra_columns: Sequence[str] = (),
        float32_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Run ``steps`` iterations of one shuffle each on ``state``, which has double columns keyed by ``number``.

        ``send`` returns the value each vertex sends per unit of edge weight. ``receive`` also takes the incoming
        sums and returns the updated columns, plus any ``extra_columns``, which are output after the last step.
        If ``float32_columns`` is not empty, those columns and the sums are shuffled in single precision.
        """
        state_columns = state.drop("number").columns
        dtypes = {
            name: np.float32 if name in float32_columns else np.float64
            for name in state_columns
        }
        codec = _MessageCodec(dtypes, np.float32 if float32_columns else np.float64)

        def encode_state(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("number")
            part = rows["number"][0].as_py() >> POSITION_BITS
            return pa.Table.from_batches(
                codec.kept(
                    part, {name: rows[name].to_numpy() for name in state_columns}
                )
            )

        def decode_state(part_messages: pa.Table) -> pa.Table:
            vectors = codec.opened(_rows(part_messages.to_batches()), receive)
            return pa.table(
                {
                    "number": _vertex_indices(
                        part_messages["address"][0].as_py(),
                        len(vectors[state_columns[0]]),
                    ),
                    **vectors,
                }
            )

        partitioned = state.withColumn("part", _part("number")).repartitionById(
            self.parts, "part"
        )
        messages = (
            partitioned.groupBy("part")
            .applyInArrow(encode_state, MESSAGE_SCHEMA)
            .repartitionById(self.parts, "address")
        )
        for step in range(steps):
            # Join each partition's messages to its header row, whose null ``piece`` sorts before the tiles.
            joined = self.tiles.join(
                messages.hint("shuffle_hash"),
                F.expr("part = address AND piece IS NULL"),
                "left",
            )
            step_fn = partial(codec.step, send=send, receive=receive if step else None)
            messages = joined.sortWithinPartitions("part", "piece").mapInArrow(
                step_fn, MESSAGE_SCHEMA
            )
            messages = messages.repartitionById(self.parts, "address")
        output_schema = ", ".join(
            [
                "number bigint",
                *(f"{name} double" for name in (*state_columns, *extra_columns)),
            ]
        )
        return messages.groupBy("address").applyInArrow(decode_state, output_schema)


@contextmanager
def as_matrix(
    graph: Graph, weight: str | None = None, mirrored: bool = False
) -> Iterator[TiledMatrix]:
    """Yield a tiled matrix of the edges between a graph's vertices, in both directions if ``mirrored``.

    Every row counts as an edge, with weight 1 unless a ``weight`` column is given. Shuffles inside the ``with``
    block are sized to the vertex count, so materialize any result that must outlive it. The cache is only a
    copy of the stored tiles.
    """
    spark = graph.vertices.sparkSession
    key = graph.key("id")
    num_vertices = graph.vertices.count()
    cores = spark.sparkContext.defaultParallelism
    parts = max(
        2,
        min(cores // CORES_PER_PARTITION, num_vertices // MIN_VERTICES_PER_PARTITION),
        math.ceil(num_vertices / MAX_PART_VERTICES),
    )
    partitioned = graph.vertices.select(
        *key, F.pmod(F.hash(*key), parts).alias("_part")
    ).repartitionById(parts, "_part")
    number = F.monotonically_increasing_id().alias("number")
    vertex_index = stash(
        partitioned.distinct().sortWithinPartitions(key).select(*key, number)
    )

    weight_columns = [F.col(weight).cast("double").alias("weight")] if weight else []
    edges = graph.at_ends(
        graph.edges.select(graph.key(*ENDPOINT_COLUMNS, *weight_columns)), vertex_index
    ).drop(*graph.key(*ENDPOINT_COLUMNS))
    edges = edges.withColumnsRenamed(
        {f"{endpoint}_number": endpoint for endpoint in ENDPOINT_COLUMNS}
    )
    split_fn = partial(_split_into_tiles, parts=parts, width=TILE_VERTICES * parts)
    fragments = (symmetrize_edges(edges) if mirrored else edges).mapInArrow(
        split_fn, f"{TILE_KEY_SCHEMA}, links binary, weights binary"
    )
    tile_schema = f"{TILE_KEY_SCHEMA}, senders binary, starts binary, targets binary, weights binary"
    with sizing.hash_joins(spark):
        stored_tiles = stash(
            fragments.groupBy("part", "to", "piece").applyInArrow(_tile, tile_schema)
        )

    headers = vertex_index.groupBy(_part("number").alias("part")).agg(
        F.count("*").alias("size")
    )
    with sizing.applied(
        spark, {**SPARK_CONF, sizing.SHUFFLE_PARTITIONS_KEY: str(parts)}
    ):
        tiles = stored_tiles.unionByName(headers, True).repartitionById(parts, "part")
        tiles = tiles.sortWithinPartitions("part", "piece").persist()
        try:
            yield TiledMatrix(vertex_index, tiles, parts)
        finally:
            tiles.unpersist()
            release(stored_tiles)


def _part(number: str) -> Column:
    return F.shiftright(number, POSITION_BITS).cast("int")


def _vertex_indices(part: int, size: int) -> np.ndarray:
    return (part << POSITION_BITS) + np.arange(size)


def _split_into_tiles(
    batches: Iterator[pa.RecordBatch], parts: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Group a task's edges by tile. Each block spans ``width`` destinations, and ``piece`` is the offset of the first."""
    for rows in _coalesce_batches(batches):
        src, dst = (rows[endpoint].to_numpy() for endpoint in ENDPOINT_COLUMNS)
        weights = rows["weight"].to_numpy() if "weight" in rows.column_names else None
        block, offset = np.divmod(dst & POSITION_MASK, width)
        tile_ids = (block * parts + (dst >> POSITION_BITS)) * parts + (
            src >> POSITION_BITS
        )
        order = np.argsort(tile_ids)
        starts = np.flatnonzero(np.diff(tile_ids[order], prepend=-1))
        groups, first_rows = [
            order[start:stop] for start, stop in pairwise([*starts, len(order)])
        ], order[starts]
        packed_edges = offset << POSITION_BITS | src & POSITION_MASK
        yield pa.record_batch(
            {
                "part": pa.array(src[first_rows] >> POSITION_BITS, pa.int32()),
                "to": pa.array(dst[first_rows] >> POSITION_BITS, pa.int32()),
                "piece": pa.array(block[first_rows] * width, pa.int32()),
                "links": _to_binary_array(*(packed_edges[group] for group in groups)),
                "weights": _to_binary_array(
                    *(None if weights is None else weights[group] for group in groups)
                ),
            }
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= BATCH_LINKS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _tile(fragments: pa.Table) -> pa.Table:
    """Merge fragments into a tile: ``senders`` sorted by destination, with bitmaps of ``targets`` and run ``starts``."""

    def concat_buffers(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(fragments[name].to_pylist()), dtype)

    packed_edges = concat_buffers("links", np.int64)
    weights = None
    if not fragments["weights"].null_count:
        weights = concat_buffers("weights", np.float64)[np.argsort(packed_edges)]
    packed_edges = np.sort(packed_edges)
    offsets = packed_edges >> POSITION_BITS
    return pa.table(
        {
            **{name: fragments[name][:1] for name in ("part", "to", "piece")},
            "senders": _to_binary_array(
                (packed_edges & POSITION_MASK).astype(np.int32)
            ),
            "starts": _to_binary_array(np.packbits(np.diff(offsets, prepend=-1) > 0)),
            "targets": _to_binary_array(np.packbits(np.bincount(offsets) > 0)),
            "weights": _to_binary_array(weights),
        }
    )


def _sum_out_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, tiles in groupby(_rows(batches), itemgetter("part")):
        totals = np.zeros(next(tiles)["size"])
        for tile in tiles:
            np.add.at(totals, np.frombuffer(tile["senders"], np.int32), _weights(tile))
        yield pa.record_batch(
            {"number": _vertex_indices(part, len(totals)), "outflow": totals}
        )


@dataclass(frozen=True)
class _MessageCodec:
    """Encodes and decodes messages, given the dtypes of the state ``columns`` and of the partial ``sums``."""

    columns: dict[str, type]
    sums: type

    def step(
        self, batches: Iterator[pa.RecordBatch], send: SendFn, receive: ReceiveFn | None
    ) -> Iterator[pa.RecordBatch]:
        """Yield the messages for the next step. The input must list each partition's messages before its tiles."""
        for (part, is_message), rows in groupby(
            _rows(batches), lambda row: (row["part"], row["piece"] is None)
        ):
            if is_message:
                vectors = self.opened(rows, receive)
                outgoing = send(vectors)
                yield from self.kept(part, vectors)
                continue
            for tile in rows:
                contributions = outgoing.take(
                    np.frombuffer(tile["senders"], np.int32)
                ) * _weights(tile)
                partial_sums = np.add.reduceat(
                    contributions, _set_bit_indices(tile["starts"])
                )
                yield _build_message(
                    tile["to"],
                    tile["piece"],
                    tile["targets"],
                    partial_sums.astype(self.sums),
                )

    def opened(self, messages: Iterator[dict], receive: ReceiveFn | None) -> Vectors:
        """Decode a partition's state from its messages and apply ``receive``, if given, to the incoming sums."""
        state_buffers, partial_sums = {}, []
        for message in messages:
            if message["receivers"] is None:
                state_buffers[message["place"]] = message["values"]
            else:
                partial_sums.append(
                    (message["place"], message["receivers"], message["values"])
                )
        indexed_columns = enumerate(self.columns.items())
        vectors = {
            name: np.frombuffer(state_buffers[place], dtype).astype(float)
            for place, (name, dtype) in indexed_columns
        }
        incoming = np.zeros_like(next(iter(vectors.values())))
        # Sum in a fixed order so that floating-point rounding does not depend on message arrival order.
        for place, receivers, values in sorted(partial_sums):
            incoming[place + _set_bit_indices(receivers)] += np.frombuffer(
                values, self.sums
            )
        return vectors | receive(vectors, incoming) if receive else vectors

    def kept(self, part: int, vectors: Vectors) -> list[pa.RecordBatch]:
        """Encode a partition's state as messages addressed to itself, one per column."""
        indexed_columns = enumerate(self.columns.items())
        return [
            _build_message(part, place, None, vectors[name].astype(dtype))
            for place, (name, dtype) in indexed_columns
        ]


def _build_message(
    address: int, place: int, receivers: bytes | None, values: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [[address], [place], [receivers], _to_binary_array(values)],
        schema=MESSAGE_ARROW_SCHEMA,
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_binary_array(*arrays: np.ndarray | None) -> pa.Array:
    return pa.array(
        [None if values is None else values.tobytes() for values in arrays], pa.binary()
    )


def _weights(tile: dict) -> np.ndarray | float:
    return 1.0 if tile["weights"] is None else np.frombuffer(tile["weights"])


def _set_bit_indices(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool))
