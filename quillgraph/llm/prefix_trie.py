"""A trie of conversation prefixes, for measuring the savings from a prefix cache or shared training prefix.

Turns are hashed, sorted by conversation and split into equal-sized shards. Each shard gets a vertical index
(Zaki, 2000): every (position, turn) has a *posting*, the bitset of conversations with that turn at that position.
A depth-first traversal intersects each node's bitset with the postings of the next position to find its children,
their counts and the conversations that end there. Nodes are then aggregated across shards by prefix hash,
so a very common first turn or conversation costs only one row per shard.
A conversation may be split at any turn; it continues in the next shard under the hash of its preceding turns.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quillgraph.functions.text import digest
from quillgraph.llm.batches import Columns, map_batches
from quillgraph.operators.joins import lookup
from quillgraph.operators.ranking import first_by, number_rows
from quillgraph.plans.workspace import release, stash

TURNS_PER_SHARD = 4096
DIGESTS_PER_BATCH = 4096

# A prefix has a 128-bit id: the XOR of its turn hashes, each of which includes the turn's position.
HASH_FIELDS = ("high", "low")
NODE_ID_TYPE = pa.struct(dict.fromkeys(HASH_FIELDS, pa.int64()))
INTEGER_FIELDS = dict.fromkeys(
    "depth conv_id n_convs n_tokens cut_conv_id shard start end".split(), pa.int64()
)
SHARD_NODES_SCHEMA = pa.schema(
    {
        "node": NODE_ID_TYPE,
        "parent": NODE_ID_TYPE,
        **INTEGER_FIELDS,
        "conv_ids": pa.list_(pa.int64()),
    }
)


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, plus ``ends``: the ``conv_ids`` that end at each ``node``, per ``shard``.

    Each list is sorted ascending, and a node's lists (up to two per shard) cover non-overlapping id ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    also: DataFrame | None = None,
    tokens: Column | None = None,
    shard_turns: int = TURNS_PER_SHARD,
) -> PrefixTrie:
    """Build the trie of the conversations in ``turns``, plus any others whose ``conv_id`` is in ``also``.

    Each distinct prefix of turns, compared by ``role`` and full ``text``, is a ``node`` at that ``depth`` below
    the empty root. A node has its ``parent``, its own and its parent's minimum ``conv_id``, its conversation count
    ``n_convs``, ``n_children``, and the ``n_tokens`` of its last turn (code points, unless a ``tokens`` expression
    is given). Over its subtree, including the node itself, ``n_leaves`` counts the leaves and ``saved_tokens``
    sums ``(n_convs - 1) * n_tokens``.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A null role or text is treated as
    empty, and a duplicate row counts as another turn. Rows with a null ``conv_id`` are dropped. With no
    conversations the trie is empty and has no root. Other columns are ignored regardless of name.
    """
    hashed_turns = hash_turns(turns, tokens)
    trie = build_trie_from_digests(hashed_turns, also, shard_turns)
    release(hashed_turns)
    return trie


def hash_turns(turns: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Stash and return each row's ``conv_id``, ``turn`` and ``n_tokens``, with a ``digest`` replacing role and text.

    Only tied turns need their text for sorting, and they keep it in ``tie_break``.
    """
    token_count = (
        (F.length("text") if tokens is None else tokens)
        .cast("bigint")
        .alias("n_tokens")
    )
    messages = turns.select(
        F.col("conv_id").cast("bigint"), "turn", _message_struct(), token_count
    )
    duplicate_keys = stash(
        messages.groupBy("conv_id", "turn").count().where("count > 1")
    )
    messages = (
        messages.withColumn("count", F.lit(1))
        if duplicate_keys.isEmpty()
        else lookup(messages, duplicate_keys, ["conv_id", "turn"])
    )
    tie_break = F.when(F.col("count") > 1, F.col("said")).alias("tie_break")
    hashed_turns = stash(
        messages.select(
            "conv_id", "turn", tie_break, digest("said").alias("digest"), "n_tokens"
        )
    )
    release(duplicate_keys)
    return hashed_turns


def build_trie_from_digests(
    hashed_turns: DataFrame,
    also: DataFrame | None = None,
    shard_turns: int = TURNS_PER_SHARD,
) -> PrefixTrie:
    """Build the trie from ``hash_turns`` output, so conversations can be split or joined without shuffling text."""
    sharded_turns = _assign_turn_shards(hashed_turns, also, shard_turns)
    shards = lookup(
        sharded_turns, _compute_boundary_prefixes(sharded_turns), ["shard", "conv_id"]
    ).groupBy("shard")
    shard_nodes = stash(
        shards.applyInArrow(_build_shard_nodes, from_arrow_schema(SHARD_NODES_SCHEMA))
    )
    release(sharded_turns)
    merged_nodes = stash(
        shard_nodes.groupBy("node", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            F.max("n_tokens").alias("n_tokens"),
            F.expr("sum(n_convs) = sum(size(conv_ids)) AS is_leaf"),
            F.min("shard").alias("shard"),
            # A shard that starts mid-conversation can contain a node twice. The first has the smallest conv_id.
            first_by("start", "shard", "start").alias("start"),
        )
    )
    parents = merged_nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    enriched_nodes = lookup(
        merged_nodes.join(_aggregate_subtrees(shard_nodes, merged_nodes), "node"),
        parents,
        "parent",
    )
    metrics = ("n_convs", "n_children", "n_leaves", "saved_tokens", "n_tokens")
    nodes = enriched_nodes.select(
        "conv_id", "depth", "parent_conv_id", *metrics, "node", "parent"
    )
    return PrefixTrie(
        nodes,
        shard_nodes.where(F.size("conv_ids") > 0).select("node", "shard", "conv_ids"),
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256``, the SHA-256 of the sorted, comma-separated ids of the conversations ending at each node.

    SHA-256 cannot be computed in parallel, so each node's lists are streamed through it in order without
    holding all of its ids in memory.
    """

    def iter_node_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, str]]:
        for node, node_rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["node"],
        ):
            hasher = hashlib.sha256(next(node_rows)["ids"].encode())
            for row in node_rows:
                hasher.update(f",{row['ids']}".encode())
            yield node, hasher.hexdigest()

    def iter_digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        digests = iter_node_digests(batches)
        while chunk := list(islice(digests, DIGESTS_PER_BATCH)):
            yield list(zip(*chunk))

    ids = F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids")
    serialized_ends = trie.ends.select("node", F.get("conv_ids", 0).alias("first"), ids)
    sorted_ends = serialized_ends.repartition("node").sortWithinPartitions(
        "node", "first"
    )
    digests = map_batches(
        sorted_ends,
        iter_digest_batches,
        "node struct<high bigint, low bigint>, ends_sha256 string",
    )
    joined = trie.nodes.join(digests, "node", "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )
    return joined.select(*trie.nodes.columns, "ends_sha256")


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the last turn's full ``role`` and ``text`` to ``nodes``, which may be any subset of the trie of ``turns``.

    Both are null only for the root. Texts are deduplicated map-side, so frequent ones do not skew the shuffle.
    """
    hashed_turns = hash_turns(turns)
    numbered = number_rows(
        hashed_turns.dropna(subset="conv_id"),
        ["turn", "tie_break"],
        "place",
        by=["conv_id"],
    )
    release(hashed_turns)
    join_keys = ["conv_id", "depth"]
    nodes_with_digest = nodes.join(
        numbered.selectExpr("conv_id", "place + 1 AS depth", "digest AS _digest"),
        join_keys,
        "left",
    )
    messages = (
        turns.select(_message_struct())
        .select(digest("said").alias("_digest"), "said.*")
        .dropDuplicates(["_digest"])
    )
    return lookup(nodes_with_digest, messages, "_digest").select(
        *nodes.columns, "role", "text"
    )


def _message_struct() -> Column:
    fields = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    return F.struct(*fields).alias("said")


def _assign_turn_shards(
    hashed_turns: DataFrame, also: DataFrame | None, shard_turns: int
) -> DataFrame:
    """Assign each turn a ``shard``, ``depth`` and hash. Every conversation starts with a shared root turn at depth 0."""
    conv_id = F.col("conv_id").cast("bigint")
    ids = (
        hashed_turns.select(conv_id)
        if also is None
        else hashed_turns.select(conv_id).union(also.select(conv_id))
    )
    turns_with_roots = hashed_turns.unionByName(ids.distinct(), True).dropna(
        subset="conv_id"
    )
    numbered = number_rows(
        turns_with_roots,
        ["conv_id", F.col("digest").isNotNull(), "turn", "tie_break"],
        "number",
    )
    spans = numbered.groupBy("conv_id").agg(
        F.min("number").alias("first"), F.max("number").alias("last")
    )
    return stash(
        lookup(numbered, spans, "conv_id").selectExpr(
            f"number div {shard_turns} AS shard",
            "conv_id",
            "number - first AS depth",
            *[
                f"xxhash64('{field}', number - first, digest) AS {field}"
                for field in HASH_FIELDS
            ],
            "nvl(n_tokens, 0) AS n_tokens",
            "number = last AS is_last",
            f"first div {shard_turns} != last div {shard_turns} AS is_cut",
        )
    )


def _compute_boundary_prefixes(sharded_turns: DataFrame) -> DataFrame:
    """Compute the id of the prefix preceding each segment of a multi-shard conversation (null for the first segment)."""
    segments = (
        sharded_turns.where("is_cut")
        .groupBy("shard", "conv_id")
        .agg(*[F.bit_xor(field).alias(field) for field in HASH_FIELDS])
    )
    preceding_shards = (
        Window.partitionBy("conv_id")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return segments.select(
        "shard",
        "conv_id",
        *[
            F.bit_xor(field).over(preceding_shards).alias(f"from_{field}")
            for field in HASH_FIELDS
        ],
    )


def _build_shard_nodes(shard: pa.Table) -> pa.Table:
    """Build one shard's nodes in preorder. Each node's subtree spans ``start`` to ``end`` (exclusive)."""
    rows = shard.sort_by([("conv_id", "ascending"), ("depth", "ascending")]).to_pylist()
    # A conversation's bit is its index in this list, so the lowest set bit corresponds to the smallest id.
    segments = [
        {turn["depth"]: turn for turn in turns}
        for _, turns in groupby(rows, lambda turn: turn["conv_id"])
    ]
    postings = defaultdict(int)
    ends_by_depth = defaultdict(int)
    for bit, segment in enumerate(segments):
        ends_by_depth[max(segment)] |= 1 << bit
        for depth, turn in segment.items():
            postings[depth, turn["high"], turn["low"]] |= 1 << bit

    nodes = []
    # Stack entries: (node id, node row, child depth, bitset of members not yet assigned to a child).
    stack = [
        (
            None,
            {},
            0,
            sum(1 << bit for bit, segment in enumerate(segments) if 0 in segment),
        )
    ]
    if rows[0]["depth"]:
        stack.append(
            ((rows[0]["from_high"], rows[0]["from_low"]), {}, rows[0]["depth"], 1)
        )
    while stack:
        parent, row, depth, unassigned = stack.pop()
        if not unassigned:
            row["end"] = len(nodes)
            continue
        turn = segments[next(_iter_set_bits(unassigned))][depth]
        members = unassigned & postings[depth, turn["high"], turn["low"]]
        node_id = tuple(
            parent_hash ^ turn[field]
            for parent_hash, field in zip(parent or (0, 0), HASH_FIELDS)
        )
        last_turns = [
            segments[bit][depth]
            for bit in _iter_set_bits(members & ends_by_depth[depth])
        ]
        child = {
            **turn,
            "node": node_id,
            "parent": parent,
            "n_convs": members.bit_count(),
            "start": len(nodes),
            "conv_ids": [last["conv_id"] for last in last_turns if last["is_last"]],
            "cut_conv_id": next(
                (last["conv_id"] for last in last_turns if not last["is_last"]), None
            ),
        }
        nodes.append(child)
        stack += [
            (parent, row, depth, unassigned & ~members),
            (node_id, child, depth + 1, members & ~ends_by_depth[depth]),
        ]
    return pa.Table.from_pylist(nodes, SHARD_NODES_SCHEMA)


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield (bitset & -bitset).bit_length() - 1
        bitset &= bitset - 1


def _aggregate_subtrees(shard_nodes: DataFrame, merged_nodes: DataFrame) -> DataFrame:
    """Compute ``n_children`` and the subtree totals ``n_leaves`` and ``saved_tokens`` for each ``node``.

    A node's contribution is attributed to the first shard that contains it. Within a shard, a subtree is a
    contiguous preorder range, so its total is a difference of prefix sums. When a conversation is split across
    shards, its contributions in later shards are also added at the split point.
    """
    metrics = ("n_leaves", "saved_tokens")
    contributions = merged_nodes.selectExpr(
        "conv_id",
        "shard",
        "start AS place",
        "bigint(is_leaf) AS n_leaves",
        "(n_convs - 1) * n_tokens AS saved_tokens",
    )
    split_points = shard_nodes.dropna(subset="cut_conv_id").selectExpr(
        "cut_conv_id AS conv_id", "shard", "start AS place"
    )
    following_shards = (
        Window.partitionBy("conv_id")
        .orderBy(F.desc("shard"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_shard_totals = (
        lookup(
            contributions.drop("place"),
            split_points.select("conv_id").distinct(),
            "conv_id",
            "left_semi",
        )
        .unionByName(split_points, True)
        .groupBy("conv_id", "shard")
        .agg(
            F.max("place").alias("place"),
            *[F.sum(name).alias(name) for name in metrics],
        )
        .withColumns({name: F.sum(name).over(following_shards) for name in metrics})
        .dropna(subset="place")
    )
    subtree_bounds = shard_nodes.selectExpr(
        "shard", "node", "stack(2, start, -1, `end`, 1) AS (place, sign)"
    )
    cumulative_window = Window.partitionBy("shard").orderBy(
        "place", F.col("sign").isNull()
    )
    signed_sums = (
        subtree_bounds.unionByName(
            contributions.union(cross_shard_totals).drop("conv_id"), True
        )
        .select(
            "node",
            *[
                (F.col("sign") * F.sum(name).over(cumulative_window)).alias(name)
                for name in metrics
            ],
        )
        .unionByName(
            merged_nodes.selectExpr("parent AS node", "1L AS n_children"), True
        )
        .where("node IS NOT NULL")
    )
    return (
        signed_sums.groupBy("node")
        .agg(*[F.sum(name).alias(name) for name in ("n_children", *metrics)])
        .fillna(0)
    )
