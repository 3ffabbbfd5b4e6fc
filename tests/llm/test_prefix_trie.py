"""Tests for the conversation prefix trie against a brute-force reference. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quillgraph.llm.prefix_trie import (
    build_prefix_trie,
    with_end_digests,
    with_last_turns,
)
from tests.llm.corpus import sort_rows, generate_text, with_clashing_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_nodes(rows: list[tuple], extra_conv_ids: range) -> list[tuple]:
    conversations = {conv_id: [] for conv_id in extra_conv_ids}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is not None, turn, role or "", text or "")
        )
    conversations.pop(None, None)
    ids_by_prefix = defaultdict(list)
    for conv_id in sorted(conversations):
        messages = tuple(turn[2:] for turn in sorted(conversations[conv_id]))
        for depth in range(len(messages) + 1):
            ids_by_prefix[messages[:depth]].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    leaves = ids_by_prefix.keys() - parents
    nodes = []
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = {other for other in ids_by_prefix if other[: len(prefix)] == prefix}
        saved_chars = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
            for other in subtree
            if other
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        position = (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        counts = (
            len(conv_ids),
            parents.count(prefix),
            len(subtree & leaves),
            saved_chars,
        )
        nodes.append(
            (*position, *counts, hashlib.sha256(terminal_ids.encode()).hexdigest())
        )
    return sort_rows(nodes)


def collect_trie_nodes(
    spark, rows: list[tuple], extra_conv_ids: range, **options
) -> list[tuple]:
    turns_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA).coalesce(2))
    turns_df = turns_df.withColumns(
        dict.fromkeys(["depth", "node", "said", "number", "high"], F.lit("extra"))
    )
    trie = build_prefix_trie(
        turns_df,
        spark.range(extra_conv_ids.start, extra_conv_ids.stop).toDF("conv_id"),
        **options,
    )
    return sort_rows(
        with_end_digests(trie).drop("n_tokens", "node", "parent").collect()
    )


@pytest.mark.parametrize("shard_turns", [7, 4096])
def test_handles_shared_prefixes_duplicates_and_conversations_longer_than_a_shard(
    spark, shard_turns
):
    rng = random.Random(0)
    rows = [
        (
            conv_id,
            2 * turn,
            rng.choice(["user", "user", "tool"]),
            rng.choice(["Hi", "Hi", "Why é😀?"]),
        )
        for conv_id in range(-5, 120)
        for turn in range(rng.randrange(6))
    ]
    rows += [
        (conv_id, turn, "user", "Hi")
        for conv_id in range(950, 1050)
        for turn in range(2)
    ]
    rows += [
        (conv_id, turn, "user", "Hi" * (1 + turn // conv_id))
        for conv_id in (130, 140)
        for turn in range(150)
    ]
    rng.shuffle(rows)
    assert collect_trie_nodes(
        spark, rows, range(115, 125), shard_turns=shard_turns
    ) == brute_force_nodes(rows, range(115, 125))


def test_shared_prefix_first_seen_after_shard_boundary_is_counted_once(spark):
    # Each group of three conversations shares a prefix, and many shards start inside a group's first conversation.
    rows = [
        (conv_id, turn, "user", f"Topic {conv_id // 3}")
        for conv_id in range(60)
        for turn in range(3 + conv_id % 2)
    ]
    assert collect_trie_nodes(
        spark, rows, range(0), shard_turns=16
    ) == brute_force_nodes(rows, range(0))


def test_handles_nulls_ties_duplicate_rows_and_long_texts(spark):
    long_text = generate_text(1, 90_000)
    rows = [
        (1, None, None, None),
        (1, 0, "user", long_text),
        (2, -7, "", ""),
        (2, 3, "user", long_text),
        (None, 0, "user", "x"),
    ]
    rows += [
        (3, 0, "", None),
        (3, 1, "user", long_text + "."),
        (4, 0, "ab", "c"),
        (5, 0, "a", "bc"),
    ]
    rows += [
        (6, 1, "user", "b"),
        (6, 1, "user", "a"),
        (6, 1, "user", "a"),
        (7, 0, "user", "a"),
        (7, 1, "user", "a"),
    ]
    rows += [(2**62, None, "user", "b"), (2**62, None, "user", "a")]
    actual = collect_trie_nodes(spark, rows, range(0))
    assert actual == brute_force_nodes(rows, range(0))
    assert [row[3:7] for row in actual if row[1] == 0] == [
        (8, 4, 6, len(long_text) + 3)
    ]


@pytest.mark.parametrize("turnless", [range(0), range(9, 12)])
def test_empty_turns_produce_root_only_if_conversations_exist(spark, turnless):
    assert collect_trie_nodes(spark, [], turnless) == brute_force_nodes([], turnless)


def test_every_conversation_can_be_reconstructed_from_nodes(spark):
    long_text = generate_text(2, 20_000)
    rows = [
        (conv_id, turn, "user", f"Hi {conv_id % (turn + 1)}")
        for conv_id in range(40)
        for turn in range(4)
    ]
    rows += [
        (50, None, None, None),
        (50, 1, "user", "b"),
        *[(50, 1, "user", "a")] * 2,
        (51, 0, "tool", long_text),
    ]
    turns_df = with_clashing_columns(
        spark.createDataFrame([*rows, (None, 0, "user", "x")], SCHEMA).coalesce(2)
    )
    trie = build_prefix_trie(
        turns_df, spark.range(-1, 0).toDF("conv_id"), shard_turns=64
    )
    node_rows = with_last_turns(trie.nodes, turns_df).collect()
    nodes_by_id = {row.node: row for row in node_rows}
    assert len(nodes_by_id) == len(node_rows) and all(
        (row.text is None) == (row.depth == 0) for row in node_rows
    )

    def reconstruct_turns(node) -> list[tuple]:
        return (
            [*reconstruct_turns(nodes_by_id[node.parent]), (node.role, node.text)]
            if node.depth
            else []
        )

    expected = {
        conv_id: [row[2:] for row in rows if row[0] == conv_id]
        for conv_id in [*range(-1, 40), 51]
    }
    expected[50] = [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]
    assert {
        conv_id: reconstruct_turns(nodes_by_id[end.node])
        for end in trie.ends.collect()
        for conv_id in end.conv_ids
    } == expected
