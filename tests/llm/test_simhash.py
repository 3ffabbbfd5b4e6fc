"""Tests for SimHash fingerprints, the trie join and near-duplicate clustering."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quillgraph.llm import hamming_trie, queries, simhash
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    compute_component_ids,
    with_clashing_columns,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = {row[0]: fingerprint(row[1]) for row in rows}
    ids = [doc_id for doc_id in fingerprints if doc_id is not None]
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = compute_component_ids(ids, edges)
    return sort_rows(
        (row[0], fingerprints[row[0]], component_ids.get(row[0])) for row in rows
    )


def generate_clustered_fingerprints(count: int) -> list[int]:
    rng = random.Random(0)
    centres = [
        0,
        2**64 - 1,
        *[rng.getrandbits(64)] * 20,
        *(rng.getrandbits(64) for _ in range(30)),
    ]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(count)
    )
    return sorted({rng.choice(centres) ^ mask for mask in flip_masks})


def test_sample_matches_brute_force(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in brute_force_groups(rows)
    ]
    assert sort_rows(queries.near_copies(spark, sample).collect()) == expected


def test_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (1, "Two WORDS"),
        (2, "two\n\twords "),
        (3, "TWÖ words"),
        (4, generate_text(2, 90_000) + "more"),
    ]
    actual = simhash.cluster_by_simhash(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == brute_force_groups(rows)


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_join_finds_each_near_duplicate_pair_once_per_trie(distance, monkeypatch):
    monkeypatch.setattr(hamming_trie, "PAIRS_PER_STEP", 500)
    rows = sorted((bits % 3, bits) for bits in generate_clustered_fingerprints(900))
    trie_ids = np.array([row[0] for row in rows])
    fingerprints = np.array([row[1] for row in rows], np.uint64)
    actual = [
        pair
        for left, right in hamming_trie.find_near_duplicate_pairs(
            trie_ids, fingerprints, distance
        )
        for pair in zip(left, right)
    ]
    pairs = combinations(range(len(rows)), 2)
    near_duplicate_pairs = [
        (a, b) for a, b in pairs if (rows[a][1] ^ rows[b][1]).bit_count() <= distance
    ]
    assert sorted(actual) == [
        (a, b) for a, b in near_duplicate_pairs if trie_ids[a] == trie_ids[b]
    ]


def test_partitioning_skewed_fingerprints_bounds_trie_size_and_preserves_pairs(spark):
    fingerprints = generate_clustered_fingerprints(700)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        enumerate(signed_fingerprints), "id bigint, fingerprint bigint"
    )
    partitioned_df = simhash._partition_into_tries(
        fingerprints_df, len(fingerprints), blocks=4, trie_size=100
    )
    ids_per_trie = [
        ids
        for _, ids in partitioned_df.groupBy("trie")
        .agg(F.sort_array(F.collect_list("id")))
        .collect()
    ]
    near_duplicate_pairs = {
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    }
    assert max(map(len, ids_per_trie)) <= 100
    assert near_duplicate_pairs <= {
        pair for ids in ids_per_trie for pair in combinations(ids, 2)
    }


def test_deduplication_keeps_one_document_per_cluster_with_all_columns(spark):
    df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    expected_df = df.where("doc_id IS NULL OR doc_id NOT IN (-8, -7, -3)").distinct()
    assert sort_rows(simhash.drop_near_duplicates(df).collect()) == sort_rows(
        expected_df.collect()
    )


def test_deduplication_keeps_one_row_per_id_and_all_null_id_rows(spark):
    df = documents(
        spark, [((None, 1, i)[i % 3], generate_text(i, 40)) for i in range(90)]
    )
    deduplicated_rows = simhash.drop_near_duplicates(df).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == {
        None: 30,
        1: 1,
        **dict.fromkeys(range(2, 90, 3), 1),
    }


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
