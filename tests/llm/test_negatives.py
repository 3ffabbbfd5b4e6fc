"""Tests for hard-negative mining and its R-tree against a brute-force reference. All vectors are synthetic."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillgraph.llm.negatives import mine_hard_negatives
from quillgraph.llm.rtree import SCORE_LIMIT, TopKResults, RTree, compute_tile_order
from tests.llm.corpus import sort_rows, with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_triples(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    valid_by_id = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and abs(x) < 1e7 for x in vector
        ):
            row = ([math.floor(256 * x) for x in vector], label)
            valid_by_id[vec_id] = min(row, valid_by_id.get(vec_id, row))
    triples = []
    for anchor_id in (vec_id for vec_id in valid_by_id if vec_id % anchor_stride == 0):
        anchor_vector, anchor_label = valid_by_id[anchor_id]
        ranked = sorted(
            (
                -sum(x * y for x, y in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (vector, label) in valid_by_id.items()
            if vec_id != anchor_id and len(vector) == len(anchor_vector)
        )
        for pos_score, pos_id in [
            (-score, vec_id) for score, vec_id, is_positive in ranked if is_positive
        ][:5]:
            negatives = [
                (vec_id, -score)
                for score, vec_id, is_positive in ranked
                if not is_positive
            ]
            hard_negatives = [
                (vec_id, neg_score)
                for vec_id, neg_score in negatives
                if 50 * pos_score <= 100 * neg_score <= 95 * pos_score
            ]
            triples += [
                (anchor_id, pos_id, rank, neg_id, pos_score, neg_score)
                for rank, (neg_id, neg_score) in enumerate(hard_negatives[:3], start=1)
            ]
    return sort_rows(triples)


def collect_mined_triples(
    spark, rows: list[tuple], anchor_stride: int, **options
) -> list[tuple]:
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA).coalesce(2)
    )
    embeddings_df = embeddings_df.withColumns(
        dict.fromkeys(
            ["vector", "part", "is_anchor", "anchor_id", "rank"], F.lit("extra")
        )
    )
    return sort_rows(
        mine_hard_negatives(
            embeddings_df, F.col("vec_id") % anchor_stride == 0, **options
        ).collect()
    )


@pytest.mark.parametrize(
    ("dimensions", "size"), [(1, 9), (3, 100), (3, 10**5), (3, 10**9), (40, 3)]
)
def test_rtree_returns_exact_top_k_within_score_range(dimensions, size):
    rng = np.random.default_rng(dimensions)
    points, queries = (
        rng.integers(-size, size, (count, dimensions), np.int32)
        for count in (20_000, 30)
    )
    scores = queries.astype(np.int64) @ points.T
    max_scores = np.where(np.arange(30) % 2, scores[:, 0], SCORE_LIMIT)
    min_scores = np.where(np.arange(30) % 3, 1 - SCORE_LIMIT, scores[:, 0])
    order = compute_tile_order(points)
    top_k = TopKResults(min_scores, max_scores, 4)
    n_dot_products = RTree.pack(order, points[order]).search(
        queries, top_k, lambda _, indices: order[indices] % 5 != 1
    )
    for query_idx, row in enumerate(scores):
        candidates = np.flatnonzero(
            (row >= min_scores[query_idx])
            & (row <= max_scores[query_idx])
            & (np.arange(len(row)) % 5 != 1)
        )
        expected = candidates[np.argsort(-row[candidates], kind="stable")][:4]
        assert (
            top_k.ids[query_idx, top_k.scores[query_idx] > -SCORE_LIMIT].tolist()
            == expected.tolist()
        )
        assert (
            top_k.scores[query_idx, : len(expected)].tolist() == row[expected].tolist()
        )
    assert dimensions > 3 or n_dot_products < scores.size / 3


def test_multiple_trees_handle_label_skew_duplicate_vectors_and_ties(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (1500, 6)) / 16
    vectors[::3] = vectors[0]
    rows = [
        (vec_id, vector, vec_id % 4 * (vec_id % 2))
        for vec_id, vector in enumerate(vectors.tolist(), start=-100)
    ]
    expected = brute_force_triples(rows, 20)
    assert len(expected) > 1000
    assert collect_mined_triples(spark, rows, 20, tree_components=2000) == expected


def test_handles_edge_case_rows_and_inclusive_score_bounds(spark):
    boundary_rows = [
        (0, [1 / 256], 0),
        (1, [100 / 256], 0),
        *[(x, [x / 256], 1) for x in (49, 51, 95, 96)],
        (3, [50 / 256], 1),
    ]
    invalid_rows = [
        (10, None, 0),
        (None, [0.3], 1),
        (11, [0.3], None),
        (12, [None], 1),
        (13, [math.nan], 1),
    ]
    invalid_rows += [(14, [-math.inf], 1), (15, [1e30], 0)]
    empty_vector_rows = [(20, [], 0), (21, [], 0), (22, [], 1)]
    zero_anchor_rows = [(30, [0.0, 0.0], 0), (31, [1.0, -1.0], 0), (32, [2.0, 0.0], 1)]
    large_value_rows = [
        (40, [4e6, 1.0, 0.5], 0),
        (41, [4e6, -1.0, 0.7], 0),
        (42, [3e6, 0.1, 0.3], 2),
    ]
    high_dim_rows = [
        (60 + i, [value] * 20_000, i // 2) for i, value in enumerate([0.5, 0.5, 0.4])
    ]
    rows = [
        *boundary_rows,
        *invalid_rows,
        *empty_vector_rows,
        *zero_anchor_rows,
        *large_value_rows,
        *high_dim_rows,
        boundary_rows[1],
        (51, [0.9], 1),
    ]
    actual = collect_mined_triples(spark, rows, 10)
    assert actual == brute_force_triples(rows, 10)
    assert [row[2:] for row in actual if row[0] == 0] == [
        (1, 95, 100, 95),
        (2, 51, 100, 51),
        (3, 3, 100, 50),
    ]
    assert {row[0] for row in actual} == {0, 20, 30, 40, 60}


@pytest.mark.parametrize(
    ("kind", "labels"),
    [("string", ["", "rivers", "Rivers"]), ("double", [0.25, 0.5, 0.75])],
)
def test_supports_non_integer_labels(spark, kind, labels):
    vectors = np.random.default_rng(1).integers(-3, 4, (120, 4)) / 16
    rows = [
        (i % 110, vector, [*labels, None][i % 4])
        for i, vector in enumerate(vectors.tolist())
    ]
    embeddings_df = spark.createDataFrame(
        rows, SCHEMA.replace("label int", f"label {kind}")
    ).coalesce(1)
    assert (
        sort_rows(
            mine_hard_negatives(embeddings_df, F.col("vec_id") % 5 == 0).collect()
        )
        == brute_force_triples(rows, 5)
        != []
    )


def test_empty_input_returns_no_triples(spark):
    assert collect_mined_triples(spark, [], 1) == []
