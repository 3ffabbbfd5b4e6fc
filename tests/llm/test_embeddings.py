"""Tests for near-duplicate detection on embeddings."""

import numpy as np
import pytest

from quillgraph.llm import embeddings, hnsw, queries, vector_search
from tests.llm.corpus import sort_rows, compute_component_ids, with_clashing_columns
from tests.support import get_shuffle_write_bytes

SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_test_vectors(count: int) -> np.ndarray:
    """Generate random vectors plus near-threshold pairs, a tight and a loose cluster, exact duplicates and a chain."""
    rng = np.random.default_rng(0)
    base = unit(rng.normal(size=(count, 48)))

    def add_noise(centres: np.ndarray, scale: float) -> np.ndarray:
        return centres + scale * unit(rng.normal(size=centres.shape))

    angles = np.arange(8)[:, None] * 0.3
    clusters = [
        add_noise(base[[0] * 500], 0.1),
        add_noise(base[[1] * 200], 0.34),
        base[[2] * 50],
    ]
    chain = np.cos(angles) * base[3] + np.sin(angles) * base[4]
    return rng.permutation(
        np.vstack([base, add_noise(base[10:310], 0.47), *clusters, chain])
    )


def test_finds_near_duplicates_without_false_positives(spark, tmp_path):
    vectors = make_test_vectors(2500)
    spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    is_similar = (unit(vectors) @ unit(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = compute_component_ids(
        range(len(vectors)), np.argwhere(np.triu(is_similar)).tolist()
    )
    degrees = is_similar.sum(axis=1)

    rows = sorted(queries.near_embeddings(spark, str(tmp_path)).collect())
    assert [row.vec_id for row in rows] == list(components)
    assert all(
        row.n_links <= degrees[row.vec_id]
        and components[row.component_id] == components[row.vec_id]
        for row in rows
    )
    assert all(
        row.kept == (row.vec_id == row.component_id) and (row.kept or row.n_links)
        for row in rows
    )
    assert (
        np.mean(
            [row.n_links / degrees[row.vec_id] for row in rows if degrees[row.vec_id]]
        )
        > 0.98
    )
    assert sum(not row.kept for row in rows) > 0.98 * sum(
        vec_id != component_id for vec_id, component_id in components.items()
    )
    assert sum(row.n_links for row in rows) % 2 == 0
    assert rows[0].audited_recall >= 0.98


def test_invalid_and_unmatched_vectors_have_no_links(spark):
    isolated = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    linked_rows = [
        *[(20, [1.0, 0.0])] * 2,
        (21, [1e200, 1e199]),
        (2**40, [1e-200, 0.0]),
        (30, [2.0]),
        (31, [3.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(isolated + isolated[:6]), *linked_rows, (None, [1.0, 0.0])], SCHEMA
    )
    result_df = embeddings.cluster_embeddings(with_clashing_columns(df)).drop(
        "audited_recall"
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        [(vec_id, 0, vec_id, True) for vec_id in (*range(14), None)]
        + [
            (20, 2, 20, True),
            (21, 2, 20, False),
            (2**40, 2, 20, False),
            (30, 1, 30, True),
            (31, 1, 30, False),
        ]
    )


def test_duplicate_vectors_are_searched_once_and_all_counted(spark):
    copies = 100_000
    # Three directions form a chain in which only adjacent directions are similar.
    df = spark.range(3 * copies).selectExpr(
        "id AS vec_id", "array(cos(id % 3 / 3), sin(id % 3 / 3)) AS embedding"
    )
    result_df = embeddings.cluster_embeddings(df).selectExpr(
        "vec_id % 3 AS step", "n_links", "component_id", "kept"
    )
    assert sorted(result_df.groupBy(result_df.columns).count().collect()) == [
        (0, 2 * copies - 1, 0, False, copies - 1),
        (0, 2 * copies - 1, 0, True, 1),
        (1, 3 * copies - 1, 0, False, copies),
        (2, 2 * copies - 1, 0, False, copies),
    ]


def test_shards_have_bounded_size_and_cover_all_vectors(spark):
    df = spark.createDataFrame([(vec_id, [1.0, 2.0]) for vec_id in range(600)], SCHEMA)
    index_df = embeddings.build_index(df, 0.9, shard_components=200)
    sizes = [size for _, size in index_df.groupBy("part").count().collect()]
    assert (len(sizes), sum(sizes)) == (6, 600)
    assert max(sizes) < 140


def test_empty_input_returns_no_rows(spark):
    assert (
        embeddings.cluster_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
    )


def test_beam_width_increases_until_recall_target_is_met(monkeypatch):
    monkeypatch.setattr(vector_search, "MIN_BEAM", 2)
    vectors = unit(make_test_vectors(3000))
    graph = hnsw.HnswIndex.build(vectors, fold_cosine=0.9)
    search = vector_search.RangeSearch(graph, vectors, 0.9)
    (narrow_beam, low_recall), (wide_beam, high_recall) = (
        search.audited_beam(min_recall) for min_recall in (0, 0.99)
    )
    assert len(graph.layers) == 3
    assert narrow_beam == 2 < wide_beam <= 64
    assert low_recall < 0.99 <= high_recall


def test_cosine_threshold_is_inclusive(spark):
    df = spark.createDataFrame(
        [(1, [5.0, 0.0]), (2, [3.0, 4.0]), (3, [3.0, -4.000000001])], SCHEMA
    )
    result_df = embeddings.cluster_embeddings(df, threshold=0.6).select(
        "vec_id", "n_links", "component_id"
    )
    assert sorted(result_df.collect()) == [(1, 1, 1), (2, 1, 1), (3, 0, 3)]


def test_pair_found_in_only_one_direction_is_counted_once():
    vectors = unit(np.array([[0.0, 1.0], [1.0, 0.0], [1.0, 0.1], [1.0, -0.1]]))
    # Vectors 1 and 3 have no incoming edges, so both find vector 2 but are unreachable from it.
    graph = hnsw.HnswIndex(
        vectors, np.arange(4), [np.array([[2], [0], [0], [0]], np.int32)]
    )
    link_batches = vector_search.RangeSearch(graph, vectors, 0.9).own_links(beam=16)
    pairs = [
        (query_ids[row], member_ids[column])
        for query_ids, member_ids, links in link_batches
        for row, column in np.argwhere(links)
    ]
    assert pairs == [(1, 2), (3, 2)]


def test_more_shards_preserve_recall_without_increasing_shuffle(spark, tmp_path):
    vectors = make_test_vectors(1000)
    spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA).write.parquet(
        f"{tmp_path}/vectors"
    )
    expected_links = (unit(vectors) @ unit(vectors).T >= 0.9).sum() - len(vectors)
    shuffle_bytes = []
    for num_shards in (4, 32):
        bytes_before = get_shuffle_write_bytes(spark)
        df = spark.read.parquet(f"{tmp_path}/vectors")
        rows = embeddings.cluster_embeddings(
            df, shard_components=vectors.size // num_shards + 1
        ).collect()
        assert (
            0.98 * expected_links <= sum(row.n_links for row in rows) <= expected_links
        )
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    assert vectors.nbytes < shuffle_bytes[1] < 1.2 * shuffle_bytes[0]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        embeddings.cluster_embeddings(spark.createDataFrame([], SCHEMA), threshold=0)
