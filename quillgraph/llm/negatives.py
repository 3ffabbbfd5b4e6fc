"""Hard negative mining for retrieval models: rows with a different label that score nearly as high as a positive.

Vectors are quantized to integers, so scores and ties are exact, and hash-partitioned by id into R-trees
of bounded size, which avoids skew from hot labels or duplicate vectors. Each task keeps one block of
queries in memory and streams the materialized trees. A query's results from one tree prune the search of
the next, and only its top-k results leave the task. One search finds the positives and a second the negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quillgraph.llm.batches import Columns
from quillgraph.llm.parts import PartitionStore, search_partition_pairs
from quillgraph.llm.rtree import SCORE_LIMIT, TopKResults, RTree, compute_tile_order
from quillgraph.operators.joins import lookup
from quillgraph.operators.ranking import top_n_per_group
from quillgraph.plans.workspace import materialize_with_metrics, release, stash

# Number of components (vectors times dimensions) per tree and per query block.
TREE_COMPONENTS = 2**20
BLOCK_COMPONENTS = 2**19
# Smaller blocks do not justify the overhead of a separate task.
MIN_BLOCK_QUERIES = 256

COMPONENT_COUNT_EXPR = "nvl(sum(size(vector)), 0)"
TREE_SCHEMA = "part bigint, ids array<bigint>, labels array<bigint>, points array<int>, lows array<int>, highs array<int>"
QUERY_KEY = ("anchor_id", "positive_id")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    tree_components: int = TREE_COMPONENTS,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with both scores and the negative's ``rank``.

    Each component x of an ``embedding`` is quantized to floor(``scale`` * x), and a row's score is its inner
    product with the anchor. Rows are ranked by descending score, then ascending ``vec_id``. An anchor's
    positives are the top ``positives`` other rows with the same ``label``. Each positive is paired with the top
    ``negatives`` rows with a different label whose score is within ``window_percent`` of its own, bounds
    inclusive; higher-scoring rows are likely to be mislabelled. The result is exact. A positive with no
    matching row produces no output, which is always the case if its score is negative.
    Labels may be of any orderable type, such as topic names.

    A row is excluded if its id, label or vector is null, if a component is null or not finite, or if its
    score with itself would reach 2 ** 61. Vectors may have any dimension, but only those of equal dimension
    are compared; empty vectors score 0. Rows are deduplicated by id, keeping the smallest (vector, label)
    pair, and an id is an anchor if any of its rows is. Empty input gives an empty result, and other columns
    are ignored regardless of their names.
    """
    if (
        min(positives, negatives) < 1
        or not 0 <= window_percent[0] <= window_percent[1] <= 100
    ):
        raise ValueError(
            "Ask for one positive and negative at least, and for a window within 0 to 100 percent."
        )
    quantized, (num_components,) = materialize_with_metrics(
        stash, _quantize_embeddings(embeddings, is_anchor, scale), COMPONENT_COUNT_EXPR
    )
    trees = PartitionStore(
        _hash_partition(quantized, "vec_id", num_components / tree_components)
        .groupBy("part")
        .applyInArrow(_packed, TREE_SCHEMA)
    )

    anchors = quantized.where("is_anchor").selectExpr(
        "vec_id AS anchor_id", "label", "vector"
    )
    full_range_exprs = (
        "anchor_id AS positive_id",
        f"{1 - SCORE_LIMIT} AS lowest",
        f"{SCORE_LIMIT} AS highest",
    )
    positive_matches = _search_trees(
        trees, anchors.selectExpr("*", *full_range_exprs), positives, same_label=True
    )
    positive_pairs = stash(
        positive_matches.selectExpr(
            "anchor_id", "vec_id AS positive_id", "score AS positive_score"
        )
    )

    percent_of_score = "CAST(positive_score AS decimal(19)) * {} / 100".format
    min_score = f"bigint(ceil({percent_of_score(window_percent[0])}))"
    max_score = f"bigint(floor({percent_of_score(window_percent[1])}))"
    score_ranges = positive_pairs.selectExpr(
        *QUERY_KEY, f"{min_score} AS lowest", f"{max_score} AS highest"
    ).where("lowest <= highest")
    negative_matches = _search_trees(
        trees, lookup(score_ranges, anchors, "anchor_id"), negatives, same_label=False
    )
    release(quantized)
    trees.release()
    return negative_matches.join(positive_pairs, list(QUERY_KEY)).selectExpr(
        *QUERY_KEY,
        "place AS rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return one row per valid ``vec_id``, with an integer ``vector`` and ``label`` and the ``is_anchor`` flag."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # The limit check also drops null and NaN components: nulls propagate to the sum, and NaN exceeds any limit.
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.where(
        (squared_norm < SCORE_LIMIT / 2)
        & F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
    )
    # Appending a zero leaves scores unchanged and gives empty vectors one dimension.
    vector = F.array_append(
        F.transform(scaled, lambda x: F.floor(x).cast("int")), 0
    ).alias("vector")
    deduplicated = (
        valid_embeddings.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(F.struct(vector, "label")), F.bool_or(is_anchor))
        .toDF("vec_id", "row", "is_anchor")
        .select("vec_id", "row.*", "is_anchor")
    )
    if isinstance(deduplicated.schema["label"].dataType, IntegralType):
        return deduplicated.withColumn("label", F.col("label").cast("bigint"))
    # Encode each label as its smallest id. Each id now has one label, so unlike a hash this cannot collide.
    label_codes = deduplicated.groupBy("label").agg(F.min("vec_id").alias("code"))
    return lookup(deduplicated, label_codes, "label").selectExpr(
        "vec_id", "vector", "code AS label", "is_anchor"
    )


def _hash_partition(rows: DataFrame, key: str, parts: float) -> DataFrame:
    """Add a ``part`` column by hashing ``key``, and repartition so that each value gets its own task."""
    parts = max(1, math.ceil(parts))
    return rows.withColumn(
        "part", F.pmod(F.xxhash64(key), parts).cast("int")
    ).repartitionById(parts, "part")


def _search_trees(
    trees: PartitionStore, queries: DataFrame, count: int, same_label: bool
) -> DataFrame:
    """Return ``vec_id``, ``score`` and ``place`` for each query's top matches scoring in [``lowest``, ``highest``]."""
    num_queries, num_components = queries.selectExpr(
        "count(*)", COMPONENT_COUNT_EXPR
    ).first()
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        num_components / BLOCK_COMPONENTS,
        min(parallelism, num_queries / MIN_BLOCK_QUERIES),
    )
    blocks = PartitionStore(_hash_partition(queries, "anchor_id", num_blocks))
    search_fn = partial(_search_block, count=count, same_label=same_label)
    matches = search_partition_pairs(
        blocks,
        trees,
        search_fn,
        "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint",
    )
    blocks.release()
    return top_n_per_group(matches, QUERY_KEY, [F.desc("score"), "vec_id"], count)


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[pa.Table | pa.RecordBatch, np.ndarray]]:
    """Group rows by ``vector`` dimension and yield each group with its vectors as a matrix."""
    dims = pc.list_value_length(rows["vector"])
    for dim in pc.unique(dims).to_pylist():
        group = rows.filter(pc.equal(dims, dim))
        yield group, pc.list_flatten(group["vector"]).to_numpy().reshape(
            len(group), dim
        )


def _packed(rows: pa.Table) -> pa.Table:
    """Build one R-tree per vector dimension in a partition, and serialize each as a single row."""
    trees = []
    for group, points in _group_by_dimension(rows):
        order = compute_tile_order(points)
        tree = RTree.pack(group["vec_id"].to_numpy()[order], points[order])
        trees.append({**tree._asdict(), "labels": group["label"].to_numpy()[order]})
    columns = {name: [tree[name].ravel() for tree in trees] for name in trees[0]}
    return pa.table({"part": [rows["part"][0].as_py()] * len(trees), **columns})


class _QueryBatch:
    """The queries in a block that share a vector dimension, with their running top-k results."""

    def __init__(self, rows: pa.RecordBatch, vectors: np.ndarray, count: int):
        self._vectors = vectors
        self._labels = rows["label"].to_numpy()
        self._anchors, self._positives = (rows[name].to_numpy() for name in QUERY_KEY)
        self._best = TopKResults(
            rows["lowest"].to_numpy(), rows["highest"].to_numpy(), count
        )

    def search(self, tree: RTree, labels: np.ndarray, same_label: bool) -> None:
        def is_eligible(
            query_indices: np.ndarray, point_indices: np.ndarray
        ) -> np.ndarray:
            labels_match = self._labels[query_indices] == labels[point_indices]
            return (labels_match == same_label) & (
                self._anchors[query_indices] != tree.ids[point_indices]
            )

        tree.search(self._vectors, self._best, is_eligible)

    def found(self) -> Columns:
        is_match = self._best.scores > -SCORE_LIMIT
        query_indices, _ = np.nonzero(is_match)
        return (
            self._anchors[query_indices],
            self._positives[query_indices],
            self._best.ids[is_match],
            self._best.scores[is_match],
        )


def _search_block(
    block: pa.RecordBatch, trees: Iterator[pa.RecordBatch], count: int, same_label: bool
) -> list[Columns]:
    queries_by_dim = {
        vectors.shape[1]: _QueryBatch(rows, vectors, count)
        for rows, vectors in _group_by_dimension(block)
    }
    for tree_row in (row for batch in trees for row in batch.to_struct_array()):
        ids, labels, *coordinates = (
            tree_row[name].values.to_numpy()
            for name in ("ids", "labels", *RTree._fields[1:])
        )
        dim = len(coordinates[0]) // len(ids)
        if dim in queries_by_dim:
            queries_by_dim[dim].search(
                RTree(ids, *[values.reshape(-1, dim) for values in coordinates]),
                labels,
                same_label,
            )
    return [query_batch.found() for query_batch in queries_by_dim.values()]
