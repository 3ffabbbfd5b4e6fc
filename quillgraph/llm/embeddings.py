"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are counted and deduplicated before indexing, so exact duplicates add no search cost.
The distinct vectors are hash-partitioned by id, which spreads large near-duplicate clusters evenly.
One task per shard builds the index, audits its recall and finds the intra-shard links. For each pair of
shards, one is then streamed from the stored index as queries against the other, so every vector pair is
handled by exactly one task and each vector is shuffled twice regardless of the shard count. Tasks return
a link count and one parent link per vector, never the full list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillgraph.llm.arrays import DisjointSets, sizes_to_offsets
from quillgraph.llm.batches import Columns
from quillgraph.llm.groups import assign_component_ids
from quillgraph.llm.hnsw import HnswIndex, layer_sizes
from quillgraph.llm.parts import PartitionStore, search_partition_pairs
from quillgraph.llm.vector_search import Matches, RangeSearch, normalize_to_float32
from quillgraph.operators.joins import lookup
from quillgraph.plans.workspace import release, stash

# Shard size as vectors x dimensions: 128 MB in float32. A task needs about four times that in memory.
SHARD_COMPONENTS = 2**25
MIN_SHARDS = 4
MIN_MERGE_COSINE = 0.9

INDEX_SCHEMA = (
    "part int, vec_id bigint, copies bigint, vector {}, place bigint, host bigint, neighbours array<int>, "
    "beam bigint, recall double, n_links bigint, parent bigint"
)
LINKS_SCHEMA = "vec_id bigint, n_links bigint, parent bigint"


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    min_recall: float = 0.98,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Two vectors are linked if their ``embedding`` values have a cosine similarity of at least ``threshold``
    in double precision. There are no false positives. ``component_id`` is the smallest id in the connected
    component, and ``kept`` flags that row. Each shard's beam width is increased until audits against
    brute-force search reach ``min_recall``; the lowest measured recall is returned as ``audited_recall``.

    Vectors that are null, empty or all zeros, contain a null or non-finite element, or have a null id
    are never linked, nor are vectors of different dimensions. Rows are deduplicated by id, keeping
    one of their valid vectors. Identical vectors with different ids are all linked to each other.
    Empty input gives an empty result, and other columns are ignored regardless of their names.
    """
    if not 0 < threshold <= 1 or not 0 <= min_recall <= 1:
        raise ValueError(
            "threshold must lie above 0 and min_recall from 0, both up to 1."
        )
    valid_df = _filter_valid_embeddings(embeddings).withColumn(
        "digest", _digest("embedding")
    )
    id_digests = stash(valid_df.groupBy("vec_id").agg(F.min("digest").alias("digest")))
    digest_groups = id_digests.groupBy("digest").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    )
    deduped_df = stash(
        valid_df.drop("vec_id")
        .dropDuplicates(["digest"])
        .join(digest_groups.hint("merge"), "digest")
    )
    index = PartitionStore(
        build_index(
            deduped_df, threshold, min_recall, shard_components, F.col("copies")
        )
    )
    release(deduped_df)
    shard_stats = (
        index.rows.where("place = 0")
        .select("part", F.size("vector"), "recall")
        .collect()
    )
    links = _links(
        index, {shard: dimensions for shard, dimensions, _ in shard_stats}, threshold
    )
    index.release()

    recall = min((shard.recall for shard in shard_stats), default=1.0)
    component = F.coalesce("component", "vec_id")
    return (
        embeddings.select(F.col("vec_id").cast("bigint"))
        .distinct()
        .join(
            lookup(id_digests, _link_duplicate_groups(digest_groups, links), "digest"),
            "vec_id",
            "left",
        )
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("vec_id")).alias("kept"),
            F.lit(recall).alias("audited_recall"),
        )
    )


def build_index(
    embeddings: DataFrame,
    threshold: float,
    min_recall: float = 0.98,
    shard_components: int = SHARD_COMPONENTS,
    copies: Column | int = 1,
) -> DataFrame:
    """Build a sharded HNSW index with one row per valid vector. Vector ids must be unique.

    ``part`` is the shard id and ``place`` is the vector's position in the shard. ``host`` is the position of
    its representative node, and ``neighbours`` holds its adjacency lists in layer order. ``recall`` is the
    shard's audited recall at beam width ``beam``. ``n_links`` and ``parent`` are the vector's link count and
    union-find parent within the shard. ``copies`` is the number of identical vectors the row represents.
    """
    vector_type = (
        "array<float>"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    valid_df = _filter_valid_embeddings(
        embeddings, F.lit(copies).cast("bigint").alias("copies")
    ).selectExpr(
        "vec_id",
        "copies",
        f"CAST(embedding AS {vector_type}) AS vector",
        "size(embedding) AS dimensions",
    )
    # Collects one row per distinct vector length; a table rarely has more than one.
    dim_counts = sorted(valid_df.groupBy("dimensions").count().collect())
    shard_counts = [
        max(MIN_SHARDS, -(-dim * count // shard_components))
        for dim, count in dim_counts
    ]
    offsets = sizes_to_offsets(shard_counts)
    dims = np.array([dim for dim, _ in dim_counts], np.int32)
    shard_ranges = pa.table(
        {"dimensions": dims, "first": offsets[:-1], "shards": np.diff(offsets)}
    )
    return (
        lookup(
            valid_df,
            embeddings.sparkSession.createDataFrame(shard_ranges),
            "dimensions",
            "inner",
        )
        .withColumn("part", F.expr("int(first + pmod(xxhash64(vec_id), shards))"))
        .select(
            "part",
            "vec_id",
            "copies",
            "vector",
            F.xxhash64("part", "vec_id").alias("order"),
        )
        .repartitionById(max(int(offsets[-1]), 1), "part")
        .groupBy("part")
        .applyInArrow(
            lambda shard: _index_shard(shard, threshold, min_recall),
            INDEX_SCHEMA.format(vector_type),
        )
    )


def _filter_valid_embeddings(embeddings: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``vec_id``, ``embedding`` and ``extra_cols`` from rows with an id and a finite, non-zero vector."""
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda value: F.abs(value) < float("inf")) & F.exists(
        vector, lambda value: value != 0
    )
    valid_df = embeddings.where(is_valid & F.col("vec_id").isNotNull())
    return valid_df.select(F.col("vec_id").cast("bigint"), "embedding", *extra_cols)


def _digest(vector_col: str) -> Column:
    """Compute a 128-bit hash of a vector column, since 64 bits would collide across billions of vectors."""
    return F.struct(
        *[F.xxhash64(F.lit(half), vector_col).alias(half) for half in ("high", "low")]
    )


def _link_duplicate_groups(digest_groups: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``component`` and per-vector ``n_links`` for each ``digest``, including links among exact duplicates."""
    link_counts = (
        links.where("n_links > 0")
        .groupBy("vec_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    edges = links.where("vec_id != parent").selectExpr("vec_id AS src", "parent AS dst")
    return (
        digest_groups.join(link_counts, "vec_id", "left")
        .join(
            assign_component_ids(edges).withColumnRenamed("id", "vec_id"),
            "vec_id",
            "left",
        )
        .selectExpr(
            "digest",
            "copies - 1 + nvl(n_links, 0) AS n_links",
            "nvl(component, vec_id) AS component",
        )
    )


def _links(
    index: PartitionStore, dims_by_shard: dict[int, int], threshold: float
) -> DataFrame:
    """Return intra- and cross-shard results as rows of ``vec_id``, partial ``n_links`` and union-find ``parent``."""

    def should_search(indexed: int, passing: int) -> bool:
        # Alternate which shard of a pair serves as the index to balance the load across tasks.
        is_index_side = (indexed < passing) == ((indexed + passing) % 2 == 0)
        return is_index_side and dims_by_shard[indexed] == dims_by_shard[passing]

    search = partial(_search_shard, threshold=threshold)
    cross_links = search_partition_pairs(
        index,
        index.only("vec_id", "copies", "vector"),
        search,
        LINKS_SCHEMA,
        should_search,
    )
    return cross_links.union(
        stash(index.rows.where("n_links > 0").select(cross_links.columns))
    )


def _index_shard(shard: pa.Table, threshold: float, min_recall: float) -> pa.Table:
    shard = shard.sort_by("order")
    ids = shard["vec_id"].to_numpy()
    vectors = _lists_to_matrix(shard["vector"])
    graph = HnswIndex.build(
        normalize_to_float32(vectors), max(threshold, MIN_MERGE_COSINE)
    )
    search = RangeSearch(graph, vectors, threshold)
    beam, recall = search.audited_beam(min_recall)
    counts, parents = _aggregate_links(
        search.own_links(beam), shard["copies"].to_numpy(), first_query=0
    )

    node_ids = np.concatenate([np.arange(len(adjacency)) for adjacency in graph.layers])
    neighbours = np.vstack(graph.layers)[np.argsort(node_ids, kind="stable")]
    return pa.table(
        {
            **{name: shard[name] for name in ("part", "vec_id", "copies", "vector")},
            "place": np.arange(len(shard)),
            "host": graph.hosts,
            "neighbours": _matrix_to_lists(neighbours, np.bincount(node_ids)),
            "beam": np.full(len(shard), beam),
            "recall": np.full(len(shard), recall),
            "n_links": counts,
            "parent": ids[parents],
        }
    )


def _load_graph(shard: pa.RecordBatch) -> HnswIndex:
    sizes = layer_sizes(len(shard))
    node_ids = np.concatenate([np.arange(size) for size in sizes])
    adjacency = (
        pc.list_flatten(shard["neighbours"]).to_numpy().reshape(len(node_ids), -1)
    )
    layers = np.split(
        adjacency[np.argsort(np.argsort(node_ids, kind="stable"))],
        sizes_to_offsets(sizes)[1:-1],
    )
    return HnswIndex(
        normalize_to_float32(_lists_to_matrix(shard["vector"])),
        shard["host"].to_numpy(),
        layers,
    )


def _search_shard(
    shard: pa.RecordBatch, passing: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[Columns]:
    shard = shard.sort_by("place")
    search = RangeSearch(
        _load_graph(shard), _lists_to_matrix(shard["vector"]), threshold
    )
    beam = shard["beam"][0].as_py()
    for queries in passing:
        ids, copies = (
            np.concatenate([shard[name], queries[name]])
            for name in ("vec_id", "copies")
        )
        counts, parents = _aggregate_links(
            search.neighbours(_lists_to_matrix(queries["vector"]), beam),
            copies,
            len(shard),
        )
        linked_rows = np.flatnonzero(counts)
        yield ids[linked_rows], counts[linked_rows], ids[parents[linked_rows]]


def _aggregate_links(
    matches: Iterable[Matches], copies: np.ndarray, first_query: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's link count and parent index. Query indices are offset by ``first_query``."""
    counts = np.zeros(len(copies), np.int64)
    sets = DisjointSets(len(copies))
    for queries, candidates, is_link in matches:
        if is_link.any():
            counts[first_query + queries] += np.einsum(
                "ij,j->i", is_link, copies[candidates]
            )
            counts[candidates] += np.einsum(
                "ij,i->j", is_link, copies[first_query + queries]
            )
            _union_block_links(sets, first_query + queries, candidates, is_link)
    return counts, sets.parents()


def _union_block_links(
    sets: DisjointSets, left: np.ndarray, right: np.ndarray, is_link: np.ndarray
) -> None:
    """Union all linked pairs in a block.

    One link per vector is enough to merge a dense cluster, so only pairs still in different sets are enumerated.
    """
    rows = np.flatnonzero(is_link.any(axis=1))
    columns = np.flatnonzero(is_link.any(axis=0))
    sets.unite(left[rows], right[is_link.argmax(axis=1)[rows]])
    sets.unite(left[is_link.argmax(axis=0)[columns]], right[columns])
    rows, columns = np.nonzero(
        is_link & (sets.roots[left][:, None] != sets.roots[right])
    )
    sets.unite(left[rows], right[columns])


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray, rows_per_list: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        (sizes_to_offsets(rows_per_list) * matrix.shape[1]).astype(np.int32),
        matrix.ravel(),
    )
