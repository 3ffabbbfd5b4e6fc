"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and a binary trie self-join.

Only fingerprints are shuffled, and they are deduplicated first, so exact duplicates add no join cost.
The distinct fingerprints are partitioned into task-sized tries without missing any pair: two that
differ in at most k bits must match on one of any k + 1 disjoint bit blocks. Each task reduces its
pairs to one edge per fingerprint, and the edges are then grouped into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quillgraph.llm.arrays import (
    DisjointSets,
    sizes_to_offsets,
    to_bytes_and_offsets,
    sizes_to_segment_ids,
    ranges,
)
from quillgraph.llm.batches import (
    Columns,
    TextBatch,
    map_batches,
    map_texts,
    iter_group_batches,
)
from quillgraph.llm.groups import assign_component_ids
from quillgraph.llm.hamming_trie import FINGERPRINT_BITS, find_near_duplicate_pairs
from quillgraph.llm.occurrences import content_hash, number_occurrences
from quillgraph.operators.joins import lookup
from quillgraph.plans.sizing import compute_num_partitions
from quillgraph.plans.workspace import stash

HASH_SEED = 42
MAX_TRIE_SIZE = 4096
FINGERPRINTS_PER_TASK = 1_000_000


def fingerprint_texts(
    docs_df: DataFrame, shingle_words: int = 3, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``keep_cols`` and the 64-bit SimHash ``fingerprint`` of its full text.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, counting
    duplicates. Text is split on ASCII whitespace and ASCII-lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle. Null text, or text with no words, has fingerprint 0.
    """
    return map_texts(
        docs_df,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
        keep_cols,
    )


def cluster_by_simhash(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    trie_size: int = MAX_TRIE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, including those
    of null and empty texts. Duplicate rows are preserved. A row with a null id adds no edges; it gets
    the component of an identical fingerprint, or null if there is none. Empty input returns an empty
    result. Texts are never truncated, and other columns are ignored regardless of their names.
    ``trie_size`` limits per-task memory and does not affect the result.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"shingle_words must be positive, and max_distance below {FINGERPRINT_BITS}."
        )
    fingerprints_df = stash(fingerprint_texts(docs_df, shingle_words))
    distinct_df = stash(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).dropna()
    )
    components_df = assign_component_ids(
        stash(_find_near_duplicate_edges(distinct_df, max_distance, trie_size))
    )
    clusters_df = distinct_df.join(components_df, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return lookup(fingerprints_df, clusters_df, "fingerprint")


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_by_simhash`` cluster, with all its columns.

    Rows with the same id are deduplicated using a content hash as the tiebreaker. Rows with a null id
    cannot be identified as duplicates, so all are kept. Texts are not shuffled as long as Spark can
    broadcast the ids to drop.
    """
    clusters_df = cluster_by_simhash(docs_df, shingle_words, max_distance)
    duplicate_ids_df = stash(
        clusters_df.where("doc_id != component_id").select("doc_id").distinct()
    )
    keyed_df = docs_df.select(F.struct(docs_df["*"]).alias("row"), "doc_id")
    numbered_df = number_occurrences(
        lookup(keyed_df, duplicate_ids_df, "doc_id", "left_anti"),
        "doc_id",
        [content_hash("row")],
    )
    return numbered_df.where("occurrence = 0 OR doc_id IS NULL").select("row.*")


def _compute_fingerprints(texts: TextBatch, shingle_words: int) -> Columns:
    words, word_rows = texts.words()
    normalized_bytes, word_offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(pc.ascii_lower(words), "", " ")
    )
    word_counts = np.bincount(word_rows, minlength=len(texts))
    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_widths + 1, 0)
    rows = sizes_to_segment_ids(shingle_counts)
    shingle_starts = ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)

    content = normalized_bytes.tobytes()
    spans = zip(
        memoryview(word_offsets[shingle_starts]),
        memoryview(word_offsets[shingle_starts + shingle_widths[rows]] - 1),
    )
    hashes = np.fromiter(
        (xxh64_intdigest(content[start:end], HASH_SEED) for start, end in spans),
        "<u8",
        len(rows),
    )

    # Building a histogram per byte first takes an eighth of the work of counting bit by bit.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(rows * 256 + byte_values, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return [
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1)
        .view("<i8")
        .ravel()
    ]


def _find_near_duplicate_edges(
    distinct_df: DataFrame, max_distance: int, trie_size: int
) -> DataFrame:
    """Return ``src``/``dst`` edges with the same connected components as the full set of near-duplicate pairs."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_group_batches(batches, "trie", trie_size):
            trie_ids, fingerprints, doc_ids = (
                values.to_numpy() for values in batch.columns
            )
            union_find = DisjointSets(len(batch))
            for left, right in find_near_duplicate_pairs(
                trie_ids, fingerprints.view(np.uint64), max_distance
            ):
                union_find.unite(left, right)
            non_roots = np.flatnonzero(union_find.roots != np.arange(len(batch)))
            yield doc_ids[non_roots], doc_ids[union_find.parents()[non_roots]]

    count = distinct_df.count()
    num_partitions = compute_num_partitions(
        distinct_df.sparkSession, count * (max_distance + 1), FINGERPRINTS_PER_TASK
    )
    tries_df = _partition_into_tries(
        distinct_df, count, max_distance + 1, trie_size
    ).repartition(num_partitions, "trie")
    return map_batches(
        tries_df.sortWithinPartitions("trie", "fingerprint"),
        emit_edges,
        "src bigint, dst bigint",
    )


def _partition_into_tries(
    distinct_df: DataFrame, count: int, blocks: int, trie_size: int
) -> DataFrame:
    """Return ``trie``, ``fingerprint`` and ``id`` rows such that every near-duplicate pair shares a trie.

    The first split uses just enough bits for uniformly distributed fingerprints. Tries that are still
    oversized, for example due to a large near-duplicate cluster, are split again on the unused bits.
    """
    pending_df = distinct_df.withColumns(
        {"trie": F.lit(0), "unused": F.col("fingerprint")}
    )
    unused_bits, bounded_dfs = FINGERPRINT_BITS, []
    block_bits = min(
        FINGERPRINT_BITS // blocks, math.ceil(math.log2(2 + count / trie_size)) + 1
    )
    while True:
        pending_df = _split(pending_df, blocks, block_bits)
        unused_bits -= block_bits
        block_bits = unused_bits // blocks
        oversized_df = stash(
            pending_df.groupBy("trie")
            .count()
            .where(F.col("count") > trie_size)
            .select("trie")
        )
        if not block_bits or oversized_df.isEmpty():
            return reduce(DataFrame.union, bounded_dfs, pending_df).select(
                "trie", "fingerprint", "id"
            )
        bounded_dfs.append(lookup(pending_df, oversized_df, "trie", "left_anti"))
        pending_df = stash(lookup(pending_df, oversized_df, "trie", "left_semi"))


def _split(df: DataFrame, blocks: int, block_bits: int) -> DataFrame:
    """Explode each row per block of ``unused`` bits, assigning a trie by block value and removing that block."""
    block_starts = F.explode(F.lit([block * block_bits for block in range(blocks)]))
    return df.withColumn("start", block_starts).selectExpr(
        f"xxhash64(trie, start, (unused >>> start) & {2**block_bits - 1}) AS trie",
        f"(((unused >>> start) >>> {block_bits}) << start) | (unused & ~(-1L << start)) AS unused",
        "fingerprint",
        "id",
    )
