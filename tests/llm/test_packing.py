"""Tests for packing documents into sequences."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quillgraph.llm import queries
from quillgraph.llm.packing import SequencePacker
from quillgraph.llm.packing_plan import plan_packing
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.llm.test_tokens import get_reference_encoder


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def compute_expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    encode = get_reference_encoder(queries.PACKING_VOCABULARY)
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = [*encode(text or ""), 1]
        for start in range(0, len(token_ids), capacity):
            piece = token_ids[start : start + capacity]
            pieces.append(
                (doc_id, start // capacity, start, len(piece), checksum(piece))
            )
    return sort_rows(pieces)


def get_sequence_lengths(layout: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(layout, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


def test_packs_entire_sample_corpus_near_optimally(spark, sample):
    layout = queries.packed_pieces(spark, sample).collect()
    lengths = get_sequence_lengths(layout)
    rows = spark.read.parquet(f"{sample}/documents.parquet").collect()
    assert sort_rows(row[:5] for row in layout) == compute_expected_pieces(rows, 4096)
    assert max(lengths) <= 4096
    assert len(lengths) <= 1.005 * math.ceil(sum(lengths) / 4096)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = make_edge_case_rows() + [
        (1, "a " * 63),
        (2, "a " * 64),
        *[(doc_id, "same short text") for doc_id in range(3, 60)],
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    packer = SequencePacker(queries.PACKING_VOCABULARY, capacity=64)
    layout_df = packer.layout(docs_df)
    pieces = layout_df.collect()
    assert sort_rows(row[:5] for row in pieces) == compute_expected_pieces(rows, 64)
    assert max(get_sequence_lengths(pieces)) == 64

    sequences = {
        row.sequence_id: row.ids
        for row in packer.sequences(docs_df, layout_df).collect()
    }
    assert sorted(map(len, sequences.values())) == sorted(get_sequence_lengths(pieces))
    assert all(
        checksum(sequences[row.sequence_id][row.offset :][: row.length])
        == row.ids_crc32
        for row in pieces
    )


def test_each_duplicate_row_is_packed_exactly_once(spark):
    n_copies = 50_000
    packer = SequencePacker(queries.PACKING_VOCABULARY, capacity=64)
    docs_df = spark.range(n_copies).selectExpr(
        "bigint(NULL) AS doc_id", "'same short text' AS text"
    )
    token_ids = [
        *get_reference_encoder(queries.PACKING_VOCABULARY)("same short text"),
        1,
    ]
    actual = (
        packer.sequences(docs_df, packer.layout(docs_df))
        .groupBy("ids")
        .count()
        .collect()
    )
    assert actual == [
        (token_ids * (64 // len(token_ids)), n_copies * len(token_ids) // 64)
    ]


def test_empty_input_returns_no_sequences(spark):
    assert (
        SequencePacker(queries.PACKING_VOCABULARY)
        .layout(documents(spark, []))
        .collect()
        == []
    )


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.sampled_from([1, 2, 7, 1000, 10**11])),
    st.integers(1, 20),
    st.sampled_from([0.1, 1 / 3, 1]),
)
def test_packing_plan_contains_exactly_the_input_pieces(counts, groups, small_share):
    histogram = np.array([counts.get(length, 0) for length in range(61)])
    packed_counts = Counter()
    for pattern in plan_packing(histogram, groups, small_share):
        assert (
            60
            > pattern.room
            == 60 - sum(length * copies for length, copies in pattern.content)
            >= 0
        )
        for length, copies in pattern.content:
            packed_counts[length] += copies * pattern.repeats
    assert packed_counts == counts


def test_configuration_packing_is_near_optimal_on_best_fit_worst_case():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = [6000, 6000, 6000, 12000]
    assert (
        sum(
            pattern.repeats
            for pattern in plan_packing(histogram, groups=10, small_share=1)
        )
        == 11000
    )
    assert (
        sum(
            pattern.repeats
            for pattern in plan_packing(histogram, groups=10, small_share=0.2)
        )
        <= 9001
    )
