"""Tests for exact substring deduplication and the underlying suffix sort."""

import bisect
import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quillgraph.llm import anchors, queries, repeats
from quillgraph.llm.batches import TextBatch
from quillgraph.llm.suffix_sort import compute_suffix_ranks
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def brute_force_remove_repeats(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return each row's ID, byte count, removed spans and retained bytes, using a set of all previously seen windows."""
    texts = {row[0]: (row[1] or "").encode() for row in rows}
    seen, results = set(), {}
    for doc_id in sorted(texts.keys() - {None}):
        data, duplicate_mask = texts[doc_id], bytearray(len(texts[doc_id]))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return sort_rows(
        (row[0], len(texts[row[0]]), *results.get(row[0], ([], texts[row[0]])))
        for row in rows
    )


def collect_removal_results(docs_df, **options) -> list[tuple]:
    results = repeats.remove_repeated_substrings(docs_df, **options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    )


def test_sample_corpus_matches_brute_force(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_remove_repeats(
            rows, 100
        )
    ]
    assert sort_rows(queries.repeated_passages(spark, sample).collect()) == expected


def test_edge_case_rows_match_brute_force(spark):
    passage = generate_text(9, 40)[:100]
    rows = make_edge_case_rows() + [
        (1, passage[:99]),
        (2, passage[99:] + "#" + passage[:99] + "#"),
        (3, passage),
        (4, passage),
        (5, "<" + passage + passage + ">"),
        (6, "a" * 5000),
        (7, "ab" * 50),
        (8, "ab" * 51),
    ]
    assert collect_removal_results(
        with_clashing_columns(documents(spark, rows))
    ) == brute_force_remove_repeats(rows, 100)


def test_splitting_frequent_line_across_buckets_preserves_result(spark):
    line = "a line that stands nearly everywhere"
    rows = [
        (seed, generate_text(seed, 6) + line + generate_text(-seed % 70, 6))
        for seed in range(200)
    ]
    assert collect_removal_results(
        documents(spark, rows), min_length=48, bucket_segments=8
    ) == brute_force_remove_repeats(rows, 48)


def test_passage_shared_by_distinct_texts_with_same_id_is_removed_once(spark):
    passage = generate_text(1, 50)
    actual = collect_removal_results(
        documents(
            spark, [(1, "<" + passage), (1, generate_text(2, 200) + "#" + passage)]
        )
    )
    assert sorted(
        n_bytes - len(retained_bytes) for _, n_bytes, _, retained_bytes in actual
    ) == [0, len(passage)]


def test_duplicate_rows_are_treated_as_one_document(spark):
    n_copies = 30_000
    passage = generate_text(1, 40)[:120]
    docs_df = spark.range(n_copies).selectExpr(
        "7L AS doc_id", f"'{passage}#{passage}' AS text"
    )
    actual = (
        repeats.remove_repeated_substrings(docs_df)
        .groupBy("removed", "kept")
        .count()
        .collect()
    )
    assert actual == [([(121, 241)], f"{passage}#".encode(), n_copies)]


def test_empty_input_returns_no_rows(spark):
    assert collect_removal_results(documents(spark, [])) == []


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a" * 9, b"ab" * 8, b"\xff", b"c" * 70]),
        min_size=20,
        max_size=60,
    ),
    st.integers(8, 20),
)
def test_suffix_ranks_match_naive_sort(chunks, half_depth):
    data = b"".join(chunks) * 2
    depth = 2 * half_depth - 1
    starts = np.arange(len(data) - depth + 1)
    group_sizes = np.array([len(starts) // 3, len(starts) - len(starts) // 3])
    keys = [(start >= group_sizes[0], data[start : start + depth]) for start in starts]
    sorted_keys = sorted(keys)
    ranks = compute_suffix_ranks(
        np.frombuffer(data, np.uint8), starts, group_sizes, depth
    )
    assert ranks.tolist() == [bisect.bisect_left(sorted_keys, key) for key in keys]


@pytest.mark.parametrize("length", [16, 50, 100])
def test_every_window_is_in_one_run_and_equal_windows_share_a_bucket(
    length, monkeypatch
):
    monkeypatch.setattr(anchors, "BLOCK_WINDOWS", 77)
    batch = TextBatch(
        pa.array(
            [
                generate_text(1, 90),
                "",
                "short",
                "x" + generate_text(1, 90),
                "z" * 300,
                None,
            ]
        )
    )
    bucket_by_window, window_starts = {}, []
    for _, run_start, run_stop, anchor, bucket in zip(
        *anchors.ByteWindows(length).runs(batch)
    ):
        for start in range(run_start, run_stop):
            window_starts.append(start)
            window = batch.data[start : start + length].tobytes()
            assert bucket_by_window.setdefault(window, (bucket, anchor - start)) == (
                bucket,
                anchor - start,
            )
    doc_spans = zip(batch.bounds, batch.bounds[1:])
    assert window_starts == [
        start
        for doc_start, doc_end in doc_spans
        for start in range(doc_start, doc_end - length + 1)
    ]
