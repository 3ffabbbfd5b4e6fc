"""Tests for the array and batch utilities shared by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quillgraph.llm.arrays import DisjointSets, merge_ranges
from quillgraph.llm.batches import iter_group_batches
from tests.llm.corpus import compute_component_ids

PAIRS = st.lists(
    st.tuples(st.integers(0, 30), st.integers(0, 30)).map(sorted), max_size=40
)


def columns(pairs: list) -> np.ndarray:
    return np.array(pairs, np.int64).reshape(-1, 2).T


@settings(deadline=None)
@given(PAIRS)
def test_bounded_degree_trees_preserve_connected_components(edges):
    sets = DisjointSets(31)
    sets.unite(*columns(edges))
    parents = sets.parents(fan_out=2)
    expected = compute_component_ids(range(31), edges)
    assert (
        dict(enumerate(sets.roots))
        == compute_component_ids(range(31), enumerate(parents))
        == expected
    )
    assert np.bincount(parents).max() <= 3


@settings(deadline=None)
@given(PAIRS, PAIRS)
def test_merged_ranges_are_maximal_and_omit_excluded_ranges(included, excluded):
    def expand_ranges(ranges) -> set[int]:
        return {position for start, stop in ranges for position in range(start, stop)}

    starts, stops = merge_ranges(
        *columns(included), without=tuple(columns(excluded[:2]))
    )
    assert expand_ranges(zip(starts, stops)) == expand_ranges(included) - expand_ranges(
        excluded[:2]
    )
    assert (np.diff(np.column_stack([starts, stops]).ravel()) > 0).all()


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 7), st.integers(1, 7))
def test_rebatching_does_not_split_groups(keys, input_batch_size, max_rows):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(input_batch_size)
    output_batches = [
        batch["key"].to_pylist()
        for batch in iter_group_batches(batches, "key", max_rows)
    ]
    assert [key for batch in output_batches for key in batch] == keys
    assert sum(len(set(batch)) for batch in output_batches) == len(set(keys))
    assert all(
        len(batch) <= max_rows or len(set(batch)) == 1 for batch in output_batches
    )
