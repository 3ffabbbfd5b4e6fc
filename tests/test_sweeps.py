"""Tests for shuffle behavior in Louvain sweeps."""

from itertools import combinations

import pytest

from quillgraph.graph import links, louvain
from quillgraph.operators import joins
from quillgraph.plans.sizing import BROADCAST_THRESHOLD_KEY, applied
from quillgraph.plans.workspace import pin
from tests.support import assert_same_rows, get_executed_plan, build_graph


@pytest.mark.parametrize(
    "slice_rows", [links.MIN_SLICE_ROWS, 1], ids=["whole", "sliced hub"]
)
def test_sweeps_avoid_sort_merge_join_when_broadcast_is_disabled(
    spark, monkeypatch, slice_rows
):
    plans = []

    def record_plan_and_pin(df):
        plans.append(get_executed_plan(df))
        return pin(df)

    monkeypatch.setattr(louvain, "pin", record_plan_and_pin)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(links, "MIN_SLICE_ROWS", slice_rows)
    edges = [*[(0, leaf) for leaf in range(1, 60)], *combinations(range(60, 64), 2)]
    with applied(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        communities_df = louvain.louvain(
            build_graph(spark, range(64), edges), attempts=1
        )
    assert_same_rows(
        communities_df.select("id", "community"),
        [(vertex, vertex // 60 * 60) for vertex in range(64)],
    )
    assert plans and not any("SortMergeJoin" in plan for plan in plans)
