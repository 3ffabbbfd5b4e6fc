"""Tests for temperature-based source mixing."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quillgraph.llm import mixing, queries
from quillgraph.llm.mixing import MixTarget
from quillgraph.plans.sizing import applied
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import get_executed_plan

TOKENS_BY_SOURCE = {"web": 90_000, "books": 9_000, None: 1_000}


def entropy(values) -> float:
    return -sum(value / sum(values) * math.log(value / sum(values)) for value in values)


def weights(spark, target: MixTarget) -> dict:
    token_counts_df = spark.createDataFrame(
        TOKENS_BY_SOURCE.items(), "source string, n_tokens bigint"
    )
    return {
        row.source: row
        for row in mixing.compute_source_weights(token_counts_df, target).collect()
    }


@pytest.fixture(scope="module")
def skewed(spark):
    """Return ten-token documents whose per-source token totals match ``TOKENS_BY_SOURCE``."""
    sources = [
        source
        for source, tokens in TOKENS_BY_SOURCE.items()
        for _ in range(tokens // 10)
    ]
    return documents(
        spark,
        [(doc_id, "word " * 9, "en", source) for doc_id, source in enumerate(sources)],
    )


def test_exponent_achieves_target_entropy(spark):
    source_weights = weights(spark, MixTarget(entropy_gain=0.5, max_epochs=1000))
    raw_weights = {
        source: tokens ** source_weights["web"].exponent
        for source, tokens in TOKENS_BY_SOURCE.items()
    }
    assert entropy(raw_weights.values()) == pytest.approx(
        (entropy(TOKENS_BY_SOURCE.values()) + math.log(3)) / 2, abs=1e-5
    )
    normalised = [weight / sum(raw_weights.values()) for weight in raw_weights.values()]
    assert [
        source_weights[source].weight for source in TOKENS_BY_SOURCE
    ] == pytest.approx(normalised)


def test_max_epochs_caps_upsampling(spark):
    source_weights = weights(spark, MixTarget(entropy_gain=1, max_epochs=3))
    assert 2.999 < source_weights[None].budget / TOKENS_BY_SOURCE[None] <= 3


@pytest.mark.parametrize(("gain", "exponent"), [(0, 1), (1, 0)])
def test_entropy_gain_bounds_give_proportional_and_uniform_weights(
    spark, gain, exponent
):
    assert weights(spark, MixTarget(gain, max_epochs=1000))["web"].exponent == exponent


def test_each_source_fills_its_budget_with_full_epochs_first(spark, skewed):
    target = MixTarget(max_epochs=3.5)
    samples = mixing.mix_sources(skewed, target).collect()
    source_weights = weights(spark, target)
    for source, allocation in source_weights.items():
        source_samples = [row for row in samples if row.source == source]
        assert abs(10 * len(source_samples) - allocation.budget) <= 5
        assert sorted(row.start for row in source_samples) == list(
            range(0, 10 * len(source_samples), 10)
        )
        assert all(
            row.epoch == row.start // allocation.tokens for row in source_samples
        )
        assert len({(row.doc_id, row.epoch) for row in source_samples}) == len(
            source_samples
        )
    by_start = sorted((row.start, row.doc_id) for row in samples if row.source is None)
    assert [doc_id for _, doc_id in by_start[:100]] != [
        doc_id for _, doc_id in by_start[100:200]
    ]


def test_sampling_depends_on_seed_but_not_partitioning(skewed):
    def collect_samples(df, seed):
        return sort_rows(
            mixing.mix_sources(df, seed=seed)
            .select("doc_id", "epoch", "start")
            .collect()
        )

    assert (
        collect_samples(skewed, 1)
        == collect_samples(skewed.repartition(5), 1)
        != collect_samples(skewed, 2)
    )


def test_proportional_mix_samples_each_edge_case_row_once_per_epoch(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    mixed_df = mixing.mix_documents(
        docs_df, MixTarget(entropy_gain=0, budget=2), tokens=F.col("n_chars")
    )
    assert mixed_df.columns == docs_df.columns
    assert sort_rows(mixed_df.collect()) == sort_rows(docs_df.collect() * 2)


def test_mixing_shuffles_document_text_once(spark, skewed):
    with applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        post_join_plan, _ = get_executed_plan(mixing.mix_documents(skewed)).split(
            "Join", maxsplit=1
        )
    assert "Window" not in post_join_plan and "Exchange" not in post_join_plan


def test_sample_counts_are_not_broadcast_even_when_small(skewed):
    assert "Broadcast" not in get_executed_plan(mixing.mix_documents(skewed))


def test_documents_with_null_ids_are_sampled_without_bias(skewed):
    docs_df = skewed.withColumns(
        {
            "number": F.col("doc_id"),
            "doc_id": F.expr("if(doc_id % 3 = 0, NULL, doc_id)"),
        }
    )
    samples = mixing.mix_sources(docs_df).collect()
    mixed_docs = mixing.mix_documents(docs_df).collect()
    assert Counter((row.doc_id, row.source) for row in mixed_docs) == Counter(
        (row.doc_id, row.source) for row in samples
    )
    assert (
        max(Counter(row.number for row in mixed_docs if row.source == "web").values())
        == 1
    )
    for quarter in range(4):
        doc_ids = [
            row.doc_id
            for row in samples
            if row.source == "web" and int(4 * row.progress) == quarter
        ]
        assert doc_ids.count(None) / len(doc_ids) == pytest.approx(1 / 3, abs=0.05)


def test_rebalances_sample_corpus_without_python_workers(spark, sample):
    mix_df = queries.source_mix(spark, sample)
    input_tokens = Counter()
    sampled_tokens = Counter()
    for row in spark.read.parquet(f"{sample}/documents.parquet").collect():
        input_tokens[row.source] += len(row.text.split()) + 1
    for row in mix_df.collect():
        sampled_tokens[row.source] += row.n_tokens
    assert entropy(sampled_tokens.values()) > entropy(input_tokens.values())
    assert sampled_tokens.total() == pytest.approx(input_tokens.total(), rel=0.02)
    assert not re.search("Python|Arrow|RDD", get_executed_plan(mix_df))


def test_empty_input_returns_empty_mix(spark):
    assert mixing.mix_documents(documents(spark, [])).collect() == []


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixTarget(max_epochs=2, budget=3)
