"""Tests for quality rules and the quantile sketches used to compute their thresholds."""

import duckdb
import numpy as np
import pytest

from quillgraph.llm import quality, quantile_sketch, queries
from quillgraph.llm.plain_sql import QUALITY_COUNTS_SQL
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def test_counts_match_reference_sql(spark, sample, tmp_path):
    edge_cases_df = (
        documents(spark, make_edge_case_rows()).dropna(subset="doc_id").distinct()
    )
    spark.read.parquet(f"{sample}/documents.parquet").union(
        edge_cases_df
    ).write.parquet(f"{tmp_path}/documents.parquet")
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    expected = connection.sql(QUALITY_COUNTS_SQL)
    actual_df = queries.quality_rules(spark, str(tmp_path)).select(expected.columns)
    assert sort_rows(actual_df.collect()) == sort_rows(expected.fetchall())


def test_counts_match_hand_computed_values(spark):
    text = "a b c d e #1\n \na b c d e #1\n \né<> x"
    (row,) = quality.compute_quality_metrics(documents(spark, [(1, text)])).collect()
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    ) == (14, 18, 4, 1, 12)
    assert row.base_failed


def test_drops_low_quality_and_keeps_clean_documents(spark, sample):
    results_df = queries.quality_rules(spark, sample).join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    rows = results_df.where("NOT base_failed").collect()
    assert np.mean([row.kept for row in rows if row.quality == 1]) > 0.98
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.1


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    def make_markup_text(seed: int) -> str:
        return generate_text(seed, 80).replace(" ", "* ")

    rows = [
        *[(seed, generate_text(seed, 80), "en", "news") for seed in range(150)],
        *[(seed, make_markup_text(seed), "en", "forum") for seed in range(200, 240)],
        (300, make_markup_text(300), "en", "news"),
        (301, make_markup_text(301), "en", "tiny"),
        (302, make_markup_text(302), None, None),
        (303, generate_text(303, 80), None, None),
    ]
    dropped = (
        quality.apply_quality_rules(documents(spark, rows)).where("NOT kept").collect()
    )
    assert {row.doc_id: row.outliers for row in dropped} == {
        300: ["symbols"],
        301: ["symbols"],
        302: ["symbols"],
    }


def test_outlier_bounds_scale_with_source_spread(spark):
    def make_styled_text(seed: int, n_styled_words: int) -> str:
        # The asterisks and uppercase words are synthetic test data.
        *head, tail = generate_text(seed, 400).split(" ", n_styled_words)
        return "".join(f"*{word.upper()} " for word in head) + tail

    rows = [
        *[(seed, make_styled_text(seed, 0), "en", "news") for seed in range(40)],
        *[
            (seed, make_styled_text(seed, seed % 12), "en", "forum")
            for seed in range(100, 140)
        ],
        *[
            (seed, make_styled_text(0 if seed < 235 else seed, 0), "en", "copies")
            for seed in range(200, 240)
        ],
        (300, make_styled_text(300, 20), "en", "news"),
        (301, make_styled_text(300, 20), "en", "forum"),
        (302, generate_text(302, 20) + "5%", "en", "news"),
        (303, generate_text(303, 4000) + "1% 2% 3% 4% 5%", "en", "news"),
    ]
    dropped = (
        quality.apply_quality_rules(documents(spark, rows)).where("NOT kept").collect()
    )
    assert {row.doc_id: row.outliers for row in dropped} == {
        300: ["symbols", "capitals"]
    }


def test_evaluates_every_edge_case_row(spark):
    results_df = quality.apply_quality_rules(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    ).select("doc_id", "kept")
    assert sort_rows(results_df.collect()) == sort_rows(
        (row[0], row[0] in (-4, -3, 2**40, None)) for row in make_edge_case_rows()
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.apply_quality_rules(documents(spark, [])).collect() == []


def test_sketches_merge_losslessly_and_preserve_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), np.zeros(1000))
    values_df = spark.createDataFrame(
        enumerate(values.tolist()), "place int, x double"
    ).selectExpr("place % 7 AS part", "x")
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(values_df, ["part"], "x"), []
    )
    assert sort_rows(merged_df.collect()) == sort_rows(
        quantile_sketch.sketch(values_df, [], "x").collect()
    )
    count, *estimates = quantile_sketch.estimate_quantiles(
        merged_df, [], {"low": 0.1, "middle": 0.5, "high": 0.99}
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert (count, estimates) == (
        4000,
        pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR),
    )
