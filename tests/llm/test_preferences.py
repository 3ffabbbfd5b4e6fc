"""Tests for the quality classifier. The low-quality texts are deliberately corrupted test data."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quillgraph.llm import preferences, queries
from quillgraph.llm.batches import TextBatch
from quillgraph.llm.text_features import FEATURES, extract_text_features
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_executed_plan, read_table_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_document_text(doc_id: int) -> str:
    """Generate a document's text, corrupting every fourth document in one of three ways."""
    text = generate_text(doc_id, 40 + doc_id % 70)
    return (
        text
        if doc_id % 4
        else [text.upper(), text.replace(" ", " | "), (text[:40] + "\n") * 9][
            doc_id % 3
        ]
    )


def test_features_cover_full_text_and_are_independent_of_batching():
    texts = [row[1] for row in make_edge_case_rows()] + [
        "a b a b\na b a b\n\nc",
        "x " * 2**20,
        "x " * 2**20 + "#",
    ]
    batch_features = extract_text_features(TextBatch(pa.array(texts)))
    assert (
        batch_features.shape == (len(texts), FEATURES)
        and 0 <= batch_features.min()
        and batch_features.max() <= 1
    )
    assert (
        batch_features
        == np.vstack(
            [
                extract_text_features(TextBatch(pa.array([text], pa.string())))
                for text in texts
            ]
        )
    ).all()
    assert batch_features[-3, -3:].tolist() == [6 / 9, 5 / 8, 1 / 3]
    assert batch_features[-1, ord("#")] > 0 == batch_features[-2, ord("#")]


def test_weights_minimise_pairwise_loss_and_rank_unseen_texts(spark):
    def make_noisy_text(doc_id: int) -> str:
        return generate_text(doc_id, 200).replace(" ", "## ", doc_id % 5 * 40)

    texts = list(map(make_noisy_text, range(65)))
    pairs = [
        (a, b) for a in range(60) for b in range(a + 1, min(a + 9, 60)) if a % 5 < b % 5
    ] + [(4, 0)]
    pairs_df = spark.createDataFrame(
        [*pairs, pairs[0], (1, 999), (None, 2)], "winner bigint, loser bigint"
    ).coalesce(1)
    weights = preferences.fit_preferences(documents(spark, enumerate(texts)), pairs_df)

    features = extract_text_features(TextBatch(pa.array(texts)))
    differences = np.array(
        [features[winner] - features[loser] for winner, loser in [*pairs, pairs[0]]]
    )
    gradient = preferences.L2_PENALTY * weights - (
        differences.T / (1 + np.exp(differences @ weights))
    ).mean(axis=1)
    assert np.abs(gradient).max() < 1e-4
    assert (np.diff(features[60:] @ weights) < 0).all()


def test_fitted_odds_match_vote_ratio_when_raters_disagree(spark):
    texts = [make_document_text(0), make_document_text(1)]
    votes_df = spark.createDataFrame(
        [*[(1, 0)] * 9, (0, 1), (0, 0), (1, 1)], "winner bigint, loser bigint"
    ).coalesce(1)
    weights = preferences.fit_preferences(
        documents(spark, enumerate(texts)), votes_df, max_pairs=1
    )
    loser_strength, winner_strength = (
        extract_text_features(TextBatch(pa.array(texts))) @ weights
    )
    assert np.exp(winner_strength - loser_strength) == pytest.approx(9, rel=0.01)


@pytest.mark.parametrize("drop_share", [None, 0.6])
def test_handles_edge_case_rows_label_shift_and_explicit_drop_share(spark, drop_share):
    rows = [
        *[(doc_id, make_document_text(doc_id)) for doc_id in range(300)],
        *make_edge_case_rows(),
    ]
    # Low-quality documents make up half of the labels but only a quarter of the corpus.
    label_rows = [(doc_id, doc_id % 4) for doc_id in range(200) if doc_id % 4 < 2]
    label_rows += [(1, 1), (2, None), (None, 0), (3, 0), (3, 1), (6, 7), (999, 0)]
    labels_df = with_clashing_columns(
        spark.createDataFrame(label_rows, LABELS_SCHEMA).coalesce(1)
    )
    docs_df = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS quality", "1 AS strength"
    )
    scored = preferences.classify_quality(
        docs_df, labels_df, drop_share, max_pairs=150
    ).collect()

    assert sorted(map(str, (row.doc_id for row in scored))) == sorted(
        str(row[0]) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    scored_by_id = {row.doc_id: row for row in scored}
    assert (
        scored_by_id[-9].score == scored_by_id[-8].score
        and scored_by_id[-4].score == scored_by_id[-3].score
    )
    if drop_share:
        assert sum(1 - row.predicted for row in scored) / len(rows) == pytest.approx(
            drop_share - 0.01, abs=0.015
        )
    else:
        assert [scored_by_id[doc_id].predicted for doc_id in range(300)] == [
            0,
            1,
            1,
            1,
        ] * 75


def test_keeps_documents_tied_at_quantile_threshold(spark):
    strengths_df = spark.range(10).selectExpr(
        "double(least(id, 3)) AS strength", "int(NULL) AS quality"
    )
    quantile = preferences.StrengthHistogram(strengths_df).quantile
    assert quantile(0) <= 0 and 2 < quantile(0.3) == quantile(0.9) <= 3 < quantile(1)


@pytest.mark.parametrize("rows", [[], [(1, "Some text"), (2, None)]])
def test_single_class_labels_drop_no_documents(spark, rows):
    scored_df = preferences.classify_quality(
        documents(spark, rows),
        spark.createDataFrame([(1, 0)], LABELS_SCHEMA).coalesce(1),
    )
    assert [(row.score, row.predicted) for row in scored_df.collect()] == [
        (0.5, 1)
    ] * len(rows)


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    scored_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, sample).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored_by_id.items()
    )
    held_out_labels = [
        row
        for row in read_table_rows(sample, "labels", "doc_id", "quality")
        if scored_by_id[row[0]].held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    scored_by_id[doc_id].predicted == label
                    for doc_id, quality in held_out_labels
                    if quality == label
                ]
            )
            >= 0.9
        )


def test_saved_model_filters_new_documents_without_shuffle_and_supports_streaming(
    spark, tmp_path
):
    train_df = documents(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(200)]
    )
    labels_df = spark.range(200).selectExpr(
        "id AS doc_id", "int(id % 4 > 0) AS quality"
    )
    preferences.QualityModel.from_labels(train_df, labels_df, max_pairs=150).save(
        spark, f"{tmp_path}/model"
    )
    model = preferences.QualityModel.load(spark, f"{tmp_path}/model")

    new_ids = range(5000, 5100)
    new_docs_df = with_clashing_columns(
        documents(
            spark,
            [
                *[(doc_id, make_document_text(doc_id)) for doc_id in new_ids],
                *make_edge_case_rows(),
            ],
        )
    )
    new_docs_df.withColumns(
        {"strength": F.lit("extra"), "predicted": F.lit(0)}
    ).write.parquet(f"{tmp_path}/later")
    input_df = spark.read.parquet(f"{tmp_path}/later")
    filtered_df = model.keep_good(input_df)
    filtered_rows = filtered_df.collect()
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert filtered_df.columns == input_df.columns and set(
        map(str, filtered_rows)
    ) <= set(map(str, input_df.collect()))
    assert {row.doc_id for row in filtered_rows} & set(new_ids) == {
        doc_id for doc_id in new_ids if doc_id % 4
    }
    passing_ids_df = model.score(input_df).where("score >= 0.5").select("doc_id")
    assert sort_rows((row.doc_id,) for row in filtered_rows) == sort_rows(
        passing_ids_df.collect()
    )

    stream_df = model.keep_good(
        spark.readStream.schema(input_df.schema).parquet(f"{tmp_path}/later")
    )
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/kept").awaitTermination()
    assert sort_rows(spark.read.parquet(f"{tmp_path}/kept").collect()) == sort_rows(
        filtered_rows
    )


def test_model_trained_from_preferences_drops_requested_fraction(spark):
    docs_df = documents(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(200)]
    )
    pairs_df = spark.range(0, 120, 4).selectExpr("id + 1 AS winner", "id AS loser")
    model = preferences.QualityModel.from_preferences(
        docs_df, pairs_df, drop_share=0.25, max_pairs=150
    )
    assert sorted(row.doc_id for row in model.keep_good(docs_df).collect()) == [
        doc_id for doc_id in range(200) if doc_id % 4
    ]
    assert model.keep_good(documents(spark, [])).collect() == []
    assert (
        preferences.QualityModel.from_preferences(docs_df, pairs_df.limit(0), 0.25)
        .keep_good(docs_df)
        .count()
        == 200
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        preferences.QualityModel.from_preferences(docs_df, pairs_df, drop_share=25)
