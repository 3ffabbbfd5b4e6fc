"""Tests for language identification."""

import numpy as np
import pyarrow as pa
import pytest

from quillgraph.llm import language, queries
from quillgraph.llm.batches import TextBatch
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for seed, lang in enumerate(list(SYLLABLES) * 5)
    ]
    return language.train_language_model(
        with_clashing_columns(documents(spark, rows + make_edge_case_rows()))
    )


def test_predicts_language_of_held_out_documents(spark, sample):
    labeled_df = spark.read.parquet(f"{sample}/documents.parquet")
    held_out = (
        queries.language_id(spark, sample)
        .where("held_out")
        .join(labeled_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 100
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 50)) for doc_id in range(40)]
    )
    relabeled_df = docs_df.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 5 = 0, 'leak', lang) AS lang"
    )
    relabeled_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.language_id(spark, str(tmp_path)).collect()
    assert any(row.held_out for row in rows)
    assert {row.lang_pred for row in rows} == {"en"}


def test_profile_is_weighted_sum_of_trigram_hypervectors():
    space = language.HypervectorSpace(dimensions=64)

    def encode_trigram(trigram: str) -> np.ndarray:
        letter_vectors = 1 - 2 * np.unpackbits(
            space._letter_vectors([ord(letter) for letter in trigram]), axis=1
        ).astype(int)
        return (
            np.roll(letter_vectors[0], 16)
            * np.roll(letter_vectors[1], 8)
            * letter_vectors[2]
        )

    profile = 8 * (
        encode_trigram("\0ab") + encode_trigram("ab\0")
    ) + 4 * encode_trigram("\0é\0")
    model = language.LanguageModel(space, ["xx"], profile[None])
    predicted, score = model.predict(TextBatch(pa.array(["ab AB,ab 1Ab é"])))
    assert (predicted.to_pylist(), score.tolist()) == (["xx"], [pytest.approx(1)])


def test_every_edge_case_row_gets_a_prediction(spark, model):
    rows = make_edge_case_rows() + [
        (1, generate_text(50, 30, "de")),
        (2, generate_text(51, 30, "ru").upper()),
    ]
    predictions = language.identify_languages(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    lang_by_id = {row.doc_id: row.lang_pred for row in predictions}
    assert len(predictions) == len(rows)
    assert [lang_by_id[doc_id] for doc_id in (1, 2, -4, 2**40, None)] == [
        "de",
        "ru",
        "en",
        "en",
        "en",
    ]
    assert sort_rows(row for row in predictions if row.lang_pred == "und") == [
        (doc_id, "und", 0.0) for doc_id in (-6, -7, -8, -9)
    ]
    assert all(0 <= row.score <= 1 for row in predictions)


def test_scores_are_independent_of_batching(model):
    texts = [generate_text(seed, 40, lang) for seed, lang in enumerate(SYLLABLES)]
    unbatched_scores = [
        model.predict(TextBatch(pa.array([text])))[1][0] for text in texts
    ]
    assert model.predict(TextBatch(pa.array(texts)))[1] == pytest.approx(
        unbatched_scores, abs=1e-12
    )


def test_ties_are_broken_by_language_code(spark):
    docs_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    predictions_df = language.identify_languages(
        docs_df, language.train_language_model(docs_df)
    )
    assert {row.lang_pred for row in predictions_df.collect()} == {"aa"}


def test_drops_documents_in_unknown_languages(spark, model):
    rows = [
        (1, generate_text(60, 12)),
        (2, "1234 5678"),
        (3, "καλημέρα κόσμε και αντίο"),
        (4, None),
        (5, generate_text(61, 12, "ru")),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert (
        language.drop_unknown_languages(docs_df, model).collect()
        == docs_df.where("doc_id IN (1, 5)").collect()
    )


def test_model_trained_on_empty_input_predicts_undetermined_and_drops_nothing(spark):
    empty_model = language.train_language_model(documents(spark, []))
    assert (
        language.identify_languages(documents(spark, []), empty_model).collect() == []
    )
    assert sort_rows(
        language.identify_languages(
            documents(spark, [(1, "words")]), empty_model
        ).collect()
    ) == [(1, "und", 0.0)]
    assert (
        language.drop_unknown_languages(
            documents(spark, [(1, "words")]), empty_model
        ).count()
        == 1
    )
