"""Tests that token counts and IDs match the tokenizer libraries' output for unsplit text."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from quillgraph import cli
from quillgraph.llm import queries, tokens
from quillgraph.llm.batches import TextBatch
from quillgraph.sources.store import Outputs
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

EDGE_CASE_CHARACTERS = " \n\t\r.,!?'sA7\u0301\u00a0\u0085\u2028\u3000\x1céΣİ汉😀"
EDGE_CASE_FRAGMENTS = [*EDGE_CASE_CHARACTERS, " ", "\n", "'ll", "word", "<|endoftext|>"]


def get_reference_encoder(name: str):
    """Return a function that encodes unsplit text to token IDs using the tokenizer library directly."""
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_sample_token_counts_match_reference(spark, sample):
    encode = get_reference_encoder(queries.COUNTING_VOCABULARY)
    rows = spark.read.parquet(f"{sample}/documents.parquet").collect()
    expected = [
        (
            row.doc_id,
            len(row.text.encode()),
            count := len(encode(row.text)),
            count > 512,
        )
        for row in rows
    ]
    assert sort_rows(queries.token_counts(spark, sample).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_edge_case_token_counts_match_reference(spark, name):
    encode = get_reference_encoder(name)
    expected = [
        (row[0], len((row[1] or "").encode()), len(encode(row[1] or "")))
        for row in make_edge_case_rows()
    ]
    result_df = tokens.count_tokens(
        with_clashing_columns(documents(spark, make_edge_case_rows())), name
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_splitting_text_preserves_token_ids(spark, name, monkeypatch):
    monkeypatch.setattr(tokens, "ENCODING_BATCH_BYTES", 40)
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2000)
    encoder = tokens.Encoder(spark, name)
    reference_encode = get_reference_encoder(name)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.ids(TextBatch(pa.array(texts)))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(reference_encode, texts))
        assert encoder.lengths(TextBatch(pa.array(texts))).tolist() == [
            len(reference_encode(text)) for text in texts
        ]

    assert_matches_reference()


def test_splits_hex_dump_without_whitespace():
    hex_dump = TextBatch(pa.array([bytes(range(256)).hex() * 10]))
    assert (
        np.diff(np.flatnonzero(tokens.find_word_boundaries(hex_dump.data))).max() < 30
    )


def test_text_is_not_split_when_tokenizer_crosses_word_boundaries(spark, tmp_path):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    text = generate_text(1, 200)
    expected = len(tokenizer.encode(text))
    tokenizer.enable_truncation(5)
    tokenizer.save(str(tmp_path / "whole.json"))
    assert tokens.Encoder(spark, tmp_path / "whole.json").lengths(
        TextBatch(pa.array([text]))
    ).tolist() == [expected]


def test_cli_writes_token_counts(spark, tmp_path):
    documents(spark, [(1, "one two three")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    cli.main(
        [
            "token_counts",
            "--data",
            str(tmp_path),
            "--out",
            f"{tmp_path}/out",
            "--limit",
            "2",
        ],
        queries.JOBS,
    )
    assert sort_rows(Outputs(spark, tmp_path / "out")["result"].read().collect()) == [
        (1, 13, 3, True)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        tokens.count_tokens(documents(spark, []), queries.COUNTING_VOCABULARY).collect()
        == []
    )
