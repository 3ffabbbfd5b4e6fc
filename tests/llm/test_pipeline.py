"""End-to-end tests for the pipeline from raw documents to packed sequences."""

import os
import subprocess
import sys
from pathlib import Path

import corpus_pipeline
from quillgraph.sources.store import Outputs
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_packing import compute_expected_pieces, get_sequence_lengths


def test_applies_all_stages_and_skips_them_on_rerun(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 300), "en", "web" if doc_id % 10 else "news")
        for doc_id in range(10, 110)
    ]
    dirty_rows = [
        (200, "καλημέρα κόσμε και αντίο", None, "web"),
        (201, clean_rows[0][1].upper(), "en", "web"),
        (202, generate_text(2, 90_000) + "and one more sentence", "en", "books"),
        # The password is a dummy test value.
        (
            203,
            generate_text(203, 300) + "password = 'correct-horse-battery'",
            "en",
            "news",
        ),
    ]
    docs_df = with_clashing_columns(
        documents(spark, clean_rows + dirty_rows + make_edge_case_rows())
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    layout = corpus_pipeline.run(spark, str(tmp_path), tmp_path / "out").collect()
    stage_dfs = [
        Outputs(spark, tmp_path / "out")[name].read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.dtypes for df in stage_dfs] == [docs_df.dtypes] * 4
    input_rows, filtered, deduplicated, masked, mixed = (
        df.collect() for df in (docs_df, *stage_dfs)
    )

    def get_doc_ids(rows: list) -> set:
        return {row.doc_id for row in rows}

    assert get_doc_ids(input_rows) - get_doc_ids(filtered) == {
        200,
        -9,
        -8,
        -7,
        -6,
        -5,
        -2,
    }
    assert get_doc_ids(filtered) - get_doc_ids(deduplicated) == {201, 2**40, -3}
    assert len(deduplicated) == len(get_doc_ids(deduplicated)) == len(masked)
    (masked_row,) = set(masked) - set(deduplicated)
    assert masked_row.text.endswith(
        "password = '[SECRET]'"
    ) and masked_row.n_chars == len(masked_row.text)
    assert set(mixed) <= set(masked) and mixed.count(masked_row) > 1
    assert sort_rows(row[:5] for row in layout) == compute_expected_pieces(mixed, 4096)
    assert max(get_sequence_lengths(layout)) <= 4096

    assert sort_rows(
        corpus_pipeline.run(spark, str(tmp_path), tmp_path / "out").collect()
    ) == sort_rows(layout)
    assert len(list(tmp_path.glob("out/*/*"))) == len(corpus_pipeline.STAGES)


def test_changed_input_invalidates_saved_stage_outputs(spark, tmp_path):
    for run_number in (1, 2):
        documents(spark, [(run_number, generate_text(run_number, 50))]).write.mode(
            "append"
        ).parquet(f"{tmp_path}/documents.parquet")
        assert (
            corpus_pipeline.run(spark, str(tmp_path), tmp_path / "out").count()
            == run_number
        )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    input_rows = docs_df.collect()
    deduplicated, masked, mixed, layout = (
        stage(spark, docs_df, "").collect() for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert sort_rows(deduplicated) == sort_rows(
        {row for row in input_rows if row.doc_id not in (-8, -7, -3)}
    )
    assert sort_rows(masked) == sort_rows(input_rows)
    assert (
        {row for row in input_rows if row.source != "books"}
        <= set(mixed)
        <= set(input_rows)
    )
    assert sort_rows(row[:5] for row in layout) == compute_expected_pieces(
        input_rows, 4096
    )


def test_runs_without_library_installed_on_workers(spark, tmp_path):
    documents(spark, [(1, generate_text(1, 50))]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from quillgraph.session import build_session
assert corpus_pipeline.run(build_session("local[2]"), ".").count() == 1
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": ""},
        check=True,
    )


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
