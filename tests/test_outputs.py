"""Tests that jobs write their documented outputs and respect their options."""

from __future__ import annotations

import pytest

from quillgraph import cli
from quillgraph.jobs import edges, keywords, pages, structure, study, vertices
from quillgraph.sources.store import Outputs
from tests.brute.jobs import EXPECTED
from tests.small_tables import ADA, BEN, DOT, LONER
from tests.support import (
    assert_same_rows,
    normalize_to_unit_mean,
    read_csv_output,
    read_table_rows,
    to_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (pages.article_page_extract, "articles"),
        (edges.edge_direction_fix, "edges"),
        (vertices.job_title_codes, "vertices"),
    ],
)
def test_writes_result_as_csv_with_header(spark, small, tmp_path, job, output):
    result_df = job(spark, small, tmp_path)
    written_df = read_csv_output(spark, tmp_path, output)
    assert written_df.columns == result_df.columns
    assert_same_rows(
        written_df,
        [
            tuple(value if value is None else str(value) for value in row)
            for row in to_tuples(result_df)
        ],
    )
    assert not written_df.isEmpty()


def test_writes_researchers_with_corrected_names(spark, small, tmp_path):
    pages.profile_header_extract(spark, small, tmp_path)
    assert read_csv_output(spark, tmp_path, "researchers").first().asDict() == {
        "Researcher": "Ben",
        "Position": "Head, Lab",
    }


@pytest.mark.parametrize(
    ("job", "output"),
    [(edges.internal_subgraph, "vertices"), (edges.network_view_export, "nodes")],
)
def test_writes_internal_network_including_isolated_vertices(
    spark, small, tmp_path, job, output
):
    result_df = job(spark, small, tmp_path)
    outputs = Outputs(spark, tmp_path)
    assert_same_rows(
        [row[:2] for row in to_tuples(outputs[output].read())],
        [author[:2] for author in (ADA, BEN, DOT, LONER)],
    )
    assert_same_rows(outputs["edges"].read(), to_tuples(result_df))


def test_study_computes_network_metrics_from_latest_valid_pages(spark, small, tmp_path):
    authors = [
        ("Ada", 0, "Dean"),
        ("Ben", 1, "Tutor"),
        ("Cy", 2, "Unkown"),
        ("Dot", 3, "Unkown"),
    ]
    full_metrics = zip(
        authors,
        [3, 1, 2, 2],
        [1, 0, 1, 1],
        normalize_to_unit_mean(9.7796, 3.7709, 6.5581, 6.5581),
    )
    expected = [("full", *author, *metrics) for author, *metrics in full_metrics]
    expected += [("internal", *author, 1, 0, 1.0) for author in authors[:2]]
    assert_same_rows(
        study.pages_to_network_study(spark, small, tmp_path), expected, tolerance=1e-3
    )
    expected_listings = [
        ("Ada", "Rivers", "Ada, bn, Cy, Dot", "4"),
        (" Ben ", "Slate", None, "Unknown"),
    ]
    assert_same_rows(Outputs(spark, tmp_path)["listings"].read(), expected_listings)
    assert_same_rows(
        read_csv_output(spark, tmp_path, "vertices"),
        [(str(author_id), name, title) for name, author_id, title in authors],
    )
    assert_same_rows(
        read_csv_output(spark, tmp_path, "edges"),
        [(*endpoints, "1", "4") for endpoints in ("01", "02", "03", "23")],
    )


def test_writes_ego_network_of_selected_author(spark, small, tmp_path):
    result_df = structure.chosen_person_paths(
        spark, small, tmp_path, "Ada", full_hops=2, internal_hops=1, outsider="Tutor"
    )
    within_one_hop = [
        (1, "Ada", 0, 1.0, None),
        (2, "Ben", 1, 1.0, 1),
        (3, "Cy", 1, 1.0, 1),
    ]
    full_rows = [
        (*row, score)
        for row, score in zip(
            [*within_one_hop, (4, "Dot", 2, 2.0, 2)], [0.0, 0.5, 0.5, 0.0]
        )
    ]
    assert_same_rows(
        result_df,
        [("full", 1, *row) for row in full_rows]
        + [("internal", 1, *row, 0.0) for row in within_one_hop],
    )
    pairs = [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)]
    expected = [("full", 1, *pair) for pair in pairs] + [
        ("internal", 1, *pair) for pair in pairs[:2]
    ]
    assert_same_rows(Outputs(spark, tmp_path)["edges"].read(), expected)


def test_every_author_with_selected_name_is_a_source_vertex(spark, awkward):
    names = [
        name
        for (name,) in read_table_rows(awkward, "author_nodes", "author_name")
        if name
    ]
    name = max(names, key=names.count)
    result_df = structure.chosen_person_paths(
        spark, awkward, name=name, full_hops=3, internal_hops=2
    )
    assert names.count(name) > 1
    assert_same_rows(result_df, EXPECTED["chosen_person_paths"](awkward, name, (3, 2)))


def test_outsider_marker_and_keyword_separator_are_configurable(spark, small, tmp_path):
    internal_df = vertices.isolated_authors_drop(
        spark, small, outsider="Professor"
    ).where("scope = 'internal'")
    assert_same_rows(internal_df.select("author_name"), [("Ben",), ("Cy",)])
    data_dir = write_tables(tmp_path, repository_records=[{"keywords": "a;b | C"}])
    assert to_tuples(keywords.keyword_graph_build(spark, data_dir, separator="|")) == [
        ("a;b", "c", 0, 1, 1)
    ]


def test_rejected_years_are_configurable_via_cli(spark, small, tmp_path):
    cli.main(
        [
            "article_schema_report",
            "--data",
            small,
            "--out",
            str(tmp_path),
            "--rejected-years",
            "85",
            "2020",
        ]
    )
    assert to_tuples(
        Outputs(spark, tmp_path)["clean"].read().select("title", "pub_date")
    ) == [("Slate", "2022")]
    assert ("clean", "citations", "bigint", "1", "1", "0", "0") in to_tuples(
        read_csv_output(spark, tmp_path, "schema_report")
    )
