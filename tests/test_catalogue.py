"""Tests for the publication catalogue's entity resolution and output tables."""

from quillgraph.jobs import catalogue
from quillgraph.jobs.catalogue import publication_catalogue_build
from quillgraph.sources.store import Outputs
from tests.support import assert_same_rows, read_csv_output, write_tables


def test_merges_records_transitively_by_shared_author_and_tracks_lineage(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        profile_papers=[
            *[("Ada", "Editorial", "Ada, Ben", None, "3", "2020")] * 2,
            ("Ada", " .", "Ada"),
        ],
        scraped_articles=[
            ("EDITORIAL ", " ben , Cy", "7"),
            ("Editorial", "Unknown", "12*"),
        ],
        repository_records=[
            {"title": "Editorial.", "full_names": "Cy", "pub_year": "2019"},
            {"title": "Editorial"},
        ],
        harvested_records=[
            (1, "Editorial", None, "Forthcoming", "Dot"),
            (2, "Rivers", None, "2001", "Ada"),
            (3,),
        ],
    )
    expected_works = [
        ("editorial", "ada", 3, 2019, 7, 2, 1, 1, 0),
        ("editorial", "", 0, None, None, 0, 1, 1, 0),
        ("editorial", "dot", 1, None, None, 0, 0, 0, 1),
        ("rivers", "ada", 1, 2001, None, 0, 0, 0, 1),
    ]
    assert_same_rows(
        publication_catalogue_build(spark, data_dir, tmp_path), expected_works
    )
    lineage_df = Outputs(spark, tmp_path)["source_rows"].read()
    assert_same_rows(
        lineage_df.groupBy("paper", "name_key").count(),
        [(*work[:2], sum(work[5:])) for work in expected_works],
    )
    assert_same_rows(
        lineage_df.where("source = 'harvested'").select("record_id", "name_key"),
        [(1, "dot"), (2, "ada")],
    )
    expected_untitled_counts = [
        ("profile", "1"),
        ("scraped", "0"),
        ("repository", "0"),
        ("harvested", "1"),
    ]
    assert_same_rows(
        read_csv_output(spark, tmp_path, "untitled_rows"), expected_untitled_counts
    )


def test_resolves_thousands_of_same_title_records_into_separate_works(spark, tmp_path):
    # Each author list shares one name with the next, except every 1,000th, which ends the chain.
    articles = [
        ("Editorial", f"P{i:05}, P{i + (i % 1000 < 999):05}") for i in range(5000)
    ]
    works_df = publication_catalogue_build(
        spark, write_tables(tmp_path, scraped_articles=articles)
    )
    expected = [(f"p{start:05}", 1000, 1000) for start in range(0, 5000, 1000)]
    assert_same_rows(works_df.select("name_key", "authors", "scraped_rows"), expected)


def test_connected_components_runs_only_on_papers_with_differing_author_sets(
    spark, tmp_path, monkeypatch
):
    vertex_counts = []
    original_connected_components = catalogue.connected_components

    def spy_connected_components(graph):
        vertex_counts.append(graph.vertices.count())
        return original_connected_components(graph)

    monkeypatch.setattr(catalogue, "connected_components", spy_connected_components)
    articles = [
        ("Rivers", "Ben, Ada"),
        ("Rivers", "ADA, Ben"),
        ("Slate", None),
        ("Editorial", "Cy"),
        ("Editorial", "Dot"),
    ]
    works_df = publication_catalogue_build(
        spark, write_tables(tmp_path, scraped_articles=articles)
    )
    expected = [
        ("rivers", "ada", 2, 2),
        ("slate", "", 0, 1),
        ("editorial", "cy", 1, 1),
        ("editorial", "dot", 1, 1),
    ]
    assert_same_rows(
        works_df.select("paper", "name_key", "authors", "scraped_rows"), expected
    )
    assert vertex_counts == [2]
