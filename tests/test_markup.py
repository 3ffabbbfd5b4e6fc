"""Tests for finding HTML elements in pages of any size and structure. All pages are synthetic."""

from __future__ import annotations

import random
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quillgraph.functions import markup
from quillgraph.jobs.pages import article_page_extract
from tests.brute import pages
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_dataframe,
    to_tuples,
    write_tables,
)

ROW_TEMPLATE = '<div class="gs_scl"><div class="gsc_oci_field">{}</div><div class="gsc_oci_value">{}</div></div>'


def extract_texts(spark, elements, *html_pages: str) -> list[list]:
    tokenized_df = markup.tokenize_html(
        create_dataframe(spark, enumerate(html_pages), "number int, html string"),
        "html",
    )
    return [
        texts
        for _, texts in sorted(
            to_tuples(
                markup.with_element_texts(tokenized_df, "t", elements).select(
                    "number", "t"
                )
            )
        )
    ]


def test_extracts_full_text_of_deeply_nested_element(spark):
    page = f'<p>no</p><DIV id="title">a {"<div><b>" * 100}deep{"</b></div>" * 100} tail</div><div>no</div>'
    first_matches = F.array(
        *[F.get(markup.find_by_id(element_id), 0) for element_id in ("title", "x")]
    )
    assert extract_texts(spark, first_matches, page) == [["a deep tail", None]]


def test_extracted_text_matches_python_html_parser_on_random_trees(spark):
    rng = random.Random(0)
    noise = [
        "a",
        " b ",
        "1 < 2",
        "&amp;",
        "<br>",
        "</u>",
        '<!-- <p class="x"> -->',
        "<script>'<p class=x>'</script>",
    ]

    def generate_html(depth: int) -> str:
        tag = rng.choice(["div", "span", "B"])
        classes = rng.choice(['"x"', "'y x'", "y", '"xx" alt=">"'])
        children = [
            (
                generate_html(depth - 1)
                if depth and rng.random() < 0.6
                else rng.choice(noise)
            )
            for _ in range(3)
        ]
        return f"<{tag} class={classes}>{''.join(children)}</{tag.lower()}>"

    def parse_html(page: str) -> pages.Element:
        builder = pages.TreeBuilder()
        builder.feed(page)
        return builder.open[0]

    html_pages = [generate_html(4) for _ in range(150)]
    expected_matches = [parse_html(page).find("class", "x") for page in html_pages]
    outer_elements = markup.find_by_class("x")
    assert extract_texts(spark, outer_elements, *html_pages) == [
        [pages.get_first_text([element]) for element in matches]
        for matches in expected_matches
    ]
    inner_texts = [
        [pages.get_first_text(element.find("class", "y")) for element in matches]
        for matches in expected_matches
    ]
    assert (
        extract_texts(
            spark,
            markup.find_first_within(outer_elements, markup.find_by_class("y")),
            *html_pages,
        )
        == inner_texts
    )


def test_unclosed_element_ends_with_its_parent_or_page(spark):
    page = '<div class="row"><p class="cell">a</div>b<div class="row"><p class="cell">c<a href="'
    cells = markup.find_first_within(
        markup.find_by_class("row"), markup.find_by_class("cell")
    )
    assert extract_texts(spark, cells, page) == [["a", "c"]]


def test_batched_tag_matching_does_not_cross_page_boundaries(spark):
    expected_spans = {
        "<p><b>never closed": [(0, 2), (1, 2)],
        "</b></p><P\tid=a><p/></p><!-- </p> --></p>": [(2, 6), (3, 4), (5, 7)],
        None: None,
        "no tags": [],
        "<aÉ><aéb></Aé>": [(0, 2), (1, 3)],
    }
    input_df = create_dataframe(
        spark, enumerate(expected_spans), "number int, html string"
    ).coalesce(1)
    result_df = markup.tokenize_html(input_df, "html").select("number", "elements")
    assert [elements for _, elements in sorted(result_df.collect())] == list(
        expected_spans.values()
    )
    assert "lambdafunction" not in get_executed_plan(result_df)
    untagged_df = markup.tokenize_html(
        input_df.where("html IS NULL OR html = 'no tags'"), "html"
    )
    assert [row["elements"] for row in untagged_df.collect()] == [None, []]


@pytest.mark.parametrize(
    "filler",
    [
        ROW_TEMPLATE.format("Note", "x"),
        ROW_TEMPLATE.format("Note", "x")[:-12],
        "<a <a <a ",
    ],
    ids=len,
)
def test_parses_page_with_20000_rows_in_under_a_minute(spark, tmp_path, filler):
    rows_html = (
        ROW_TEMPLATE.format("Journal", "J")
        + filler * 20_000
        + ">"
        + ROW_TEMPLATE.format("Authors", "Ada &amp; Ben")
    )
    page = (
        1,
        "url",
        datetime(2021, 1, 1),
        f'<html><div id="gsc_oci_title">T</div>{rows_html}</html>',
    )
    data_dir = write_tables(tmp_path, stored_pages=[page])
    start_time = time.monotonic()
    result_df = article_page_extract(spark, data_dir).select(
        "title", "authors", "journal", "publisher"
    )
    assert_same_rows(result_df, [("T", "Ada & Ben", "J", "Unknown")])
    assert time.monotonic() - start_time < 60
