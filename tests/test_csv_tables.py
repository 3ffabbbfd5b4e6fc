"""Tests for reading input tables from CSV files. All names in the test data are fictional."""

from __future__ import annotations

import csv
import datetime

import pytest

from quillgraph.plans.sizing import applied
from quillgraph.sources.catalog import Inputs, read_table, read_malformed_rows
from quillgraph.sources.folders import read_files
from tests.support import assert_same_rows

EDGE_CASE_STRINGS = [
    "a\uffffb",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    '"\n1,looks,whole\n"',
    "\n" * 3000,
    "#Zoë’s ",
]


@pytest.mark.parametrize("table", ["author_nodes", "author_aliases"])
def test_large_multiline_csv_is_split_by_byte_range_and_preserves_order(
    spark, tmp_path, table
):
    rows = [(i, EDGE_CASE_STRINGS[i % 8], EDGE_CASE_STRINGS[i % 5]) for i in range(200)]
    start_column = int(table == "author_aliases")
    with open(tmp_path / "long.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows(
            row[start_column:] for row in [("id", "Alias name", "Author name"), *rows]
        )
    with applied(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert read_files(spark, f"{tmp_path}/long.csv").count() > 10
        assert_same_rows(
            read_table(spark, Inputs(csv={table: f"{tmp_path}/long.csv"}), table), rows
        )


def test_rows_are_numbered_in_path_order_across_files_with_different_headers(
    spark, tmp_path
):
    files = {
        "a.csv": "Alias,Author\nA,Ada\n",
        "b.csv": ",Alias,Author\n7,B,Ben\n8,Be,Ben\n",
        "c.csv": "Note,Author Name,ALIAS NAME\nthe largest file would be read first,Cy,C\n",
        "d.csv": "alias_no,Short,Long\n40,D,Di\n,Dee,Di\n",
        "e.csv": "\nAlias\nE\n",
        "f.csv": "",
        "g.csv": "Alias,Author\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    rows_with_author = [
        (0, "A", "Ada"),
        (1, "B", "Ben"),
        (2, "Be", "Ben"),
        (3, "C", "Cy"),
        (40, "D", "Di"),
        (5, "Dee", "Di"),
    ]
    aliases_df = read_table(
        spark, Inputs(csv={"author_aliases": str(tmp_path)}), "author_aliases"
    )
    assert_same_rows(aliases_df, [*rows_with_author, (6, "E", None)])


def test_malformed_records_in_csv_with_header_are_reported_not_truncated_or_padded(
    spark, tmp_path, caplog
):
    header = "research_name,title,author_list,venue,citation_count,pub_year,scraped_at,loaded_on"
    wrong_length_records = [
        "Ada,Rivers, revisited,Ada,Letters,4,2020,,2021-03-01",
        "Ada,Lakes",
    ]
    records = [
        'Ada,Seas,Ada,"",1,2019,,2021-03-01',
        *wrong_length_records,
        "Ada,Ponds,Ada,,2,2018,,soon",
    ]
    (tmp_path / "papers.csv").write_text("\n".join([header, *records]))
    inputs = Inputs(csv={"profile_papers": f"{tmp_path}/papers.csv"})
    expected = [("Seas", "", datetime.date(2021, 3, 1)), ("Ponds", None, None)]
    assert_same_rows(
        read_table(spark, inputs, "profile_papers").select(
            "title", "venue", "loaded_on"
        ),
        expected,
    )
    assert "profile_papers: 3 records" in caplog.text
    malformed_records = [
        *wrong_length_records,
        '["Ada","Ponds","Ada",null,"2","2018",null,"soon"]',
    ]
    assert_same_rows(
        read_malformed_rows(spark, inputs, "profile_papers"),
        [(record,) for record in malformed_records],
    )
