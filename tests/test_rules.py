"""Tests for data cleaning driven by a rules file."""

from __future__ import annotations

import json

import pytest

from quillgraph.jobs.articles import article_rules_apply
from quillgraph.sources.store import Outputs
from tests.brute import jobs as brute
from tests.support import (
    assert_same_rows,
    read_csv_output,
    read_table_rows,
    write_tables,
)


def write_rules_file(folder, rules: list[dict]) -> str:
    (folder / "rules.json").write_text(
        json.dumps(rules, indent=2, ensure_ascii=False), encoding="utf-8-sig"
    )
    return str(folder / "rules.json")


def test_each_rule_applies_to_output_of_previous_rule(spark, tmp_path):
    articles = [
        {
            "title": "a",
            "profile_author": "A. Brook",
            "citation": "1,204",
            "publisher": "Weir",
        },
        {
            "title": "b",
            "profile_author": "Ada Brook",
            "citation": "2",
            "publisher": "Scam Press",
        },
        {"title": "c", "profile_author": "Cy, Ada Brook", "citation": "3"},
        {"title": "d", "citation": "4", "publisher": "scam press"},
    ]
    rules = [
        {"action": "repair", "column": "profile_author", "lookup": "author_aliases"},
        {"action": "reject", "column": "publisher", "contains": ["Scam"]},
        {
            "action": "repair",
            "column": "profile_author",
            "contains": ["Brook"],
            "to": "Brook",
        },
        {"action": "repair", "column": "citation", "equals": ["1,204"], "to": "1204"},
    ]
    data_dir = write_tables(
        tmp_path,
        scraped_articles=articles,
        author_aliases=[(1, "A. Brook ", "Ada Brook")],
    )
    audit_df = article_rules_apply(
        spark, data_dir, tmp_path, write_rules_file(tmp_path, rules)
    )
    assert_same_rows(
        audit_df,
        [
            (1, 1, 0, 4, 2, 9),
            (2, 0, 2, 2, 1, 4),
            (3, 1, 0, 2, 1, 4),
            (4, 1, 0, 2, 1, 1208),
        ],
    )
    outputs = Outputs(spark, tmp_path)
    clean_df = outputs["clean"].read().select("title", "profile_author", "citation")
    assert_same_rows(clean_df, [("a", "Brook", "1204"), ("d", None, "4")])
    assert_same_rows(
        outputs["quarantine"].read().select("title", "rejected_by"),
        [("b", 2), ("c", 2)],
    )
    expected_repairs = [
        ("1", "A. Brook", "Ada Brook"),
        ("3", "Ada Brook", "Brook"),
        ("4", "1,204", "1204"),
    ]
    assert_same_rows(
        read_csv_output(spark, tmp_path, "repairs").drop("title", "column_name"),
        expected_repairs,
    )


def test_long_rule_list_matches_sequential_application(spark, sample, tmp_path):
    authors = sorted(
        {
            author
            for (author,) in read_table_rows(
                sample, "scraped_articles", "profile_author"
            )
            if author
        }
    )
    rules, reference_rules = [], []
    for year, old, new in zip(map(str, range(1980, 2010)), authors, authors[1:]):
        rules.append(
            {"action": "repair", "column": "profile_author", "equals": [old], "to": new}
        )
        rules.append({"action": "reject", "column": "pub_date", "equals": [year]})
        reference_rules.append(
            (
                "profile_author",
                False,
                lambda author, old=old, new=new: new if author == old else author,
            )
        )
        reference_rules.append(("pub_date", True, year.__eq__))
    audit_df = article_rules_apply(
        spark, sample, rules=write_rules_file(tmp_path, rules)
    )
    assert_same_rows(audit_df, brute.article_rules_apply(sample, reference_rules))


def test_empty_rule_list_keeps_all_rows_unchanged(spark, awkward, tmp_path):
    assert article_rules_apply(
        spark, awkward, tmp_path, write_rules_file(tmp_path, [])
    ).isEmpty()
    assert_same_rows(
        Outputs(spark, tmp_path)["clean"].read(),
        read_table_rows(awkward, "scraped_articles"),
    )


@pytest.mark.parametrize(
    "faulty",
    [
        {"action": "drop", "column": "title"},
        {"action": "reject", "column": "colour"},
        {"action": "reject", "column": "title", "equals": "Editorial"},
        {"action": "reject", "column": "title", "begins": ["A"]},
        {"action": "repair", "column": "title", "equals": ["A"]},
        {"action": "repair", "column": "title", "to": "A"},
        {"action": "repair", "column": "title", "lookup": "titles"},
    ],
)
def test_invalid_rule_raises_error_with_rule_number(spark, small, tmp_path, faulty):
    with pytest.raises(ValueError, match="Rule 2: "):
        article_rules_apply(
            spark,
            small,
            rules=write_rules_file(
                tmp_path, [{"action": "reject", "column": "title"}, faulty]
            ),
        )
