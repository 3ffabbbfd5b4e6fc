"""Test tables small enough to compute expected results by hand. All data is synthetic, including the ORCID."""

from __future__ import annotations

from datetime import date, datetime, timezone

from tests.awkward_tables import make_article_row_html

SEPTEMBER = datetime(2021, 9, 1, tzinfo=timezone.utc)
OCTOBER = datetime(2021, 10, 5, tzinfo=timezone.utc)
ORCID = "9000-0000-0000-001X"
BASE_URL = "https://site.example/"
TEAM = "Ada, bn, Cy, Dot"
PLANT_SUBJECTS = "Earth > Plants. UNSPECIFIED. "

ADA, BEN, CY, DOT, LONER = AUTHORS = [
    (1, "Ada", "Professor"),
    (2, "Ben", None),
    (3, "Cy", "Unkown"),
    (4, "Dot", "Professor"),
    (5, "ada ", "Tutor"),
]
# Two triangles sharing edge (2, 3), one edge stored in both directions, and one dangling edge.
EDGES = [
    (1, 2, 2, 4),
    (2, 1, 1, None),
    (1, 3, 1, 0),
    (2, 3, 1, 2),
    (2, 4, 3, 0),
    (3, 4, 1, 8),
    (4, 9, 1, 1),
]
ARTICLES = [
    ("Rivers", None, "6", None, "Press", "J", "2020", "Ada"),
    ("Rivers", None, "6", None, "Press", "J", "2020", "Ada"),
    ("rivers", None, "8", None, "Press", "J", "2020", "Zed, Ben"),
    ("Slate", None, "Unknown", " ", "Press", "J", "2022", "Ada"),
    ("Oaks", None, "x", None, None, "J", "2020", "Zed"),
]
RIVERS_RECORD = {
    "title": "Rivers.",
    "keywords": "Water; flow",
    "subjects": "Earth > Water",
    "id_code": "1",
    "authors_with_orcid": f"Brook, Ada, ORCID: {ORCID}",
}


def build_article_page(title: str, **fields: str) -> str:
    rows = "".join(
        make_article_row_html(label.replace("_", " "), value)
        for label, value in fields.items()
    )
    return f'<html><div id="gsc_oci_title">{title}</div>{rows}</html>'


TABLES = {
    "staff": [
        (1, "Ada", f"{BASE_URL}p?user=a", None, None, "Dean"),
        (2, " Ben ", f"{BASE_URL}p?user=b", None, None, "Tutor"),
        (3, "Eve", None, None, None, "Tutor"),
    ],
    "author_aliases": [
        (1, "Bn", "Bert"),
        (2, " Bn ", "Ben"),
        (3, "Bee", "Bn"),
        (4, "Cy", "Cy"),
    ],
    "author_nodes": AUTHORS,
    "collaborations": EDGES,
    "keyword_nodes": [(1, "water"), (2, "rock")],
    "keyword_links": [(1, 1, None)],
    "named_pairs": [
        (1, "external", "Ben", "Ada", "5", "9"),
        (2, "staff", "Ada", "Ben", "2", "Unkown"),
        (3, "staff", "Ada", "Zed", "1", "0"),
        (4, "staff", "Cy", None, "1", "1"),
    ],
    "profile_papers": [
        (
            "Ada",
            "Rivers",
            "ADA, bn, ada",
            "W",
            "7",
            "2019",
            SEPTEMBER,
            date(2021, 9, 1),
        ),
        ("Ada", "rivers ", "Ada, Ben", None, "9", "2019", OCTOBER, date(2021, 10, 9)),
        ("Ben", "Rivers", "Ada, Ben", "V", "12*", "2020", OCTOBER, date(2021, 10, 5)),
        ("Ada", "Slate", "Adam, Cy", None, "2", "2020", SEPTEMBER, date(2021, 9, 1)),
        ("Ben", None, "Ben, Cy", None, "1", "85", SEPTEMBER, date(2021, 9, 2)),
    ],
    "scraped_articles": ARTICLES,
    "repository_records": [
        {"research_name": "Ada", **RIVERS_RECORD},
        {"research_name": "Ben", **RIVERS_RECORD},
        {
            "research_name": "Ada",
            "title": "Ferns",
            "keywords": "water;leaf; ",
            "subjects": PLANT_SUBJECTS,
            "faculties": "UNSPECIFIED",
            "id_code": "2",
            "authors_with_orcid": f"Brook, A., ORCID: {ORCID}",
        },
    ],
    "stored_pages": [
        (
            1,
            f"{BASE_URL}p?user=b",
            SEPTEMBER,
            '<html><p id="gsc_prf_in">Bn</p><p class="gsc_prf_il">Head, Lab</p></html>',
        ),
        (
            2,
            f"{BASE_URL}1?user=a",
            OCTOBER,
            build_article_page("Rivers", Authors=TEAM, Total_citations="Cited by 4"),
        ),
        (
            3,
            f"{BASE_URL}1?user=a",
            SEPTEMBER,
            build_article_page("Rivers", Authors="Ada, Zed"),
        ),
        (4, f"{BASE_URL}1?user=a", OCTOBER, "<html>Come back"),
        (5, f"{BASE_URL}2?user=b", OCTOBER, build_article_page("Slate")),
        (
            6,
            f"{BASE_URL}3?user=z",
            OCTOBER,
            build_article_page("Oaks", Authors="Zed, Yan"),
        ),
    ],
}
