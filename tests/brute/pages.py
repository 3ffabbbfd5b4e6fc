"""Reference implementation of page extraction, using an element tree built with Python's HTML parser."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

from tests.support import read_table_rows


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def find(self, attribute: str, name: str) -> list[Element]:
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                matches += [child] * (
                    name in (child.attributes.get(attribute) or "").split()
                )
                matches += child.find(attribute, name)
        return matches

    def raw_text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.raw_text()
            for child in self.children
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        self.open[-1].children.append(Element(tag, dict(attrs)))
        self.open.append(self.open[-1].children[-1])

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


def get_first_text(elements: list[Element]) -> str | None:
    return (
        re.sub(r"\s+", " ", elements[0].raw_text(), flags=re.ASCII).strip(" ")
        if elements
        else None
    )


def _parse_complete_pages(data):
    for page_id, url, fetched_at, html in read_table_rows(data, "stored_pages"):
        if "</html>" in (html or ""):
            builder = TreeBuilder()
            builder.feed(html)
            yield (fetched_at, page_id, url), builder.open[0]


def profiles(data) -> list[tuple]:
    """Return the fetch time, page ID, URL, name and position of each profile page, oldest first."""
    return sorted(
        (
            *metadata,
            get_first_text(names),
            get_first_text(page.find("class", "gsc_prf_il")),
        )
        for metadata, page in _parse_complete_pages(data)
        if (names := page.find("id", "gsc_prf_in"))
    )


def articles(data) -> list[tuple]:
    """Return the fetch time, page ID, URL and seven extracted fields of each article page, oldest first."""
    records = []
    for metadata, page in _parse_complete_pages(data):
        if titles := page.find("id", "gsc_oci_title"):
            links = [
                link
                for link in page.find("class", "gsc_oci_title_link")
                if link.tag == "a"
            ]
            values = {
                get_first_text(row.find("class", "gsc_oci_field")): get_first_text(
                    row.find("class", "gsc_oci_value")
                )
                for row in reversed(page.find("class", "gs_scl"))
            }
            authors, *venue = (
                values.get(key, "Unknown")
                for key in ("Authors", "Conference", "Publisher", "Journal")
            )
            citation = [*values.get("Total citations", "").split(" ")[2:], "Unknown"][0]
            year = (
                values["Publication date"][:4]
                if "Publication date" in values
                else "Unknown"
            )
            records.append(
                (
                    *metadata,
                    get_first_text(links or titles),
                    authors,
                    citation,
                    *venue,
                    year,
                )
            )
    return sorted(records)
