"""Brute-force reference implementations of name cleaning, name similarity and co-author edges."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tests.support import read_table_rows


def similarity(first: str, second: str) -> int:
    row = [0] * (len(second) + 1)
    for char in first:
        prev_row, row = row, [0]
        for index, other_char in enumerate(second):
            row.append(
                prev_row[index] + 1
                if char == other_char
                else max(row[-1], prev_row[index + 1])
            )
    total_length = len(first) + len(second)
    return int(200 * row[-1] / total_length + 0.5) if total_length else 100


@cache
def _letter_multiset(text: str) -> frozenset:
    return frozenset(
        f"{char}{occurrence}"
        for char, count in Counter(text).items()
        for occurrence in range(count)
    )


def similarity_if_match(first: str, second: str, threshold: int = 90) -> int | None:
    """Return the similarity, or None if below the threshold. Character overlap gives an upper bound for pruning."""
    min_overlap = (threshold - 1) * (len(first) + len(second)) / 200
    if (
        len(first) < min_overlap
        or len(second) < min_overlap
        or len(_letter_multiset(first) & _letter_multiset(second)) < min_overlap
    ):
        return None
    return score if (score := similarity(first, second)) >= threshold else None


def count(text: str | None) -> int | None:
    return int(text) if re.fullmatch("[0-9]{1,9}", text or "") else None


def entries(author_list: str | None) -> list[str]:
    return [] if author_list is None else author_list.split(", ")


def parse_lowercase_names(author_list: str | None) -> list[str]:
    return [
        name for entry in entries(author_list) if (name := entry.strip(" ").lower())
    ]


def cleaner(data):
    aliases = {
        alias.strip(" "): author.strip(" ")
        for _, alias, author in sorted(read_table_rows(data, "author_aliases"))
    }

    def clean_name(raw_name: str) -> str:
        name = raw_name.strip(" ").replace("'", "’").title()
        *given, last = aliases.get(name, name).split(" ")
        return " ".join(
            [
                *given,
                (
                    last[:2] + last[2:3].upper() + last[3:]
                    if last[:2].lower() == "mc"
                    else last
                ),
            ]
        )

    return clean_name


def get_staff_titles(data) -> dict[str, str | None]:
    clean_name, titles = cleaner(data), {}
    for _, researcher, title in sorted(
        read_table_rows(data, "staff", "staff_no", "researcher", "job_title")
    ):
        if name := clean_name(researcher):
            titles[name] = titles.get(name) if title is None else title
    return titles


def get_cleaned_author_sets(data) -> list[set[str]]:
    clean_name = cleaner(data)
    return [
        set(map(clean_name, entries(row[0]))) - {""}
        for row in read_table_rows(data, "profile_papers", "author_list")
    ]


@cache
def staff_matches(data) -> dict[str, tuple]:
    """Map each cleaned author name to its best staff match and similarity score, or ``(None, None)`` if unmatched."""
    staff = [(member, member.lower()) for member in sorted(get_staff_titles(data))]
    matches = {}
    for name in set().union(*get_cleaned_author_sets(data)):
        candidates = [
            (member, score)
            for member, member_lower in staff
            if (score := similarity_if_match(name.lower(), member_lower))
        ]
        matches[name] = max(
            candidates, key=lambda match: match[1], default=(None, None)
        )
    return matches


@cache
def collaboration_edges(data, origin: str) -> list[tuple]:
    clean_name = cleaner(data)
    staff = get_staff_titles(data)
    matches = staff_matches(data)
    citations_by_pair = defaultdict(Counter)
    paper_rows = read_table_rows(
        data, "profile_papers", "research_name", "title", "citation_count"
    )
    for (research_name, title, citations), names in zip(
        paper_rows, get_cleaned_author_sets(data)
    ):
        owner, title_key = clean_name(research_name), (title or "").strip(" ").lower()
        if owner not in staff or not title_key:
            continue
        if origin == "staff":
            pairs = [
                tuple(sorted((owner, name)))
                for name in names
                if not similarity_if_match(owner.lower(), name.lower())
            ]
        else:
            pairs = combinations(
                sorted(name for name in names if matches[name][0] is None), 2
            )
        for pair in pairs:
            citations_by_pair[pair][title_key] = max(
                citations_by_pair[pair][title_key], count(citations) or 0
            )
    return [
        (*pair, len(counts), sum(counts.values()))
        for pair, counts in citations_by_pair.items()
    ]
