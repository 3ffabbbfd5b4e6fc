"""Reference parsers for export files, built on Python's CSV module. Files are (name, content) pairs."""

from __future__ import annotations

import csv
import io
import re

from quillgraph.sources.catalog import REPOSITORY_COLUMNS
from tests.brute.names import count

csv.field_size_limit(2**30)


def records(files):
    """Yield the file name, header and fields of every record."""
    for name, content in files:
        rows = [
            row
            for row in csv.reader(
                io.StringIO(content.removeprefix("\ufeff"), newline="")
            )
            if row
        ]
        yield from (
            (name, rows[0], [field or None for field in row]) for row in rows[1:]
        )


def parse_by_header(files, columns, normalize=str):
    for name, header, fields in records(files):
        if len(fields) == len(header):
            values = dict(zip(map(normalize, reversed(header)), reversed(fields)))
            yield name, *map(values.get, columns)


def parse_repository_rows(files):
    return parse_by_header(
        files, REPOSITORY_COLUMNS, lambda column: column.lower().replace(" ", "_")
    )


def parse_position_rows(files):
    return parse_by_header(files, ["Researcher", "Position"])


def parse_listing_rows(files):
    return [(name, *fields) for name, _, fields in records(files) if len(fields) == 6]


def audit_profile_files(files, staff):
    for staff_number, researcher in staff:
        name = researcher.strip(" ").replace(" ", "_") + ".csv"
        matching_files = [file for file in files if file[0] == name]
        valid_rows = [
            fields
            for _, header, fields in records(matching_files)
            if len(fields) == len(header)
        ]
        citations = sum(
            count(text) or 0 for fields in valid_rows for text in fields[4:5]
        )
        yield staff_number, name, len(matching_files), len(valid_rows), len(
            list(records(matching_files))
        ) - len(valid_rows), citations


def edge_rows(files):
    for name, _, fields in records(files):
        numbers = [
            int(field) if re.fullmatch("[0-9]{1,18}", field or "") else None
            for field in fields
        ]
        if len(fields) != 4:
            yield name, *[None] * 5, "bad_shape"
        elif None in numbers[:2] or any(
            numbers[i] is None and fields[i] not in (None, "Unkown") for i in (2, 3)
        ):
            yield name, *[None] * 5, "bad_value"
        else:
            yield name, *numbers, (
                None if None in numbers else numbers[2] + 0.5 * numbers[3]
            ), "ok"


def audit_edge_file(name, content, known_ids):
    status_counts, weights = [0] * 5, []
    for _, _, fields in records([(name, content)]):
        counts = [field for field in fields[2:] if field not in (None, "Unkown")]
        if len(fields) != 4:
            status_counts[0] += 1
        elif not all(re.fullmatch("[0-9]{1,18}", field or "") for field in fields[:2]):
            status_counts[1] += 1
        elif not all(
            re.fullmatch(r"[0-9]{1,18}(\.[0-9]+)?", field) for field in counts
        ):
            status_counts[2] += 1
        elif not set(map(int, fields[:2])) <= known_ids:
            status_counts[3] += 1
        else:
            status_counts[4] += 1
            weights += (
                [float(counts[0]) + float(counts[1]) / 2] if len(counts) == 2 else []
            )
    return name, *status_counts, status_counts[4] - len(weights), float(sum(weights))
