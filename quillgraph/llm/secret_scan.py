"""Secret detection and redaction.

Three regexes flag likely credentials. In addition, any long base64 or hex string is a candidate,
reported only if it decodes and parses as a private key or a signed token. This avoids false
positives on certificates, public keys and embedded files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillgraph.llm import key_formats
from quillgraph.llm.batches import Columns, TextBatch, map_texts, temp_column_name

PATTERN_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_LENGTH = 8
MASK = "[SECRET]"

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
LOWER_HEX = re.compile(r"[0-9a-f]{32,}")

# Private keys are at least 48 bytes long. Their lines may be indented, or separated by an escaped "\n" in a string.
LINE_BREAK = r"(?:\r?\n[ \t]*|(?:\\r)?\\n)"
BASE64_LINE = re.compile(rf"{LINE_BREAK}?([\w+/=-]+)", re.ASCII)
BASE64_BLOCK = re.compile(
    rf"(?<!\\)[\w+/-]{{60,}}(?:{LINE_BREAK}(?!---)[\w+/-]+)*={{0,2}}", re.ASCII
)
HEX_BYTES = re.compile(r"[0-9A-Fa-f]{2}(?::?[0-9A-Fa-f]{2}){47,}")
DOTTED_TRIPLE = re.compile(
    r"(?<![\w-])(?=([\w-]{16,})\.([\w-]+)\.([\w-]{43,}))", re.ASCII
)
CIPHER_HEADER = re.compile(
    rf"DEK-Info: ?([A-Z0-9-]+),((?:[0-9A-Fa-f]{{2}})+){LINE_BREAK}+"
)
PEM_BEGIN_MARKER = b"-----BEGIN "

# Any text flagged by the patterns above also matches this prefilter, which Arrow runs in linear time.
PREFILTER_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|[A-Za-z0-9+/_:-]{32}"""


class Secret(NamedTuple):
    """A detected secret. Offsets are zero-based code point indices, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_secrets(
    docs_df: DataFrame,
    keep_cols: Sequence[str] = ("doc_id",),
    whole_assignments: bool = False,
) -> DataFrame:
    """Return each document's ``keep_cols`` and a ``secrets`` array of all findings in its full text.

    Each finding has a ``kind``, ``start`` and ``end``, as returned by ``scan_text``. Null or empty text has
    none. Rows are scanned independently without a shuffle, so duplicate rows and null ids are preserved, and
    empty input returns an empty result. Other columns are ignored, as is a ``secrets`` column in ``keep_cols``.
    """

    def scan_batch(texts: TextBatch) -> Columns:
        secrets_by_row = {
            row: scan_text(text, whole_assignments)
            for row, text in _prefilter_texts(texts)
        }
        return [[secrets_by_row.get(row, []) for row in range(len(texts))]]

    return map_texts(
        docs_df,
        scan_batch,
        "secrets array<struct<kind: string, start: bigint, end: bigint>>",
        keep_cols,
    )


def redact_secrets(docs_df: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace everything ``find_secrets`` reports in ``text`` with ``mask``, preserving all rows and columns.

    Overlapping findings share one mask. Texts with no findings, including nulls, are unchanged.
    """

    def redact_batch(texts: TextBatch) -> Columns:
        redacted_by_row = {
            row: _mask_secrets(text, secrets, mask)
            for row, text in _prefilter_texts(texts)
            if (secrets := scan_text(text))
        }
        return [[redacted_by_row.get(row) for row in range(len(texts))]]

    masked_col = temp_column_name(docs_df, "masked")
    scanned_df = map_texts(
        docs_df, redact_batch, f"{masked_col} string", docs_df.columns
    )
    return scanned_df.withColumn("text", F.coalesce(masked_col, "text")).drop(
        masked_col
    )


def scan_text(text: str, whole_assignments: bool = False) -> list[Secret]:
    """Return all findings sorted by start offset; on ties, ``PATTERN_KINDS`` come first, in that order.

    An assignment's span covers only the assigned value, which is the part to mask. With ``whole_assignments``
    it starts at the keyword. Findings of different kinds may overlap.
    """
    assignments = (
        match
        for match in ASSIGNMENT.finditer(text)
        if len(match[2]) >= MIN_ASSIGNED_LENGTH
    )
    secrets = [
        *(
            Secret("assign", *match.span(0 if whole_assignments else 2))
            for match in assignments
        ),
        *(Secret("access", *match.span()) for match in ACCESS_KEY.finditer(text)),
        *(Secret("hex", *match.span()) for match in LOWER_HEX.finditer(text)),
        *_find_base64_keys(text),
        *_find_hex_keys(text),
        *_find_signed_tokens(text),
    ]
    return sorted(secrets, key=lambda secret: secret.start)


def _prefilter_texts(texts: TextBatch) -> Iterator[tuple[int, str]]:
    is_candidate = pc.match_substring_regex(
        texts.strings.cast(pa.binary()), PREFILTER_PATTERN
    )
    return (
        (row, texts.decoded(row))
        for row in pc.indices_nonzero(is_candidate).to_pylist()
    )


def _find_base64_keys(text: str) -> Iterator[Secret]:
    headers_by_end = {header.end(): header for header in CIPHER_HEADER.finditer(text)}
    for block in BASE64_BLOCK.finditer(text):
        lines = list(BASE64_LINE.finditer(text, *block.span()))
        last_end = 0
        for line_group in _iter_candidate_line_groups(lines):
            start = line_group[0].start(1)
            encoded = "".join(line[1] for line in line_group)
            if start >= last_end and (
                kind := _detect_base64_key_kind(encoded, headers_by_end.get(start))
            ):
                last_end = line_group[-1].end()
                yield Secret(kind, start, last_end)


def _iter_candidate_line_groups(lines: list[re.Match]) -> Iterator[list[re.Match]]:
    """Yield groups of adjacent lines that could form one encoded value, longest first.

    A wrapped value is a run of equal-length lines, optionally followed by a shorter one. That last
    line could also be the next word of the text, and any line could be a standalone value.
    """
    start = 0
    for end in range(1, len(lines) + 1):
        if end == len(lines) or len(lines[end][1]) != len(lines[start][1]):
            yield lines[start : end + 1]
            yield lines[start:end]
            yield from ([line] for line in lines[start:end])
            start = end


def _detect_base64_key_kind(encoded: str, header: re.Match | None) -> str | None:
    decoded = key_formats.decode_base64(encoded)
    if header and key_formats.is_encrypted_pem(
        header[1], bytes.fromhex(header[2]), decoded
    ):
        return "encrypted_key"
    if PEM_BEGIN_MARKER in decoded and decoded.isascii():
        # Config files often embed an entire PEM file in a second layer of base64.
        return next(
            (secret.kind for secret in _find_base64_keys(decoded.decode("latin-1"))),
            None,
        )
    return key_formats.detect_private_key_type(decoded)


def _find_hex_keys(text: str) -> Iterator[Secret]:
    for match in HEX_BYTES.finditer(text):
        if kind := key_formats.detect_private_key_type(
            bytes.fromhex(match[0].replace(":", ""))
        ):
            yield Secret(kind, *match.span())


def _find_signed_tokens(text: str) -> Iterator[Secret]:
    for match in DOTTED_TRIPLE.finditer(text):
        if key_formats.is_signed_jwt(*match.groups()):
            yield Secret("signed_token", match.start(1), match.end(3))


def _mask_secrets(text: str, secrets: list[Secret], mask: str) -> str:
    parts, last_end = [], 0
    for secret in secrets:
        if secret.start >= last_end:
            parts += [text[last_end : secret.start], mask]
        last_end = max(last_end, secret.end)
    return "".join([*parts, text[last_end:]])
