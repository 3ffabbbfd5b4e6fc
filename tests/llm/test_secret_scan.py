"""Tests for secret detection and redaction. All keys, tokens and passwords here are synthetic."""

import base64
import hashlib
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quillgraph.llm import key_formats, queries, secret_scan
from quillgraph.llm.secret_scan import PATTERN_KINDS, scan_text
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

RANDOM_BYTES = random.Random(0).randbytes(400)
PREFIX_SUFFIX_PAIRS = [
    ("é 😀 ", " end"),
    ("-----\n", "\n-----END"),
    ("-----\\n", "\\n-----"),
    ("a\n", "\nNext words"),
]
PATTERN_FRAGMENTS = [
    *"=:\"' \né",
    "Token",
    "api_KEY",
    "to\N{KELVIN SIGN}en",
    "AKIA",
    "ABCDEF12",
    "0123456789abcdef",
]


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2, "big")
    )
    return bytes([tag]) + length + content


def encode_length_prefixed(*fields: bytes) -> bytes:
    return b"".join(len(field).to_bytes(4, "big") + field for field in fields)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def make_signed_token(header: bytes, signature_bytes: int) -> str:
    parts = (header, b'{"sub":"nobody"}', RANDOM_BYTES[:signature_bytes])
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_validated_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in scan_text(text)
        if kind not in PATTERN_KINDS
    ]


def find_expected_spans(text: str, group: int = 1) -> list[tuple]:
    """Match each reference regex, then filter by minimum length. Group 0 is the full match; group 1 is the value."""
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    matches = [
        (kind, min_length, match)
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span(group))
        for kind, min_length, match in matches
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


# Key packet body (version 4, creation time, RSA algorithm ID, key material), then a new-format user ID packet.
OPENPGP_BODY = b"\4" + RANDOM_BYTES[:4] + b"\1" + RANDOM_BYTES[:294]
OPENPGP_USER = b"\xcd\6nobody"
ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(0x06, b"\x2b\x65\x70"))
KEYS = {
    "rsa_key": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        *[encode_der(0x02, RANDOM_BYTES[start : start + 40]) for start in range(8)],
    ),
    "dsa_key": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        *[encode_der(0x02, RANDOM_BYTES[start : start + 30]) for start in range(5)],
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(0x02, b"\1"),
        encode_der(0x04, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(0x06, RANDOM_BYTES[:8])),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        ED25519_ALGORITHM_ID,
        encode_der(0x04, encode_der(0x04, RANDOM_BYTES[:32])),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(
            0x30,
            encode_der(0x06, key_formats.PBE_OID_PREFIXES[0], b"\x0d"),
            encode_der(0x30, ED25519_ALGORITHM_ID),
        ),
        encode_der(0x04, RANDOM_BYTES[:80]),
    ),
    "openssh_key": key_formats.OPENSSH_MAGIC
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(
        encode_length_prefixed(b"ssh-ed25519", RANDOM_BYTES[:32]),
        b"samesame" + RANDOM_BYTES[:64],
    ),
    "openpgp_key": b"\x95\x01\x2c" + OPENPGP_BODY + OPENPGP_USER,
}


@pytest.mark.parametrize("kind", KEYS)
def test_detects_private_keys_in_all_encodings(kind):
    lines = textwrap.wrap(b64(KEYS[kind]), 64)
    encoded_keys = [
        b64(KEYS[kind]),
        *(separator.join(lines) for separator in ("\n", "\r\n", "\n    ", "\\n")),
        base64.urlsafe_b64encode(KEYS[kind]).decode().rstrip("="),
        b64(
            "\n".join(
                ["-----BEGIN MADE-UP KEY-----", *lines, "-----END MADE-UP KEY-----"]
            ).encode()
        ),
        KEYS[kind].hex(),
        KEYS[kind].hex(":").upper(),
    ]
    for encoded_key in encoded_keys:
        for prefix, suffix in PREFIX_SUFFIX_PAIRS:
            assert find_validated_secrets(prefix + encoded_key + suffix) == [
                (kind, encoded_key)
            ]


@pytest.mark.parametrize("kind", KEYS)
def test_rejects_keys_with_inconsistent_lengths(kind):
    assert (
        find_validated_secrets(b64(KEYS[kind][:-1]))
        == find_validated_secrets(b64(KEYS[kind][:20] + KEYS[kind][21:]))
        == []
    )


def test_detects_keys_on_adjacent_lines():
    line = b64(KEYS["pkcs8_key"])
    assert (
        find_validated_secrets(f"{b64(RANDOM_BYTES[:90])}\n{line}\n{line}")
        == [("pkcs8_key", line)] * 2
    )


def test_ignores_public_and_random_data():
    public_key = encode_der(
        0x30, ED25519_ALGORITHM_ID, encode_der(0x03, RANDOM_BYTES[:65])
    )
    certificate = encode_der(
        0x30,
        encode_der(0x30, encode_der(0x02, b"\5"), public_key),
        ED25519_ALGORITHM_ID,
        encode_der(0x03, RANDOM_BYTES[:65]),
    )
    nested_der = encode_der(0x05)
    for _ in range(3000):
        nested_der = encode_der(0x30, nested_der)
    assert (
        find_validated_secrets(
            " ".join(
                map(
                    b64,
                    [
                        public_key,
                        certificate,
                        RANDOM_BYTES,
                        nested_der,
                        generate_text(1, 99).encode(),
                    ],
                )
            )
        )
        == []
    )


@pytest.mark.parametrize("length", [b"\xc0\x6c", b"\xff\0\0\x01\x2c"])
def test_distinguishes_secret_from_public_openpgp_keys(length):
    secret_key, public_key = (
        textwrap.fill(b64(tag + length + OPENPGP_BODY), 64)
        for tag in (b"\xc5", b"\xc6")
    )
    assert find_validated_secrets(
        f"-----\n\n{public_key}\n=AbCd\n-----\n\n{secret_key}\n=AbCd\n-----"
    ) == [("openpgp_key", secret_key)]


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\\n"])
def test_encrypted_pem_iv_and_body_lengths_must_match_cipher(line_break):
    def is_detected(cipher: str, iv_bytes: int, body_bytes: int) -> bool:
        body = line_break.join(textwrap.wrap(b64(RANDOM_BYTES[:body_bytes]), 64))
        lines = [
            f"DEK-Info: {cipher},{RANDOM_BYTES[:iv_bytes].hex().upper()}",
            "",
            body,
            "-----END",
        ]
        return ("encrypted_key", body) in find_validated_secrets(line_break.join(lines))

    assert is_detected("AES-128-CBC", 16, 128) and is_detected("DES-EDE3-CBC", 8, 136)
    assert not any(
        [
            is_detected("AES-128-CBC", 8, 128),
            is_detected("AES-128-CBC", 16, 136),
            is_detected("ROT-13", 16, 128),
        ]
    )


def test_signed_token_header_must_match_signature_length():
    valid_token = make_signed_token(b'{"alg":"HS256","typ":"JWT"}', 32)
    invalid_tokens = [
        make_signed_token(header, 32)
        for header in (
            b'{"alg":"HS512"}',
            b'{"alg":["HS256"]}',
            b'["alg","HS256"]',
            RANDOM_BYTES[:20],
        )
    ]
    assert (
        find_validated_secrets(
            f"Bearer {valid_token}. {' '.join(invalid_tokens)} some.{valid_token}"
        )
        == [("signed_token", valid_token)] * 2
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PATTERN_FRAGMENTS)).map("".join))
def test_pattern_spans_match_reference_and_pass_prefilter(text):
    assert [
        span for span in scan_text(text) if span.kind in PATTERN_KINDS
    ] == find_expected_spans(text)
    assert not scan_text(text) or re.search(secret_scan.PREFILTER_PATTERN, text)


@settings(max_examples=300, deadline=None)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 47), st.binary(max_size=4))
def test_corrupted_keys_do_not_raise(key, offset, replacement):
    assert key_formats.detect_private_key_type(
        key[:offset] + replacement + key[offset + 1 :]
    ) in (None, *KEYS)


def test_sample_spans_match_reference(spark, sample):
    expected = []
    for row in spark.read.parquet(f"{sample}/documents.parquet").collect():
        spans = find_expected_spans(row.text, group=0)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert sort_rows(queries.secret_spans(spark, sample).collect()) == sort_rows(
        expected
    )


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    spans_by_text = {
        f"😀 Token = '{'a' * 32}'": "assign:2:43,hex:11:43",
        f"api_key:AKIA{'Z' * 12} AKIA{'Z' * 11}": "assign:0:24,access:8:24",
        "secret=token=12345678 passwd=1234567": "assign:0:21",
        None: "",
    }
    documents(spark, list(enumerate(spans_by_text))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = (
        queries.secret_spans(spark, str(tmp_path))
        .select("spans", "base_sha256")
        .collect()
    )
    assert dict(actual) == {
        spans: hashlib.sha256(spans.encode()).hexdigest()
        for spans in spans_by_text.values()
    }


def test_edge_case_rows_are_fully_scanned_and_only_secrets_are_redacted(spark):
    long_text = generate_text(1, 90_000)
    key = b64(KEYS["ec_key"])
    rows = make_edge_case_rows() + [
        (1, f"😀 token={'a' * 32}.x y"),
        (2, f"{long_text}{key} z"),
    ]
    df = with_clashing_columns(documents(spark, rows))
    actual = secret_scan.find_secrets(df).collect()
    assert len(actual) == len(rows)
    assert {row.doc_id: sort_rows(row.secrets) for row in actual if row.secrets} == {
        1: [("assign", 8, 42), ("hex", 8, 40)],
        2: [("ec_key", len(long_text), len(long_text + key))],
    }
    redacted_texts = {1: "😀 token=[SECRET] y", 2: f"{long_text}[SECRET] z"}
    expected = [
        (row[0], redacted_texts.get(row[0], row[1]), *row[2:]) for row in df.collect()
    ]
    assert sort_rows(secret_scan.redact_secrets(df).collect()) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert secret_scan.find_secrets(documents(spark, [])).collect() == []
