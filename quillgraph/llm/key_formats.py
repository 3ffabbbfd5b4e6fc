"""Detect private keys and signed tokens by validating their structure.

Random or ordinary data almost never has consistent nested length fields, so these checks distinguish
keys from digests, embedded images and certificates without relying on nearby labels.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

# DER tags (ITU-T X.690) and their single-letter codes in the layouts below.
DER_SEQUENCE_TAG = 0x30
DER_CONSTRUCTED_BIT = 0x20
TAG_LETTERS = {
    0x02: "i",
    0x03: "b",
    0x04: "o",
    0x05: "n",
    0x06: "d",
    DER_SEQUENCE_TAG: "S",
    0xA0: "A",
    0xA1: "B",
    0x81: "p",
}
# No key format nests deeper; the limit stops crafted input from exhausting the stack.
MAX_DER_DEPTH = 12
# A layout lists the tags of a structure, with the contents of constructed elements in angle brackets.
# "v" is an integer equal to 0 or 1, as used in version fields.
DER_KEY_LAYOUTS = {
    "rsa_key": r"S<v[iv]{8}(S<.*>)?>",
    "dsa_key": r"S<vi{5}>",
    "ec_key": r"S<vo(A<.*>(B<b>)?|B<b>)>",
    "pkcs8_key": r"S<vS<d.*>o(A<.*>)?p?>",
}
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
OPENSSH_MAGIC = b"openssh-key-v1\0"
# AEAD ciphers append an authentication tag.
OPENSSH_TAG_BYTES = 16
# OpenPGP (RFC 9580): the secret-key packet tag, the tags that may follow it, and valid versions and algorithms.
OPENPGP_SECRET_KEY = 5
OPENPGP_KEY_PACKETS = {2, 5, 7, 12, 13, 14, 17, 21}
OPENPGP_VERSIONS = {4, 5, 6}
OPENPGP_ALGORITHMS = {1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28}
# Block size in bytes of each cipher allowed in an encrypted PEM header (RFC 1423).
CIPHER_BLOCK_BYTES = {
    "DES-CBC": 8,
    "DES-EDE3-CBC": 8,
    "AES-128-CBC": 16,
    "AES-192-CBC": 16,
    "AES-256-CBC": 16,
}
# Valid JSON Web Token (JWT) signature lengths in bytes, by algorithm (RFC 7518 and 8037).
SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{family}{bits}": range(128, 1025)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes if it is malformed."""
    try:
        return base64.urlsafe_b64decode(text + "==")
    except binascii.Error:
        return b""


def detect_private_key_type(data: bytes) -> str | None:
    """Return the key type if all of ``data`` parses as a private key, otherwise ``None``."""
    try:
        if data.startswith(OPENSSH_MAGIC):
            return (
                "openssh_key" if _is_openssh_body(data[len(OPENSSH_MAGIC) :]) else None
            )
        if data and data[0] & 0x80:
            return "openpgp_key" if _is_openpgp_key(data) else None
        return (
            _detect_der_key_type(data) if data and data[0] == DER_SEQUENCE_TAG else None
        )
    except ValueError:
        return None


def is_encrypted_pem(cipher: str, iv: bytes, data: bytes) -> bool:
    """Check that ``data`` is non-empty and block-aligned for ``cipher``, and that the IV is one block long."""
    block_size = CIPHER_BLOCK_BYTES.get(cipher)
    return len(iv) == block_size and len(data) > 0 and len(data) % block_size == 0


def is_signed_jwt(header: str, payload: str, signature: str) -> bool:
    """Check whether three base64 segments form a JWT whose signature length matches the header's algorithm."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    if not isinstance(fields, dict) or not decode_base64(payload):
        return False
    return len(decode_base64(signature)) in SIGNATURE_BYTES.get(
        str(fields.get("alg")), ()
    )


def _detect_der_key_type(data: bytes) -> str | None:
    (_, content), *trailing_elements = _parse_der_elements(data)
    if trailing_elements:
        return None
    layout = _der_layout(data, MAX_DER_DEPTH)
    if re.fullmatch(r"S<S<dS<.*>>o>", layout):
        (_, algorithm), *_ = _parse_der_elements(content)
        (_, oid), *_ = _parse_der_elements(algorithm)
        return "encrypted_key" if oid.startswith(PBE_OID_PREFIXES) else None
    return next(
        (
            key_type
            for key_type, pattern in DER_KEY_LAYOUTS.items()
            if re.fullmatch(pattern, layout)
        ),
        None,
    )


def _der_layout(data: bytes, remaining_depth: int) -> str:
    if not remaining_depth:
        raise ValueError("nested too deeply for a key")
    parts = []
    for tag, content in _parse_der_elements(data):
        letter = TAG_LETTERS.get(tag, "x")
        parts.append("v" if letter == "i" and content in (b"\0", b"\1") else letter)
        if tag & DER_CONSTRUCTED_BIT:
            parts.append(f"<{_der_layout(content, remaining_depth - 1)}>")
    return "".join(parts)


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse all of ``data`` into DER elements, returned as (tag, content) pairs."""
    reader, elements = _ByteReader(data), []
    while not reader.at_end():
        tag, length = reader.number(1), reader.number(1)
        if length == 0x80:
            raise ValueError("DER has no indefinite lengths")
        elements.append(
            (
                tag,
                reader.take(length if length < 0x80 else reader.number(length - 0x80)),
            )
        )
    return elements


def _is_openssh_body(data: bytes) -> bool:
    reader = _ByteReader(data)
    cipher, _kdf_name, _kdf_options = (reader.string() for _ in range(3))
    key_types = [_ByteReader(reader.string()).string() for _ in range(reader.number(4))]
    private_section = reader.string()
    if cipher.endswith(b"@openssh.com"):
        reader.take(OPENSSH_TAG_BYTES)
    # An unencrypted private section starts with two identical check integers.
    is_intact = cipher != b"none" or private_section[:4] == private_section[4:8]
    return bool(key_types and private_section) and is_intact and reader.at_end()


def _is_openpgp_key(data: bytes) -> bool:
    (tag, body), *trailing_packets = _parse_openpgp_packets(data)
    reader = _ByteReader(body)
    version = reader.number(1)
    _created_at = reader.number(4)
    algorithm = reader.number(1)
    is_secret_key = (
        tag == OPENPGP_SECRET_KEY
        and version in OPENPGP_VERSIONS
        and algorithm in OPENPGP_ALGORITHMS
    )
    return is_secret_key and all(
        packet_tag in OPENPGP_KEY_PACKETS for packet_tag, _ in trailing_packets
    )


def _parse_openpgp_packets(data: bytes) -> list[tuple[int, bytes]]:
    """Parse all of ``data`` into (tag, body) packets, accepting both legacy and current header formats."""
    reader, packets = _ByteReader(data), []
    while not reader.at_end():
        header = reader.number(1)
        if header >> 6 == 0b11:
            packets.append((header & 0x3F, reader.take(_read_openpgp_length(reader))))
        elif header >> 6 == 0b10 and header & 3 != 3:
            packets.append(
                (header >> 2 & 0x0F, reader.take(reader.number(1 << (header & 3))))
            )
        else:
            raise ValueError("not the header of a packet with a known length")
    return packets


def _read_openpgp_length(reader: _ByteReader) -> int:
    first_byte = reader.number(1)
    if first_byte < 192:
        return first_byte
    if first_byte < 224:
        return (first_byte - 192) * 256 + reader.number(1) + 192
    if first_byte < 255:
        raise ValueError("the packets of a key do not come in parts")
    return reader.number(4)


class _ByteReader:
    """Sequential byte reader that raises ``ValueError`` when reading past the end of the buffer."""

    def __init__(self, data: bytes):
        self._data, self._place = data, 0

    def at_end(self) -> bool:
        return self._place == len(self._data)

    def take(self, size: int) -> bytes:
        start, self._place = self._place, self._place + size
        if self._place > len(self._data):
            raise ValueError("a length points beyond the end")
        return self._data[start : self._place]

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size), "big")

    def string(self) -> bytes:
        return self.take(self.number(4))
