"""Distinguish real key material from random-looking bytes by parsing its structure."""

from __future__ import annotations

import base64
import binascii
import json
from collections.abc import Iterator

# DER tags.
INTEGER = 0x02
BIT_STRING = 0x03
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20

# OID prefixes for PKCS #5 and PKCS #12 password-based encryption.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes in bytes for each JWT signing algorithm.
_RSA_SIZES = (128, 256, 384, 512, 1024)
SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "RS256": _RSA_SIZES,
    "RS384": _RSA_SIZES,
    "RS512": _RSA_SIZES,
    "PS256": _RSA_SIZES,
    "PS384": _RSA_SIZES,
    "PS512": _RSA_SIZES,
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
}


def decode_base64(text: str) -> bytes | None:
    """Decode standard or URL-safe Base64, with or without padding. Return None if invalid."""
    normalised = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(
            normalised + "=" * (-len(normalised) % 4), validate=True
        )
    except binascii.Error:
        return None


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the private key type of `data`, or None. Public keys and certificates are not secrets."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_key_kind(data[len(_OPENSSH_MAGIC) :])
        return _detect_der_key_kind(data)
    except ValueError:
        return None


def is_signed_jwt(token: str) -> bool:
    """Check whether a JWT's signature length matches the algorithm declared in its header."""
    header, payload, signature = map(decode_base64, token.split("."))
    if header is None or payload is None or signature is None:
        return False
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return isinstance(algorithm, str) and len(signature) in SIGNATURE_SIZES.get(
        algorithm, ()
    )


def is_ciphertext(data: bytes | None, iv_hex: str) -> bool:
    """Check whether `data` is aligned to the cipher block size implied by the hex-encoded IV."""
    block_size = len(iv_hex) // 2
    return bool(data) and block_size in (8, 16) and len(data) % block_size == 0


def _parse_der_values(data: bytes) -> list[tuple[int, bytes]]:
    """Parse all of `data` into top-level (tag, content) pairs, validating nested lengths."""
    stack = list(_iter_der_spans(data, 0, len(data)))
    values = [(tag, data[start:end]) for tag, start, end in stack]
    while stack:
        tag, start, end = stack.pop()
        if tag & _DER_CONSTRUCTED_BIT:
            stack += _iter_der_spans(data, start, end)
    return values


def _iter_der_spans(
    data: bytes, offset: int, end: int
) -> Iterator[tuple[int, int, int]]:
    while offset < end:
        if offset + 2 > end:
            raise ValueError("a value is cut off")
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length >= 0x80:
            num_length_bytes = length - 0x80
            length = int.from_bytes(data[offset : offset + num_length_bytes])
            offset = offset + num_length_bytes
        if offset + length > end:
            raise ValueError("a length runs past its container")
        yield tag, offset, offset + length
        offset += length


def _detect_der_key_kind(data: bytes) -> str | None:
    top_level = _parse_der_values(data) if data[:1] == bytes([SEQUENCE]) else []
    if len(top_level) != 1:
        return None
    fields = _parse_der_values(top_level[0][1])
    tags = [tag for tag, _ in fields]
    contents = [content for _, content in fields]
    if tags == [SEQUENCE, OCTET_STRING]:
        return (
            "encrypted_key"
            if _parse_algorithm_oid(contents[0]).startswith(_PBE_OID_PREFIXES)
            else None
        )
    if tags[:1] != [INTEGER] or contents[0] not in (b"\0", b"\1"):
        return None
    if tags == [INTEGER] * 9:
        modulus, p, q = (int.from_bytes(contents[index]) for index in (1, 4, 5))
        return "rsa_key" if modulus == p * q else None
    if tags == [INTEGER] * 6:
        p = int.from_bytes(contents[1])
        q = int.from_bytes(contents[2])
        return "dsa_key" if q and p % q == 1 else None
    if tags[1:3] == [SEQUENCE, OCTET_STRING]:
        wraps_one_value = len(_parse_der_values(contents[2])) == 1
        return (
            "pkcs8_key"
            if _parse_algorithm_oid(contents[1]) and wraps_one_value
            else None
        )
    if tags[1:2] == [OCTET_STRING] and contents[0] == b"\1":
        return "ec_key" if 20 <= len(contents[1]) <= 66 else None
    return None


def _parse_algorithm_oid(algorithm_identifier: bytes) -> bytes:
    fields = _parse_der_values(algorithm_identifier)
    return fields[0][1] if fields and fields[0][0] == OBJECT_ID else b""


def _read_ssh_string(data: bytes) -> tuple[bytes, bytes]:
    end = 4 + int.from_bytes(data[:4])
    if end > len(data):
        raise ValueError("a length runs past its container")
    return data[4:end], data[end:]


def _detect_openssh_key_kind(data: bytes) -> str | None:
    cipher, data = _read_ssh_string(data)
    _, data = _read_ssh_string(data)
    _, data = _read_ssh_string(data)
    num_keys = int.from_bytes(data[:4])
    data = data[4:]
    for _ in range(num_keys):
        public_key, data = _read_ssh_string(data)
        _read_ssh_string(public_key)
    private_section, trailing = _read_ssh_string(data)
    if not num_keys or len(private_section) < 8:
        return None
    # An unencrypted private section starts with two identical check integers.
    return (
        "ssh_key"
        if cipher != b"none"
        or (private_section[:4] == private_section[4:8] and not trailing)
        else None
    )
