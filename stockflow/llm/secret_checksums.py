"""Validators for secret formats with an embedded checksum or header."""

import base64
import hashlib
import json
import zlib

# The Base62, Base58 and Bech32 (BIP 173) alphabets, and the Bech32 generator polynomial.
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Check that the body after ``prefix_`` ends with its payload's six-digit Base62 CRC-32."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def is_base58check(key: str) -> bool:
    """Check that the last four bytes match the start of the payload's double SHA-256.

    Assumes that the first payload byte is non-zero.
    """
    value = _decode_base_n(key, BASE58)
    raw = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def is_bech32(key: str) -> bool:
    prefix, _, data = key.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    values = [
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
    ]
    checksum = 1
    for value in values + [BECH32.index(digit) for digit in data]:
        carry = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (carry >> bit & 1)
    return checksum == 1


def has_signing_header(token: str) -> bool:
    """Check that the JWT header (before the first dot) decodes to JSON containing ``alg``."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(d) * len(alphabet) ** power
        for power, d in enumerate(digits[::-1])
    )
