"""Tests for secret scanning. All credentials are synthetic and grant no access."""

import base64
import hashlib
import random
import re
import zlib

from stockflow.llm.secret_checksums import BASE58, BASE62, BECH32, is_bech32
from stockflow.llm.secret_scan import BASE_RULES, SecretRule, find_secrets
from tests.llm.corpora import numbered

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
TEXT_FRAGMENTS = [
    *" =:\"'\né😀_-.",
    "=",
    "Token",
    "secret",
    "oken",
    "API_KEY",
    "apikey",
    "passwd",
    "toKen",
]
TEXT_FRAGMENTS += [
    "AKIA",
    "akia",
    "ABCDEFGH12",
    "0123456789ab",
    "deadbeef" * 2,
    "abc",
    "F",
    "ſecret",
]


def scan(spark, texts, *rules):
    rows = numbered(spark, texts).select(find_secrets("text", *rules)).collect()
    return [[tuple(span) for span in spans] for (spans,) in rows]


def encode_base_n(number, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**place % base] for place in reversed(range(width))
    )


def test_prefilter_preserves_all_reference_matches(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(4_000)
    ]
    expected = [
        [
            (kind, *match.span(), False)
            for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        for text in texts
    ]
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_RULES)
    assert scan(spark, texts, BASE_RULES) == [
        sorted(spans, key=lambda s: s[1]) for spans in expected
    ]


def test_validation_accepts_valid_secrets_and_rejects_corrupted_ones(spark):
    body = "MadeUpForTheTestMadeUpForTheTe"
    checksummed_body = body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)
    wallet_key = bytes.fromhex("0488ade4") + bytes(range(74))
    wallet_key += hashlib.sha256(hashlib.sha256(wallet_key).digest()).digest()[:4]
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode()
    secrets = {
        "github": f"ghp_{checksummed_body}",
        "npm": f"npm_{checksummed_body}",
        "wallet_key": encode_base_n(int.from_bytes(wallet_key), BASE58, 111),
        "jwt": f"{header}.e30K.{'x' * 43}",
    }
    actual = scan(spark, [f"é {secret} " for secret in secrets.values()])
    assert actual == [
        [(kind, 2, 2 + len(secret), True)] for kind, secret in secrets.items()
    ]
    assert (
        scan(spark, [f"{secret[:5]}z{secret[6:]}" for secret in secrets.values()])
        == [[]] * 4
    )


def test_bech32_accepts_published_vector_and_rejects_bad_checksums():
    valid = f"abcdef1{BECH32}mqqqxw"
    assert is_bech32(valid) and is_bech32(valid.upper())
    assert not any(is_bech32(valid[:-1] + digit) for digit in BECH32.replace("w", ""))


def test_detects_private_keys_and_supports_custom_rules(spark):
    marker = "-----{} RSA PRIVATE KEY-----"
    pem_block = "\n".join([marker.format("BEGIN"), "MadeUp" * 10, marker.format("END")])
    assert scan(spark, [pem_block]) == [[("private_key", 0, len(pem_block), False)]]
    pin_rule = SecretRule(
        "door", ["pin "], r"(?i)pin (\d+)", 4, lambda pin: int(pin) % 7 == 0
    )
    assert scan(spark, ["PIN 7007, pin 7008, pin 7"], [pin_rule]) == [
        [("door", 0, 8, True)]
    ]


def test_null_empty_and_very_long_texts(spark):
    texts = [None, "", "a" * 300_000, "token " * 50_000 + "=hunter22", "eyJ" * 100_000]
    expected = [
        [],
        [],
        [("hex", 0, 300_000, False)],
        [("assign", 299_994, 300_009, False)],
        [],
    ]
    assert scan(spark, texts) == expected
