"""Secret scanning for passwords, keys and tokens in text.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex is tried only at its
keyword offsets, anchored there, and matches must then pass the format's checksum, if any.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import Column

from stockflow.llm.secret_checksums import (
    has_crc32_suffix,
    has_signing_header,
    is_base58check,
    is_bech32,
)
from stockflow.llm.tasks import ColumnOrName, map_texts

# Keywords are matched against a lowercased copy of the text with every hex digit mapped to "0".
# One keyword then covers all its case variants, and a run of zeros matches any long hex string.
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.hexdigits + string.ascii_uppercase[6:]).encode(),
    ("0" * len(string.hexdigits) + string.ascii_lowercase[6:]).encode(),
)
_BOUNDARY_TEMPLATE = "(?<![A-Za-z0-9])(?:{})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of the ASCII ``keywords``, ignoring case. The
    secret is the last capture group, or the whole match if there is none. It must have at least
    ``min_length`` characters and pass ``checksum``. Invalid matches are dropped but still consume
    the matched text.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    min_length: int = 0
    checksum: Callable[[str], bool] | None = None


BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretRule("access", ("AKIA",), "AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", ("0" * 24,), "[0-9a-f]{24,}"),
)
FORMAT_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        _BOUNDARY_TEMPLATE.format("gh[pousr]_[A-Za-z0-9]{36}"),
        checksum=has_crc32_suffix,
    ),
    SecretRule(
        "npm",
        ("npm_",),
        _BOUNDARY_TEMPLATE.format("npm_[A-Za-z0-9]{36}"),
        checksum=has_crc32_suffix,
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        _BOUNDARY_TEMPLATE.format("AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}"),
        checksum=is_bech32,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        _BOUNDARY_TEMPLATE.format("[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}"),
        checksum=is_base58check,
    ),
    SecretRule(
        "jwt",
        ("eyJ",),
        r"(?<![\w-])eyJ[\w-]{7,}+\.[\w-]{4,}+\.[\w-]{16,}",
        checksum=has_signing_header,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{32,}+-----END [A-Z ]{0,32}-----",
    ),
    SecretRule(
        "slack",
        ("xox",),
        _BOUNDARY_TEMPLATE.format("xox[abprs]-[0-9]{8,}+-[A-Za-z0-9-]{10,}+"),
    ),
    SecretRule(
        "stripe",
        ("sk_live_", "rk_live_"),
        _BOUNDARY_TEMPLATE.format("[sr]k_live_[A-Za-z0-9]{20,}+"),
    ),
    SecretRule("google_api", ("AIza",), _BOUNDARY_TEMPLATE.format(r"AIza[\w-]{35}")),
)


def find_secrets(
    text: ColumnOrName, rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES
) -> Column:
    """Return the secrets in each text as an array of ``(kind, start, end, validated)``.

    Each rule yields its leftmost non-overlapping matches; matches of different rules may overlap.
    Results are ordered by start offset, then by rule. ``validated`` is true if a checksum passed.
    Null or empty texts yield an empty array, duplicate rows get identical results, and empty input
    yields no rows. Time and memory are linear in the text length.
    """
    scanner = _Scanner(rules)
    return_type = "array<struct<kind string, start int, end int, validated boolean>>"
    return map_texts(
        text, lambda texts: [list(scanner.scan(doc)) for doc in texts], return_type
    )


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        rule_ids_by_keyword = defaultdict(set)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[_normalize_text(keyword)].add(rule_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), rule_ids))
        self._keywords.make_automaton()

    def scan(self, text: str) -> Iterator[tuple[str, int, int, bool]]:
        keyword_hits = sorted(
            (last_idx + 1 - length, rule_id)
            for last_idx, (length, rule_ids) in self._keywords.iter(
                _normalize_text(text)
            )
            for rule_id in rule_ids
        )
        last_match_end = [0] * len(self._rules)
        for start, rule_id in keyword_hits:
            rule, pattern = self._rules[rule_id]
            if start >= last_match_end[rule_id] and (
                match := pattern.match(text, start)
            ):
                last_match_end[rule_id], secret = (
                    match.end(),
                    match[match.lastindex or 0],
                )
                if len(secret) >= rule.min_length and (
                    not rule.checksum or rule.checksum(secret)
                ):
                    yield rule.kind, start, match.end(), rule.checksum is not None


def _normalize_text(text: str) -> str:
    """Normalize for keyword search. Each non-ASCII character becomes "?" to preserve offsets."""
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )
