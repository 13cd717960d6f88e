"""Branch key normalisation.

The canonical key is ``DDDD_UUUUU``: the zero-padded division and unit. Each source system uses a
different format. Malformed codes are never rejected here: they produce an unmatched key that the
data quality reports can surface. A null code produces a null key.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.text import matches, strip_whitespace, zero_pad

DIVISION_WIDTH = 4
UNIT_WIDTH = 5
_REGION_WIDTH = 3


def division_code(number: Column) -> Column:
    return zero_pad(number, DIVISION_WIDTH)


def branch_key(division: Column, unit: Column) -> Column:
    return F.concat(division_code(division), F.lit("_"), zero_pad(unit, UNIT_WIDTH))


def extract_division_code(key: Column | str) -> Column:
    return F.substring(key, 1, DIVISION_WIDTH)


def is_well_formed(key: Column) -> Column:
    """Check whether a key matches the canonical format. Return false for null."""
    return key.isNotNull() & matches(
        key, f"[0-9]{{{DIVISION_WIDTH}}}_[0-9]{{{UNIT_WIDTH}}}"
    )


def key_from_slash(code: Column) -> Column:
    """Parse the replenishment sheet's ``division/unit``. Codes without a slash are unchanged."""
    return F.coalesce(_split_at_last(code, "/"), code)


def key_from_prefixed(code: Column) -> Column:
    """Parse the opening hours' ``RRR_division_unit``; null if no underscore follows the region."""
    return _split_at_last(F.substr(code, F.lit(_REGION_WIDTH + 2)), "_")


def key_from_underscores(code: Column) -> Column:
    """Parse a ``region_division_unit`` code from the warehouse or the branch list.

    With a single underscore, the division is empty. With none, the whole code is the unit and all
    but its last character is the division, matching how such codes appear in historical data.
    """
    prefix = _substring_before_last(code, "_")
    middle = F.when(
        prefix.contains("_"), F.substr(prefix, F.instr(prefix, "_") + 1)
    ).otherwise("")
    division = F.when(code.contains("_"), middle).otherwise(
        F.left(code, F.length(code) - 1)
    )
    return branch_key(division, F.substring_index(code, "_", -1))


def key_from_dashes(code: Column) -> Column:
    """Parse a ticket's manually entered ``region-division-unit`` code.

    Only numeric parts are zero-padded. Codes with fewer than three parts are too ambiguous to
    pad, so only the dash is replaced.
    """
    parts = F.split(code, "-")

    def pad_part(index: int, width: int) -> Column:
        part = F.get(parts, index)
        return F.when(matches(part, "[0-9]+"), zero_pad(part, width)).otherwise(part)

    padded_key = F.concat(
        pad_part(1, DIVISION_WIDTH), F.lit("_"), pad_part(2, UNIT_WIDTH)
    )
    return F.coalesce(padded_key, F.replace(code, F.lit("-"), F.lit("_")))


def key_from_fixed_width(code: Column) -> Column:
    """Parse a master data ``RRRDDDDUUUUU`` code, whose parts are zero- or space-padded."""
    division = F.substring(code, _REGION_WIDTH + 1, DIVISION_WIDTH)
    unit = F.substr(code, F.lit(_REGION_WIDTH + DIVISION_WIDTH + 1))
    return branch_key(strip_whitespace(division), strip_whitespace(unit))


def key_with_fallback(
    code: Column, division: Column, unit: Column, planned_unit: str
) -> Column:
    """Build a key from a branch list code, falling back to the division and unit numbers.

    In the fallback, a null or zero unit is replaced with the ``planned_unit`` marker.
    """
    unit_or_marker = F.when(unit != 0, zero_pad(unit, UNIT_WIDTH)).otherwise(
        planned_unit
    )
    fallback_key = F.concat(division_code(division), F.lit("_"), unit_or_marker)
    return F.coalesce(key_from_underscores(code), fallback_key)


def remap_prefix(key: Column, successors: Mapping[str, str]) -> Column:
    """Replace a retired division code at the start of a key with its successor."""
    remapped_keys = [
        F.when(key.startswith(old), F.overlay(key, F.lit(new), 1, len(old)))
        for old, new in successors.items()
    ]
    return F.coalesce(*remapped_keys, key)


def _substring_before_last(text: Column, separator: str) -> Column:
    suffix = F.substring_index(text, separator, -1)
    return F.left(text, F.length(text) - F.length(suffix) - 1)


def _split_at_last(code: Column, separator: str) -> Column:
    key = branch_key(
        _substring_before_last(code, separator), F.substring_index(code, separator, -1)
    )
    return F.when(code.contains(separator), key)
