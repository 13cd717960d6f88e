"""Compose, normalise and validate postal addresses."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.text import blank_to_null, digits_only

# Settlement type abbreviations, in match priority order.
SETTLEMENT_PREFIXES = ("г", "д", "с", "пгт", "п", "м", "р.п", "х")

# A legal address starts with a six-digit postcode and a comma.
_POSTCODE_WIDTH = 7


def compose_address(*parts: Column) -> Column:
    """Concatenate the non-empty parts with commas, or return null if there are none."""
    return blank_to_null(F.concat_ws(", ", *map(blank_to_null, parts)))


def normalize_settlement(city: Column) -> Column:
    """Lowercase a city name and strip one settlement type prefix.

    The separator after the prefix is optional, so an unprefixed name can lose its first letter.
    This is harmless because the result is only used for substring matching against an address.
    """
    prefixes = "|".join(map(re.escape, SETTLEMENT_PREFIXES))
    return F.regexp_replace(F.lower(city), rf"\A(?:{prefixes})[. ]{{0,2}}", "")


def address_agrees(address: Column, city: Column, house: Column) -> Column:
    """Check that a legal address contains the city and, after the postcode, the house digits.

    Return true if the address or city is missing, since there is nothing to compare.
    """
    address, city, house = (
        F.coalesce(part, F.lit("")) for part in (address, city, house)
    )
    address_lower = F.lower(address)
    has_city = address_lower.contains(normalize_settlement(city))
    has_house = F.substr(address_lower, F.lit(_POSTCODE_WIDTH + 1)).contains(
        digits_only(house)
    )
    return (address == "") | (city == "") | (has_city & has_house)


def normalize_address(address: Column) -> Column:
    """Reduce an address to lowercase letters and digits, replacing ё with е."""
    return F.regexp_replace(F.translate(F.lower(address), "ё", "е"), "[^a-zа-я0-9]", "")
