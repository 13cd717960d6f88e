"""Parse the help desk order form, which is exported as free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.text import WHITE_SPACE, truncate_at_pattern, first_match
from stockflow.settings import DEFAULTS, Settings

_DIGITS = "[0-9]+"
_REST_OF_LINE = r"[^\n]+"
_BRANCH_CODE = f"[^{WHITE_SPACE}]{{3,15}}"


def extract_form_fields(
    text: Column, settings: Settings = DEFAULTS
) -> dict[str, Column]:
    """Return expressions for the six form fields, keyed by column name.

    Each field uses the first valid ``label: value`` match, without trimming. Missing text fields
    are null; missing or overflowing numbers default to 0.
    """

    def extract_field(
        label: str, value_pattern: str, next_label: str | None = None
    ) -> Column:
        suffix_pattern = f" (?:{next_label}):" if next_label else ""
        return first_match(text, f"(?:{label}): ({value_pattern}){suffix_pattern}")

    def parse_count(digits: Column) -> Column:
        return F.coalesce(digits.try_cast("bigint"), F.lit(0))

    return {
        "order_count": parse_count(extract_field(settings.quantity_label, _DIGITS)),
        "balance": parse_count(
            extract_field(settings.stock_label, _DIGITS, settings.branch_label)
        ),
        "vsp_src": extract_field(settings.branch_label, _BRANCH_CODE),
        "phone": extract_field(
            settings.phone_label, _REST_OF_LINE, settings.address_label
        ),
        "reason": extract_field(
            settings.reason_label, _REST_OF_LINE, settings.stock_label
        ),
        "address": truncate_at_pattern(
            extract_field(settings.address_label, _REST_OF_LINE), settings.form_heading
        ),
    }
