"""Column expressions for card counts and other numeric values."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.text import matches
from stockflow.schemas import CARDS


def cast_card_count(number: Column) -> Column:
    """Cast to the card count type, returning null on overflow instead of failing the job."""
    return number.try_cast(CARDS)


def to_hundredths(card_count: Column) -> Column:
    """Scale card counts to integer hundredths, which sum exactly and much faster than wide decimals.

    Return null on overflow.
    """
    return F.try_multiply(card_count, F.lit(100).cast("bigint")).try_cast("bigint")


def from_hundredths(hundredths: Column) -> Column:
    return cast_card_count(
        hundredths.try_cast("decimal(18,0)") * F.lit(Decimal("0.01"))
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def packs_to_cards(count: Column, threshold: int, pack_size: int) -> Column:
    """Convert mixed pack and card counts to cards, treating counts below the threshold as packs."""
    return cast_card_count(
        F.when(count < threshold, count * pack_size).otherwise(count)
    )


def amount_to_cards(amount: Column, price: int) -> Column:
    """Convert a parcel's monetary value, a string such as ``2000,00``, to a card count.

    Return 0 for a null amount, and null if the amount is not a valid whole number.
    """
    amount_text = F.replace(F.coalesce(amount, F.lit("0")), F.lit(",00"))
    valid_amount = F.when(matches(amount_text, "-?[0-9]{1,16}"), amount_text)
    return cast_card_count(valid_amount.cast("decimal(16,0)") / price)


def plain_digits(number: Column) -> Column:
    """Format a double identifier without a fraction or exponent; null for NaN or infinity."""
    return F.coalesce(
        number.try_cast("bigint").cast("string"),
        number.try_cast("decimal(38,0)").cast("string"),
    )


def finite_or_null(number: Column) -> Column:
    # Spark orders NaN above infinity, so this one comparison rejects both.
    return F.when(F.abs(number) < float("inf"), number)
