"""Date parsing, arithmetic and formatting. No function depends on the current time."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.text import matches

# Russian month names in the genitive case, as used after a day number.
MONTH_NAMES = (
    "января",
    "февраля",
    "марта",
    "апреля",
    "мая",
    "июня",
    "июля",
    "августа",
    "сентября",
    "октября",
    "ноября",
    "декабря",
)

# Regex patterns for the input date and time formats.
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_MINUTE_SECOND_PATTERN = "[0-5][0-9]"
_DAY_FIRST_PATTERN = rf"[0-9][0-9]?\.[0-9][0-9]?\.({_YEAR_PATTERN}|[0-9][0-9])( [0-9][0-9]?:{_MINUTE_SECOND_PATTERN}(:{_MINUTE_SECOND_PATTERN})?)?"
_ISO_PATTERN = rf"{_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9]( ([01][0-9]|2[0-3]):{_MINUTE_SECOND_PATTERN}:{_MINUTE_SECOND_PATTERN})?"
_TIME_PATTERN = f"(([01]?[0-9]|2[0-3]):{_MINUTE_SECOND_PATTERN}|24:00)"
_DATE_TOKEN_PATTERN = r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{2,4}"
_MINUTES_PER_DAY = 24 * 60


def date_literal(day: date | None) -> Column:
    """Return a date-typed literal, even when ``day`` is None."""
    return F.lit(day and day.isoformat()).cast("date")


def parse_day_first(text: Column) -> Column:
    """Parse ``d.M.yyyy[ H:mm[:ss]]`` as ``timestamp_ntz``, treating a two-digit year as 20yy.

    Return null for other formats and invalid values. The timestamp is built from its components
    because a format parser would apply the session time zone and shift times in a DST gap.
    """
    parts = F.split(F.when(matches(text, _DAY_FIRST_PATTERN), text), "[. :]")
    day, month, year, *time_parts = (F.get(parts, index) for index in range(6))
    return F.try_make_timestamp_ntz(
        F.lpad(year, 4, "20").cast("int"),
        month.cast("int"),
        day.cast("int"),
        *(F.coalesce(part.cast("int"), F.lit(0)) for part in time_parts),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss]`` as a date; placeholders and invalid values become null."""
    return F.when(
        matches(text, _ISO_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def last_date_in_text(text: Column) -> Column:
    """Extract the last ``d.m.y`` token without parsing or validating it, or ``''`` if absent."""
    tokens = F.regexp_extract_all(text, F.lit(_DATE_TOKEN_PATTERN), 0)
    return F.coalesce(F.try_element_at(tokens, F.lit(-1)), F.lit(""))


def month_start(day: Column | str, months_back: int = 0) -> Column:
    """Truncate a date or local timestamp to its month, then subtract ``months_back`` months."""
    first_day = F.trunc(F.to_date(day), "month")
    return F.add_months(first_day, -months_back) if months_back else first_day


def in_report_month(day: Column, as_of: date, months_back: int) -> Column:
    """Check whether a date falls in the month that is ``months_back`` months before ``as_of``.

    The current month has no upper bound, so planned future dates count as current.
    """
    month = month_start(date_literal(as_of), months_back)
    return day.between(month, F.last_day(month)) if months_back else day >= month


def format_day_first(day: Column) -> Column:
    return F.date_format(day, "dd.MM.yyyy")


def period_caption(first: Column, last: Column) -> Column:
    """Format a single date or a date range for a report heading."""
    period = F.concat(
        F.lit("С "),
        _format_with_month_name(first),
        F.lit(" по "),
        _format_with_month_name(last),
    )
    return F.when(first == last, _format_with_month_name(first)).otherwise(period)


def span_minutes(text: Column) -> Column:
    """Return the minutes in an ``H:MM-H:MM`` range, which may cross midnight; null if malformed."""
    parts = F.split(
        F.when(matches(text, f"{_TIME_PATTERN}-{_TIME_PATTERN}"), text), "[:-]"
    ).cast("array<int>")
    minutes = (parts[2] - parts[0]) * 60 + parts[3] - parts[1]
    return F.when(minutes < 0, minutes + _MINUTES_PER_DAY).otherwise(minutes)


def _format_with_month_name(day: Column) -> Column:
    month_name = F.element_at(F.lit(list(MONTH_NAMES)), F.month(day))
    formatted = F.format_string(
        "%02d %s %dг.", F.dayofmonth(day), month_name, F.year(day)
    )
    return F.when(day.isNotNull(), formatted)
