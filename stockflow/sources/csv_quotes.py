"""Column expressions that determine the quote state at the end of a CSV line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.text import matches

# A quote opens a quoted field only at the start of the field. Elsewhere it is a literal character.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^;\r\n]*+'
RECORD_PATTERN = f"{FIELD_PATTERN}(?:;{FIELD_PATTERN})*+"


def ends_inside_quotes(line: Column) -> Column:
    """Return 1 if a line that starts outside quotes ends inside them, otherwise 0."""
    return (~matches(line, rf"{FIELD_PATTERN}(?:[;\r\n]{FIELD_PATTERN})*+")).cast("int")


def reopen_quote(line: Column) -> Column:
    """Prepend a quote so that a line starting inside a quoted field can be parsed on its own."""
    return F.concat(F.lit('"'), line)


def definitely_ends_outside_quotes(line: Column) -> Column:
    """Return true if a line ends outside quotes from either state, or null if it keeps the state.

    This is much cheaper than ``ends_inside_quotes``, but false only means inconclusive. The line
    must contain no line breaks other than a trailing CR.

    Two consecutive quotes do not change the state. A lone quote after a regular character either
    closes a field or is a literal. The checks are ordered from cheapest to most expensive.
    """

    def last_quote_follows_text(text: Column) -> Column:
        return ~F.concat(F.lit(";"), F.substring_index(text, '"', -2)).contains(';"')

    without_quote_pairs = F.replace(line, F.lit('""'), F.lit(""))
    has_ambiguous_end = line.endswith('""') | line.endswith(';"') | (line == '"')
    return (
        F.when(line.endswith('"') & ~has_ambiguous_end, True)
        .when(~line.contains('"'), None)
        .when(last_quote_follows_text(line), True)
        .when(~line.contains('""'), False)
        .when(
            without_quote_pairs.contains('"'),
            last_quote_follows_text(without_quote_pairs),
        )
    )
