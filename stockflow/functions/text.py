"""General-purpose string expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java's \s matches only ASCII whitespace, but the exports contain non-breaking spaces.
WHITE_SPACE = r"\p{IsWhite_Space}"


def blank_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns, since blank cells can be either."""
    return df.withColumns(
        {
            name: blank_to_null(F.col(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def is_non_empty(text: Column) -> Column:
    """Check that a string is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def sql_string(text: str) -> str:
    """Quote a Spark SQL string literal, escaping ``${...}`` to prevent variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def first_match(text: Column, pattern: str) -> Column:
    """Extract capture group 1 from the first match, or return null if there is no match."""
    return blank_to_null(F.regexp_extract(text, pattern, 1))


def truncate_at_pattern(text: Column, pattern: str) -> Column:
    """Truncate a line at the pattern, but only if more text follows the match."""
    return F.regexp_replace(text, rf"(?:{pattern})[^\n]+", "")


def zero_pad(code: Column, width: int) -> Column:
    """Left-pad with zeros. Unlike ``lpad``, this never truncates a longer code."""
    text = code.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def digits_only(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of the entire string."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), 1))


def matching_labels_array(rules: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in rule order."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in rules.items()))
    )


def concat_matching_labels(rules: dict[str, Column]) -> Column:
    """Concatenate matching labels, each followed by ``'; '``. Null conditions count as false."""
    labels = (F.when(cond, f"{label}; ") for label, cond in rules.items() if label)
    return F.concat_ws("", *labels)
