"""Profile CSV files before parsing to detect their headers and line endings."""

import codecs
import csv
import io
import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.files import SharedPath, inspect_files, literal_pattern
from stockflow.functions.text import matches
from stockflow.sources.csv_quotes import (
    RECORD_PATTERN,
    ends_inside_quotes,
    reopen_quote,
    definitely_ends_outside_quotes,
)

_HEADER_PATTERN = re.compile(rf"([\r\n]*+)({RECORD_PATTERN})(\r\n?|\n|\Z)".encode())
_MAX_HEADER_BYTES = 2**22


@dataclass(frozen=True)
class Header:
    """A file's header record and the line separator to read the file with (LF or CR)."""

    titles: tuple[str, ...]
    line_end: str


@dataclass(frozen=True)
class FileProfile:
    """A file's size and whether it parses as is (``is_plain``) or line by line (``is_flat``)."""

    size: int
    is_plain: bool
    is_flat: bool


def read_headers(spark: SparkSession, path: str, encoding: str) -> dict[str, Header]:
    """Return the header of each file that has one, reading only as far as the header."""
    files = sorted(spark.read.format("binaryFile").load(path).inputFiles())
    headers = inspect_files(spark, files, partial(_read_header, encoding=encoding))
    return {file: header for file, header in zip(files, headers) if header}


def profile_files(
    spark: SparkSession, headers: Mapping[str, Header]
) -> dict[str, FileProfile]:
    """Profile files by scanning all lines in input splits, at a fraction of the cost of parsing.

    Quote state is tracked only for files where a cheap precheck cannot tell whether the last quote
    is closed, or whether a different line ending occurs inside a value. Raises ``ValueError`` for
    an unclosed quote.
    """
    profiles, ambiguous_files = {}, {}
    for file, splits in _summarize_splits(spark, headers, _precheck_lines).items():
        has_mixed_endings = any(split.has_other_line_end for split in splits)
        is_flat = not has_mixed_endings and not any(
            split.needs_context for split in splits
        )
        profiles[file] = FileProfile(splits[-1].end, True, is_flat)
        end_states = [
            split.ends_closed for split in splits if split.ends_closed is not None
        ]
        if has_mixed_endings or end_states[-1:] == [False]:
            ambiguous_files[file] = headers[file]
    for file, splits in _summarize_splits(
        spark, ambiguous_files, _track_quote_state
    ).items():
        in_quotes = False
        for split in splits:
            in_quotes, is_misread = (
                split.from_inside if in_quotes else split.from_outside
            )
            if is_misread:
                profiles[file] = replace(profiles[file], is_plain=False)
        if in_quotes:
            raise ValueError(f"{unquote(file)} has an unpaired quote")
    return profiles


def _read_header(file: SharedPath, encoding: str) -> Header | None:
    match = _HEADER_PATTERN.match(b"")
    with closing(file.growing_heads()) as prefixes:
        for prefix in prefixes:
            match = _HEADER_PATTERN.match(
                prefix, len(codecs.BOM_UTF8) * prefix.startswith(codecs.BOM_UTF8)
            )
            if match and match.end() < len(prefix):
                break
            if len(prefix) > _MAX_HEADER_BYTES:
                raise ValueError(
                    f"{file} has an unpaired quote, or a header without an end"
                )
    if not match:
        raise ValueError(f"{file} has an unpaired quote")
    blank_lines, record, line_end = match.groups()
    if not record:
        return None
    titles = next(
        csv.reader(io.StringIO(record.decode(encoding), newline=""), delimiter=";")
    )
    # With LF as the separator, a blank line ending in CRLF would be mistaken for the header.
    return Header(
        tuple(titles), "\r" if line_end == b"\r" or b"\r" in blank_lines else "\n"
    )


def _summarize_splits(
    spark: SparkSession,
    headers: Mapping[str, Header],
    summarize: Callable[[DataFrame, str], DataFrame],
) -> dict[str, list[Row]]:
    """Collect one row per input split, which is no more than Spark holds to plan the scan."""
    splits_by_path = defaultdict(list)
    for line_end in {header.line_end for header in headers.values()}:
        files = [
            unquote(file)
            for file, header in headers.items()
            if header.line_end == line_end
        ]
        lines = spark.read.text(
            list(map(literal_pattern, files)), lineSep=line_end
        ).select(
            F.input_file_name().alias("file"),
            (F.input_file_block_start() + F.input_file_block_length()).alias("end"),
            F.monotonically_increasing_id().alias("place"),
            definitely_ends_outside_quotes(F.col("value")).alias("closes"),
            "value",
        )
        for split in sorted(summarize(lines, line_end).collect()):
            splits_by_path[urlsplit(split.file).path].append(split)
    return {file: splits_by_path[urlsplit(file).path] for file in headers}


def _precheck_lines(lines: DataFrame, line_end: str) -> DataFrame:
    line = F.col("value")
    ends_outside = F.col("closes")
    # Line-by-line parsing would skip a whitespace-only value as a blank line.
    is_whitespace = (
        (line < "!") & ~line.isin("", "\r") & matches(line, r"[\x00-\x20]*+")
    )
    return lines.groupBy("file", "end").agg(
        F.bool_or(_has_other_line_end(line, line_end)).alias("has_other_line_end"),
        F.bool_or(ends_outside.eqNullSafe(False) | is_whitespace).alias(
            "needs_context"
        ),
        F.max_by(ends_outside, F.when(ends_outside.isNotNull(), F.col("place"))).alias(
            "ends_closed"
        ),
    )


def _track_quote_state(lines: DataFrame, line_end: str) -> DataFrame:
    """Compute each split's final quote state and misread flag for both possible initial states.

    Each line preserves, toggles or resets the state. Only these state transitions are shuffled.
    """
    line = F.col("value")
    has_mixed_endings = _has_other_line_end(line, line_end)
    ends_outside = F.when(has_mixed_endings, False).otherwise(F.col("closes"))

    def build_transition(text: Column) -> Column:
        in_quotes = F.when(ends_outside, 0).otherwise(ends_inside_quotes(text))
        is_misread = has_mixed_endings & _is_misread(text, line_end)
        return F.struct(in_quotes.alias("open"), is_misread.alias("misread"))

    transitions_df = lines.filter(ends_outside.isNotNull()).select(
        "file",
        "end",
        "place",
        build_transition(line).alias("outside"),
        build_transition(reopen_quote(line)).alias("inside"),
    )
    split_window = Window.partitionBy("file", "end").orderBy("place")
    preceding_window = split_window.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.col("outside.open")
    stays_open = F.col("inside.open")
    toggle_count = F.col("turns")
    state_df = transitions_df.withColumn(
        "turns", F.count_if(opens > stays_open).over(preceding_window)
    ).withColumn(
        "last_set",
        F.last(F.when(opens == stays_open, opens + toggle_count), True).over(
            preceding_window
        ),
    )

    def aggregate_transitions(initial_state: int) -> Column:
        starts_inside = (
            F.coalesce("last_set", F.lit(initial_state)) + toggle_count
        ) % 2 == 1
        transition = F.when(starts_inside, F.col("inside")).otherwise(F.col("outside"))
        return F.struct(
            F.max_by(transition["open"], "place"), F.bool_or(transition["misread"])
        )

    aggregations = aggregate_transitions(0).alias(
        "from_outside"
    ), aggregate_transitions(1).alias("from_inside")
    return state_df.groupBy("file", "end").agg(*aggregations)


def _has_other_line_end(line: Column, line_end: str) -> Column:
    if line_end == "\r":
        return line.contains("\n")
    bytes_before_cr = F.octet_length(F.substring_index(line, "\r", 1))
    return line.contains("\r") & (bytes_before_cr < F.octet_length(line) - 1)


def _is_misread(line: Column, line_end: str) -> Column:
    """Check if a record ends mid-line, or a value's trailing CR would be read as part of a CRLF."""
    if line_end == "\r":
        return line.rlike(rf"\A{RECORD_PATTERN}\n")
    return line.contains('\r"') | line.rlike(rf"\A{RECORD_PATTERN}\r(?!\z)")
