"""Read and write semicolon-delimited text files with a header.

All values go through Spark's CSV parser, which supports only one line separator at a time and
cannot split files with multiline values. Each file is therefore profiled first (see ``csv_shapes``):

- files with one record per line are split across tasks like any text file;
- files with multiline values are read by one task each;
- files that would be misparsed, or are too large for one task, are rewritten (see ``long_csv``).
"""

import codecs
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow.files import literal_pattern
from stockflow.functions.text import blank_to_null, matches
from stockflow.schemas import LONG, TEXT, columns
from stockflow.sources.csv_quotes import FIELD_PATTERN
from stockflow.sources.csv_shapes import Header, profile_files, read_headers
from stockflow.sources.headers import locate_columns
from stockflow.sources.long_csv import CHUNK_COLUMN, split_into_chunks
from stockflow.sources.positions import (
    FILE,
    FILE_NO,
    LINE,
    file_numbers,
    number_by_position,
)

# Rewriting a file costs about 20 times as much as reading it, so the speedup must exceed that.
_SPLIT_COST = 32
_MIN_SPLIT_BYTES = 2**30

# Without charToEscapeQuoteEscaping, the parser treats NUL as an escape character and drops it.
_DIALECT = {"sep": ";", "quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    encoding: str = "UTF-8",
    aliases: Mapping[str, str] | None = None,
    position: str | None = None,
    split_above: int | None = None,
) -> DataFrame:
    """Read a CSV file or folder, matching the schema's columns by header name.

    Files may differ in column order and have extra columns, and each record may end in LF, CRLF or
    CR. Quoted fields, including header fields, keep their line breaks, quotes and surrounding
    spaces. Empty and unparseable cells become null, and blank lines are skipped. A missing column
    or an unclosed quote raises immediately; a row with more values than its header fails the job.
    ``aliases`` maps column names to alternative headers, and ``position`` names an extra column
    that numbers the rows by file name and line.

    A file that would be read by a single task is split into chunks if it exceeds ``split_above``
    bytes. This does not affect the result. By default, files that would cause stragglers are split.
    """
    _allow_encoding(spark, encoding)
    headers = read_headers(spark, path, encoding)
    column_indices = _choose_columns(headers, schema.names, aliases or {})
    profiles = profile_files(spark, headers)
    file_groups = defaultdict(list)
    split_threshold = split_above or _split_size_threshold(
        spark, (profile.size for profile in profiles.values())
    )
    for file, profile in profiles.items():
        # Row numbering requires a single task to see all preceding rows.
        if profile.is_flat and not position:
            read_method = _Reader.by_line
        else:
            read_method = (
                _Reader.whole
                if profile.is_plain and profile.size <= split_threshold
                else _Reader.in_pieces
            )
        file_groups[headers[file], read_method].append(literal_pattern(unquote(file)))

    dfs = []
    position_schema = columns(**{FILE: TEXT, LINE: LONG} if position else {})
    for (header, read_method), files in file_groups.items():
        typed_columns = (
            blank_to_null(F.col(_cell_column_name(index)))
            .try_cast(field.dataType)
            .alias(field.name)
            for index, field in zip(column_indices[header], schema)
        )
        reader = _Reader(spark, path, header, encoding, is_placed=bool(position))
        dfs.append(
            read_method(reader, files).select(*typed_columns, *position_schema.names)
        )
    if not dfs:
        dfs.append(spark.createDataFrame([], StructType([*schema, *position_schema])))
    df = reduce(DataFrame.union, dfs)
    return number_by_position(df, path, position) if position else df


def csv_writer(
    df: DataFrame, encoding: str = "UTF-8", quote_all: bool = False
) -> DataFrameWriter:
    """Return a CSV writer whose output round-trips through ``read_csv``.

    Nulls become empty fields, and characters that the encoding cannot represent become ``?``.
    """
    _allow_encoding(df.sparkSession, encoding)
    return df.write.format("csv").options(
        **_DIALECT,
        header=True,
        lineSep="\n",
        encoding=encoding,
        quoteAll=quote_all,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
    )


def _allow_encoding(spark: SparkSession, encoding: str) -> None:
    # Spark checks this setting at execution time, not during planning, so it has to stay set.
    if codecs.lookup(encoding).name != "utf-8":
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


@dataclass(frozen=True)
class _Reader:
    """Three read strategies for files sharing a header. ``is_placed`` adds the ``FILE`` column."""

    spark: SparkSession
    path: str
    header: Header
    encoding: str
    is_placed: bool

    def by_line(self, files: Sequence[str]) -> DataFrame:
        return self._parse(files, header=True)

    def whole(self, files: Sequence[str]) -> DataFrame:
        """Read each file in a single task, in multiline mode.

        If the separator is LF, CR occurs only in CRLF, so a trailing CR is never part of a value.
        """
        df = self._parse(
            files, header=True, multiLine=True, lineSep=self.header.line_end
        )
        if self.header.line_end == "\r":
            return df
        non_blank_df = df.filter(~F.col(_cell_column_name(0)).eqNullSafe("\r"))
        return non_blank_df.withColumns(
            {name: _strip_trailing_cr(F.col(name)) for name in self._names()}
        )

    def in_pieces(self, files: Sequence[str]) -> DataFrame:
        file_numbers_df = file_numbers(self.spark, self.path)
        line_end = self.header.line_end
        folder = split_into_chunks(self.spark, files, line_end, file_numbers_df)
        first_chunks_df, other_chunks_df = (
            self._parse(
                [folder], predicate, header=has_header, multiLine=True, lineSep=line_end
            )
            for predicate, has_header in (
                (f"{CHUNK_COLUMN} = 0", True),
                (f"{CHUNK_COLUMN} > 0", False),
            )
        )
        df = first_chunks_df.union(other_chunks_df)
        if not self.is_placed:
            return df
        chunk_row_number = F.row_number().over(
            Window.partitionBy(FILE_NO, CHUNK_COLUMN).orderBy(LINE)
        )
        numbered_df = df.withColumn(
            LINE, F.col(CHUNK_COLUMN).cast(LONG) + chunk_row_number
        )
        return numbered_df.drop(FILE).join(file_numbers_df, FILE_NO)

    def _names(self) -> list[str]:
        return [_cell_column_name(index) for index in range(len(self.header.titles))]

    def _parse(
        self, files: Sequence[str], predicate: str = "true", **options: object
    ) -> DataFrame:
        names = self._names()
        reader = self.spark.read.schema(
            columns(**dict.fromkeys([*names, "raw"], TEXT))
        ).options(
            **_DIALECT,
            encoding=self.encoding,
            columnNameOfCorruptRecord="raw",
            columnPruning=False,
        )
        df = reader.options(**options).csv(list(files)).filter(predicate)
        # Selecting the file path costs an extra copy of every row.
        if self.is_placed:
            df = df.withColumn(FILE, F.col("_metadata.file_path"))
        # Only rows whose field count differs from the header's have raw text and are rechecked.
        valid_row_pattern = rf'[\r\n]*+{FIELD_PATTERN}(?:;{FIELD_PATTERN}){{0,{len(names) - 1}}}+(?:;(?:"")?)*+[\r\n]*+'
        is_valid = F.col("raw").isNull() | matches(F.col("raw"), valid_row_pattern)
        error_parts = (
            F.input_file_name(),
            F.lit("has a row longer than its header:"),
            names[0],
        )
        valid_or_raise = F.when(is_valid, True).otherwise(
            F.raise_error(F.concat_ws(" ", *error_parts))
        )
        return (
            df.filter(valid_or_raise)
            .drop("raw")
            .withColumn(LINE, F.monotonically_increasing_id())
        )


def _choose_columns(
    headers: Mapping[str, Header], names: Sequence[str], aliases: Mapping[str, str]
) -> dict[Header, list[int]]:
    column_indices = {}
    for header, file in {header: file for file, header in headers.items()}.items():
        try:
            column_indices[header] = locate_columns(
                dict(enumerate(header.titles)), names, aliases
            )
        except ValueError as error:
            raise ValueError(f"{unquote(file)}: {error}") from None
    return column_indices


def _cell_column_name(index: int) -> str:
    return f"cell_{index}"


def _strip_trailing_cr(cell: Column) -> Column:
    return F.when(
        cell.endswith("\r"), F.substring(cell, 1, F.length(cell) - 1)
    ).otherwise(cell)


def _split_size_threshold(spark: SparkSession, file_sizes: Iterable[int]) -> int:
    """Return the size in bytes above which a file is worth splitting."""
    cores = spark.sparkContext.defaultParallelism
    return max(_MIN_SPLIT_BYTES, _SPLIT_COST * sum(file_sizes) // cores)
