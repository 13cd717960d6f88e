"""Rewrite CSV files as chunks of complete records with uniform line endings.

A task that starts mid-file cannot tell whether it is inside quotes, but the file can still be split
as plain text lines. Each line preserves, toggles or resets the quote state, regardless of earlier
lines, so running totals of these transitions give the state at any line.

No values are parsed or modified here. The chunks go through the same parser as any other file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.ordered import OrderedGroups
from stockflow.scratch import create_scratch_folder
from stockflow.sources.csv_quotes import (
    RECORD_PATTERN,
    ends_inside_quotes,
    reopen_quote,
)
from stockflow.sources.positions import FILE, FILE_NO

CHUNK_COLUMN = "piece"

# Maps each byte to one character, so text in any encoding round-trips unchanged.
_RAW_BYTES_ENCODING = "ISO-8859-1"


def split_into_chunks(
    spark: SparkSession, files: Sequence[str], line_end: str, file_numbers_df: DataFrame
) -> str:
    """Copy files to a folder partitioned by file and chunk, with records ending in ``line_end``.

    ``line_end`` is LF or CR. Each chunk holds the records that start in one input split.
    ``CHUNK_COLUMN`` grows at least as fast as the number of preceding records, and chunk 0 has the
    header. An unclosed quote raises, because the rest of the file would become a single value.
    """
    line = F.decode(F.col("value").cast("binary"), _RAW_BYTES_ENCODING)
    lines = spark.read.text(list(files), lineSep=line_end).select(
        F.col("_metadata.file_path").alias(FILE),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        "value",
        F.regexp_count(line, F.lit(r"[^\r\n]++")).alias("most_records"),
        ends_inside_quotes(line).alias("opens"),
        ends_inside_quotes(reopen_quote(line)).alias("stays_open"),
    )
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    total = F.col("total")
    # The running total has two uses: it grows with the record count, and its parity tracks toggles.
    increment = 2 * F.col("most_records") + (opens > stays_open).cast("int")
    state_reset = F.when(
        opens == stays_open, F.struct("total", (opens - total).alias("state"))
    )
    ordered_lines = (
        OrderedGroups.of(lines, [FILE], ["split", "place"])
        .running_sum("total", increment)
        .max_before("last_set", state_reset)
    )
    starts_record = (F.zeroifnull("last_set.state") + total - increment) % 2 == 0
    has_unclosed_quote = F.max_by(
        F.when(starts_record, opens).otherwise(stays_open), total
    ).alias("open")
    if (
        malformed := ordered_lines.rows.groupBy(FILE)
        .agg(has_unclosed_quote)
        .filter("open = 1")
        .first()
    ):
        raise ValueError(f"{malformed[FILE]} has an unpaired quote")
    # The maximum of this struct is the first record of the latest split in which a record starts.
    record_start = F.when(
        starts_record, F.struct("split", (increment - total).alias("negated"))
    )
    annotated_df = ordered_lines.max_before("opening", record_start).rows

    continuation_line = F.substr(
        _normalize_line_endings(reopen_quote(line), line_end), F.lit(2)
    )
    normalized_line = F.when(
        starts_record, _normalize_line_endings(line, line_end)
    ).otherwise(continuation_line)
    folder = f"{create_scratch_folder(spark, 'csv')}/pieces"
    (
        annotated_df.withColumn(
            CHUNK_COLUMN, -F.zeroifnull(F.greatest(record_start, "opening")["negated"])
        )
        .withColumn(
            "value", F.encode(normalized_line, _RAW_BYTES_ENCODING).cast("string")
        )
        .join(file_numbers_df, FILE)
        .repartition(FILE_NO, CHUNK_COLUMN)
        .sortWithinPartitions(FILE_NO, CHUNK_COLUMN, "split", "place")
        .select(FILE_NO, CHUNK_COLUMN, "value")
        .write.partitionBy(FILE_NO, CHUNK_COLUMN)
        .option("maxRecordsPerFile", 0)
        .text(folder, lineSep=line_end)
    )
    return folder


def _normalize_line_endings(line: Column, line_end: str) -> Column:
    """Replace unquoted line breaks with ``line_end``. CRLF becomes two, which adds a blank line."""
    return F.regexp_replace(line, rf"\G({RECORD_PATTERN})[\r\n]", f"$1{line_end}")
