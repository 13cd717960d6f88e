"""Assign row positions to exports that lack them, so that later rows can supersede earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.ordered import OrderedGroups

FILE = "_file"
FILE_NO = "file_no"
LINE = "_line"

# The range of the per-partition counter in monotonically_increasing_id().
_MAX_LINES_PER_FILE = 2**33


def file_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Return a broadcast lookup table from ``FILE`` to ``FILE_NO``, numbered in file name order.

    There is one row per file, so it is no larger than the file listing Spark uses to plan a scan.
    """
    listing_df = spark.read.format("binaryFile").load(path)
    files_df = listing_df.select(F.col("_metadata.file_path").alias(FILE))
    return F.broadcast(OrderedGroups.of(files_df, [], [FILE]).row_number(FILE_NO).rows)


def number_by_position(df: DataFrame, path: str, output_column: str) -> DataFrame:
    """Replace ``FILE`` and ``LINE`` with a unique number that increases by file, then by line."""
    joined_df = df.join(file_numbers(df.sparkSession, path), FILE)
    position = F.col(FILE_NO) * _MAX_LINES_PER_FILE + F.col(LINE) % _MAX_LINES_PER_FILE
    return joined_df.select(position.alias(output_column), *df.drop(FILE, LINE).columns)
