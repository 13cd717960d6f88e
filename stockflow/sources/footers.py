"""Check Parquet files for missing columns, which Spark would silently read as null."""

import re
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from stockflow import arrow_files
from stockflow.files import SharedPath, inspect_files
from stockflow.session import task_count

# Reading up to this many footers on the driver is faster than starting a Spark job.
FOOTERS_WITHOUT_JOB = 32


def require_columns(
    spark: SparkSession, files: Sequence[str], names: Sequence[str]
) -> int | None:
    """Raise ``ValueError`` unless every file has every column in its footer or partition path.

    Returns the total row count if Arrow read the footers on the driver, otherwise ``None``.
    """

    def find_errors(
        uris: Iterable[str], columns_per_file: Iterable[Sequence[str]]
    ) -> Iterator[str]:
        for file, file_columns in zip(map(unquote, uris), columns_per_file):
            available = set(
                map(str.lower, [*file_columns, *re.findall(r"/(\w+)=", file)])
            )
            if missing := [name for name in names if name.lower() not in available]:
                yield f"{file} lacks the columns {missing}"

    def validate_with_arrow(uris: Sequence[str]) -> tuple[list[str], int]:
        columns_per_file, num_rows = [], 0
        for uri in uris:
            with arrow_files.open_file(uri) as file:
                parquet_file = pq.ParquetFile(file)
                columns_per_file.append(parquet_file.schema_arrow.names)
                num_rows += parquet_file.metadata.num_rows
        return list(find_errors(uris, columns_per_file)), num_rows

    def validate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_errors, _ = validate_with_arrow(batch[0].to_pylist())
            yield pa.record_batch({"fault": pa.array(batch_errors, pa.string())})

    row_count = None
    if not arrow_files.can_open_with_arrow(files):
        errors = list(
            find_errors(files, inspect_files(spark, files, SharedPath.parquet_columns))
        )
    elif len(files) <= FOOTERS_WITHOUT_JOB:
        errors, row_count = validate_with_arrow(files)
    else:
        files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
            task_count(spark)
        )
        errors = [
            error
            for (error,) in files_df.mapInArrow(validate_batches, "fault string").take(
                1
            )
        ]
    if errors:
        raise ValueError(errors[0])
    return row_count
