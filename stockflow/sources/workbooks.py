"""Read and write folders of ``.xlsx`` workbooks, parallelized across Spark tasks by file.

Parsing is slow, so readers parse once and eagerly materialize the result in the shared folder.
Each task seeks within the source file and streams one sheet, so other sheets and images are never
read. Spark passes the full file content to the task only if Arrow cannot open the file system.
"""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, chain, groupby, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow import arrow_files
from stockflow.files import SharedPath
from stockflow.schemas import TEXT, columns
from stockflow.scratch import materialize
from stockflow.sources import headers, xlsx
from stockflow.sources.positions import FILE, LINE, number_by_position

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(headers)
cloudpickle.register_pickle_by_value(xlsx)

ISO_DATE_FORMAT = "%Y-%m-%d"
DAY_FIRST_DATE_FORMAT = "%d.%m.%Y"
_BATCH_SIZE_ROWS = 10_000
_READ_BUFFER_BYTES = 2**20

Rows = Sequence[Sequence[object]]


def read_workbooks(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sheet: str | int = 0,
    aliases: Mapping[str, str] | None = None,
    position: str | None = None,
    date_format: str = ISO_DATE_FORMAT,
) -> DataFrame:
    """Read one sheet from every workbook, matching the schema's columns by header name.

    The sheet is selected by exact name or zero-based index, and column order may differ between
    workbooks. A missing sheet or header raises an error that names the file. Empty and
    unparseable cells are null, and date cells are read as strings in ``date_format``. ``aliases``
    and ``position`` work as in ``read_csv``.
    """
    resolve_columns = partial(
        headers.locate_columns, names=schema.names, aliases=dict(aliases or {})
    )
    df = _read_workbook_files(spark, path, schema, sheet, resolve_columns, date_format)
    result_df = (
        number_by_position(df, path, position) if position else df.drop(FILE, LINE)
    )
    return materialize(result_df)


def read_workbook_columns(
    spark: SparkSession,
    path: str,
    schema: StructType,
    names_by_letter: Mapping[str, str],
    sheet: str | int = 0,
) -> DataFrame:
    """Read columns by Excel column letter, ignoring the names in the header row."""
    letters_by_name = {name: letter.upper() for letter, name in names_by_letter.items()}
    column_letters = [letters_by_name[name] for name in schema.names]
    df = _read_workbook_files(
        spark, path, schema, sheet, lambda _: column_letters, ISO_DATE_FORMAT
    )
    return materialize(df.drop(FILE, LINE))


def write_workbooks(
    df: DataFrame,
    folder: str,
    build_sheets: Callable[[Rows], Mapping[str, Rows]] | None = None,
    partition_by: str | None = None,
    rows_per_workbook: int = 100_000,
) -> None:
    """Write ``df`` to a new folder of workbooks whose file names sort in row order.

    By default, rows are streamed to ``Sheet1``. If given, ``build_sheets`` receives one workbook's
    rows in memory, header first, and returns rows by sheet name. With ``partition_by``, each value
    of that column gets a ``COLUMN=VALUE`` subfolder; ``df`` should be sorted by it. A retried task
    writes the same file names, and ``_SUCCESS`` is written once all files are complete.
    """
    if rows_per_workbook < 1:
        raise ValueError("rows_per_workbook must be at least 1")
    target = SharedPath(df.sparkSession, folder)
    target.make_folder()
    uri, header = target.arrow_uri(), df.columns

    def get_subfolder(record: Sequence[object]) -> str:
        return (
            f"/{partition_by}={quote(str(record[header.index(partition_by)]), safe='')}"
            if partition_by
            else ""
        )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        fs, base_path = FileSystem.from_uri(uri)
        column_batches = (
            [column.to_pylist() for column in batch.columns] for batch in batches
        )
        records = (record for values in column_batches for record in zip(*values))
        workbooks = (
            (
                base_path + subfolder,
                chain([header, first_row], islice(group_rows, rows_per_workbook - 1)),
            )
            for subfolder, group_rows in groupby(records, get_subfolder)
            for first_row in group_rows
        )
        for file_index, (output_dir, rows) in enumerate(workbooks):
            sheets = build_sheets(list(rows)) if build_sheets else {"Sheet1": rows}
            fs.create_dir(output_dir)
            temp_path = f"{output_dir}/.draft-{task.taskAttemptId()}"
            with fs.open_output_stream(temp_path) as stream:
                xlsx.write_workbook(stream, sheets)
            fs.move(
                temp_path,
                f"{output_dir}/part-{task.partitionId():05d}-{file_index:04d}.xlsx",
            )
        return iter(())

    df.mapInArrow(write_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()
    target.publish("_SUCCESS", "")


def _read_workbook_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sheet: str | int,
    resolve_columns: Callable[[dict[str, str]], Sequence[str]],
    date_format: str,
) -> DataFrame:
    column_names = [FILE, LINE, *schema.names]

    def read_file(file_path: str, file: BinaryIO) -> Iterator[pa.RecordBatch]:
        records = xlsx.Workbook(file, date_format).records(sheet, resolve_columns)
        indexed_records = (
            (file_path, str(line), *record) for line, record in enumerate(records)
        )
        for chunk in batched(indexed_records, _BATCH_SIZE_ROWS):
            yield pa.record_batch(
                [pa.array(values, pa.string()) for values in zip(*chunk)], column_names
            )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_entry in (row for batch in batches for row in batch.to_pylist()):
            file_path = file_entry["file_path"]
            content = file_entry.get("content")
            file = (
                arrow_files.open_file(file_path)
                if content is None
                else io.BytesIO(content)
            )
            try:
                with io.BufferedReader(file, _READ_BUFFER_BYTES) as buffered:
                    yield from read_file(file_path, buffered)
            except (ValueError, zipfile.BadZipFile) as error:
                raise ValueError(f"{file_path}: {error}") from error

    # Skip files starting with "~", which are lock files for open workbooks.
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "[!~]*").load(path)
    )
    content_columns = (
        [] if arrow_files.can_open_with_arrow(files_df.inputFiles()) else ["content"]
    )
    raw_df = files_df.select("_metadata.file_path", *content_columns).mapInArrow(
        read_partition, columns(**dict.fromkeys(column_names, TEXT))
    )
    typed_columns = (F.col(field.name).try_cast(field.dataType) for field in schema)
    return raw_df.select(*typed_columns, FILE, F.col(LINE).cast("bigint"))
