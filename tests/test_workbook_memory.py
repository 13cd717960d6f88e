"""Test that writing a workbook uses bounded memory regardless of row count."""

import tracemalloc
from itertools import islice, product
from string import ascii_lowercase
from unittest import mock

import pyarrow as pa

from stockflow.sources import workbooks, xlsx


def measure_peak_write_memory(spark, folder, batches) -> int:
    """Run the write task on the batches in this process and return its peak memory in bytes."""
    df = spark.createDataFrame(pa.table(batches[0].slice(0, 1)))
    with mock.patch.object(type(df), "mapInArrow") as mock_map_in_arrow:
        workbooks.write_workbooks(df, str(folder))
    task_context = mock.Mock(partitionId=lambda: 0, taskAttemptId=lambda: 0)
    with mock.patch.object(workbooks.TaskContext, "get", return_value=task_context):
        tracemalloc.start()
        try:
            list(mock_map_in_arrow.call_args.args[0](batches))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()


def read_column_values(folder, column_letters) -> list[str]:
    (file,) = folder.glob("*.xlsx")
    return [
        text
        for (text,) in xlsx.Workbook(file.read_bytes()).records(
            0, lambda _: [column_letters]
        )
    ]


def test_write_memory_is_bounded_for_wide_sheet(spark, tmp_path):
    table = pa.table(
        {f"field {index}": range(index, index + 2_000) for index in range(104)}
    )
    assert (
        measure_peak_write_memory(spark, tmp_path / "wide", table.to_batches(100))
        < 5 * 2**20
    )
    assert read_column_values(tmp_path / "wide", "CZ") == [
        str(number) for number in range(103, 2_103)
    ]


def test_write_memory_is_bounded_for_high_cardinality_strings(spark, tmp_path):
    names = [
        "".join(chars) for chars in islice(product(ascii_lowercase, repeat=12), 80_000)
    ]
    batches = pa.table({"city": names + names[:10]}).to_batches(1_000)
    assert measure_peak_write_memory(spark, tmp_path / "names", batches) < 8 * 2**20
    assert read_column_values(tmp_path / "names", "A") == names + names[:10]
