"""Test that retrying a task after a partial failure neither loses nor duplicates rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from stockflow.operators.ordered import OrderedGroups
from stockflow.sources.layout import Layout
from stockflow.sources.workbooks import read_workbooks, write_workbooks
from tests.builders import configured
from tests.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    return spark.range(0, 400, 1, 4).withColumn(
        "dt", F.expr("DATE '2020-01-01' + INT(id % 90)")
    )


@pytest.fixture
def flaky_rows(spark, rows):
    def fail_midway_on_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 5 and TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor was lost")
            yield batch

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        yield rows.mapInArrow(fail_midway_on_first_attempt, rows.schema)


def test_table_append_is_retry_safe(store, rows, flaky_rows):
    table = store.table(Layout("numbers", rows.schema, "dt"))
    assert table.append(flaky_rows) == 400
    assert_same_rows(table.read(), rows)


def test_row_number_is_retry_safe(scattered, flaky_rows):
    numbered_df = OrderedGroups.of(flaky_rows, [], ["id"]).row_number("number").rows
    assert_same_rows(numbered_df["id", "number"], [(n, n + 1) for n in range(400)])


def test_write_workbooks_is_retry_safe(spark, rows, tmp_path):
    def fail_second_workbook_on_first_attempt(table):
        if table[1][0] % 100 > 0 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")
        return {"Sheet1": table}

    folder = str(tmp_path / "out")
    write_workbooks(
        rows, folder, fail_second_workbook_on_first_attempt, rows_per_workbook=60
    )
    assert_same_rows(read_workbooks(spark, folder, rows.schema), rows)
