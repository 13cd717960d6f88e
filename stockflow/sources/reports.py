"""Export results as files. Each report is written to a new folder; nothing is overwritten."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import astuple, dataclass
from itertools import compress

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from stockflow.sources.delimited import csv_writer
from stockflow.sources.workbooks import Rows, write_workbooks

FORMATS = ("csv", "parquet", "xlsx")


def export_report(df: DataFrame, folder: str, file_format: str = "csv") -> None:
    """Write a report with a header, without an index and with nulls left empty."""
    if file_format == "xlsx":
        write_workbooks(df, folder)
    else:
        _writer(df, file_format).save(folder)


@dataclass(frozen=True)
class GroupedReport:
    """One report per value of ``group``, sorted by ``order`` and titled with ``caption``.

    All three are column names. Only the reports for ``extra_groups`` include ``extra_columns``.
    """

    group: str
    order: str
    caption: str
    extra_columns: Sequence[str] = ()
    extra_groups: Collection[str] = ()

    def export(self, df: DataFrame, folder: str, file_format: str = "csv") -> None:
        """Write to ``folder/GROUP=VALUE``. Large reports span files whose names sort in row order.

        Workbooks show the caption above the header; other formats include it as a column.
        """
        if file_format == "xlsx":
            write_workbooks(
                self._sorted(df), folder, self._captioned_sheet(), self.group
            )
            return
        has_extras = F.col(self.group).isin(list(self.extra_groups)).eqNullSafe(True)
        standard_df = df.filter(~has_extras).drop(*self.extra_columns)
        extended_df = df.filter(has_extras)
        for report_df, mode in (
            (standard_df, "errorifexists"),
            (extended_df, "append"),
        ):
            writer = _writer(self._sorted(report_df), file_format)
            writer.partitionBy(self.group).mode(mode).save(folder)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.orderBy(self.group, self.order)

    def _captioned_sheet(self) -> Callable[[Rows], dict[str, Rows]]:
        # Capture plain values in the closure so that executors need not import this module.
        group, _, caption, extra_columns, extra_groups = astuple(self)

        def build_sheets(table: Rows) -> dict[str, Rows]:
            first_row = dict(zip(table[0], table[1]))
            excluded_columns = {
                group,
                caption,
                *(() if first_row[group] in extra_groups else extra_columns),
            }
            column_mask = [name not in excluded_columns for name in table[0]]
            return {
                "Sheet1": [
                    [first_row[caption]],
                    *([*compress(row, column_mask)] for row in table),
                ]
            }

        return build_sheets


def _writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")
    return csv_writer(df) if file_format == "csv" else df.write.format(file_format)
