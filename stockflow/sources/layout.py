"""Schema and partitioning of stored tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stockflow.functions.dates import date_literal, month_start
from stockflow.schemas import DATE, TEXT

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
WRITE_ID = "write_id"
_RESERVED_COLUMNS = ("period", WRITE_ID)


@dataclass(frozen=True)
class Layout:
    """A table's name, schema and partitioning.

    The table is partitioned by the day or month of ``date_column``. The ``key`` column must be
    unique; files are sorted by it to enable data skipping.
    """

    name: str
    schema: StructType
    date_column: str | None = None
    daily: bool = False
    key: str | None = None

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(f"{self.name!r} cannot name a table")
        if reserved := [
            name for name in self.schema.names if name.lower() in _RESERVED_COLUMNS
        ]:
            raise ValueError(f"The column names {reserved} are kept for partitioning")

    @property
    def partition_field(self) -> StructField:
        """The partition column. Daily tables use their date itself, so any filter on it prunes."""
        if (
            self.daily
            and self.date_column
            and self.schema[self.date_column].dataType == DATE
        ):
            return self.schema[self.date_column]
        return StructField("period", DATE)

    @property
    def stored_schema(self) -> StructType:
        """The data columns, followed by the two partition columns."""
        data_fields = (field for field in self.schema if field != self.partition_field)
        return StructType(
            [*data_fields, StructField(WRITE_ID, TEXT), self.partition_field]
        )

    def day(self) -> Column:
        return (
            F.col(self.date_column).cast(DATE)
            if self.date_column
            else date_literal(None)
        )

    def partition(self) -> Column:
        """Return a row's partition value: the first day of its period."""
        return self.day() if self.daily else month_start(self.day())

    def partition_name(self) -> Column:
        return F.coalesce(self.partition().cast("string"), F.lit(NULL_PARTITION))

    def period_of(self, day: date) -> str:
        return (day if self.daily else day.replace(day=1)).isoformat()
