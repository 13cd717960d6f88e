"""Read a folder of Parquet extracts, with one ``NAME.parquet`` per input and stored table.

The folder may also be the root of a store, whose current tables are then used as the stored tables.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockflow import schemas
from stockflow.history import History
from stockflow.scratch import cache_row_count
from stockflow.sources.footers import require_columns
from stockflow.sources.store import LAYOUTS
from stockflow.sources.tables import Table


def _input_property(name: str, schema: StructType) -> property:
    return property(lambda extracts: extracts.read(name, schema))


def _stored_table_property(name: str) -> property:
    return property(lambda extracts: extracts.read_stored(name))


@dataclass(frozen=True)
class Extracts:
    """Read-only access to the extracts. Only those that a job reads need to exist."""

    spark: SparkSession
    folder: str

    requests = _stored_table_property("requests")
    deliveries = _stored_table_property("deliveries")
    sales = _stored_table_property("sales")
    balances = _stored_table_property("balances")
    tickets = _input_property("ticket_export", schemas.TICKET_EXPORT)
    auto_sheet = _input_property("auto_delivery_sheet", schemas.AUTO_SHEET)
    urgent_sheet = _input_property("urgent_delivery_sheet", schemas.URGENT_SHEET)
    operations = _input_property("branch_operations", schemas.OPERATIONS)
    branch_list = _input_property("branch_list", schemas.BRANCH_LIST)
    master = _input_property("branch_master", schemas.BRANCH_MASTER)
    hours = _input_property("opening_hours", schemas.OPENING_HOURS)
    divisions = _input_property("divisions", schemas.DIVISIONS)
    delivery_statuses = _input_property("delivery_statuses", schemas.DELIVERY_STATUSES)

    @property
    def history(self) -> History:
        return History(self.requests, self.deliveries, self.sales)

    def recent_history(self, start_date: date) -> History:
        """Read at least requests and deliveries since ``start_date``, and each table's last day."""
        requests, deliveries = (
            self.read_stored(name, start_date) for name in ("requests", "deliveries")
        )
        return History(requests, deliveries, self.read_stored("sales", date.max))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read an extract with ``schema``. Raise if any file lacks a column instead of using null."""
        df = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
        return cache_row_count(
            df, require_columns(self.spark, df.inputFiles(), schema.names)
        )

    def read_stored(self, name: str, start_date: date | None = None) -> DataFrame:
        """Read a store's table, falling back to its extract. Only store tables are pruned by date."""
        table = Table(self.spark, self.folder, LAYOUTS[name])
        if not table.exists():
            return self.read(f"stored_{name}", table.layout.schema)
        return table.read_recent(start_date) if start_date else table.read()
