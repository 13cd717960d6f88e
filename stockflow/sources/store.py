"""The root directory that holds the tables used by the jobs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockflow import schemas
from stockflow.files import SharedPath
from stockflow.history import History
from stockflow.scratch import create_scratch_folder
from stockflow.session import run_concurrently
from stockflow.sources.layout import Layout
from stockflow.sources.tables import Table
from stockflow.sources.versions import latest_version

LAYOUTS = {
    layout.name: layout
    for layout in (
        Layout("requests", schemas.REQUESTS, "dttm", daily=True, key="id"),
        Layout("deliveries", schemas.DELIVERIES, "dt", daily=True, key="id"),
        Layout("sales", schemas.SALES, "dt", daily=True),
        Layout("balances", schemas.BALANCES, "dt", daily=True),
    )
}


class Store:
    """The four core tables, and any auxiliary tables, under one root directory.

    Tables are partitioned by day to enable partition pruning and keep rewrites small. If that
    produces too many small files, set ``coarse`` to partition new tables by month. Existing
    tables keep the partitioning they were created with.

    Date-partitioned tables are registered in the Spark catalog, so a query lists only the
    directories it needs. Disable ``catalogued`` if the session is not allowed to create tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        coarse: bool = False,
        catalogued: bool = True,
    ):
        self.spark = spark
        self.root = str(root)
        self.coarse = coarse
        self.catalogued = catalogued
        self.requests = self.table(LAYOUTS["requests"])
        self.deliveries = self.table(LAYOUTS["deliveries"])
        self.sales = self.table(LAYOUTS["sales"])
        self.balances = self.table(LAYOUTS["balances"])

    @classmethod
    def sandbox(cls, spark: SparkSession, **tables: DataFrame) -> Store:
        """Create a temporary store with copies of the given tables, for testing a change.

        Uses coarse partitioning, since tables that are written once and scanned in full do not
        benefit from pruning.
        """
        store = cls(
            spark, create_scratch_folder(spark, "store"), coarse=True, catalogued=False
        )
        store.fill(**tables)
        return store

    def fill(self, **tables: DataFrame) -> None:
        """Create or replace core tables by name."""
        writes = (
            partial(self.table(LAYOUTS[name]).create, df) for name, df in tables.items()
        )
        run_concurrently(self.spark, *writes)

    def table(self, layout: Layout) -> Table:
        # Each snapshot overwrites a whole partition, so balances are always partitioned by day.
        if self.coarse and layout.name != "balances":
            layout = replace(layout, daily=False)
        return Table(self.spark, self.root, layout, self.catalogued)

    def history(self, since: date | None = None) -> History:
        """Read requests, deliveries and sales, optionally only those on or after ``since``."""
        tables = (self.requests, self.deliveries, self.sales)
        return History(
            *(table.read_between(since) if since else table.read() for table in tables)
        )

    def horizon(self) -> date | None:
        """Return the last date for which the history is complete, without a full scan."""
        tables = (self.requests, self.deliveries, self.sales)
        latest_dates = run_concurrently(
            self.spark, *(table.latest_date for table in tables)
        )
        return min(filter(None, latest_dates), default=None)

    def tables(self) -> dict[str, Table]:
        """Return all tables by name: the four core tables and any added by jobs or users."""
        root = SharedPath(self.spark, self.root)
        versions = filter(None, (latest_version(root / name) for name in root.names()))
        layouts = {
            **LAYOUTS,
            **{version.layout.name: version.layout for version in versions},
        }
        return {name: self.table(layout) for name, layout in layouts.items()}
