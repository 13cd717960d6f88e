"""Parquet tables with atomic writes.

Every change rewrites only the affected partitions and is committed atomically (see
``versions``). A table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from stockflow.files import SharedPath, inspect_files
from stockflow.functions.dates import date_literal
from stockflow.sources.catalog import read_by_catalog
from stockflow.sources.layout import NULL_PARTITION, WRITE_ID, Layout
from stockflow.sources.skipping import (
    Query,
    bloom_filter_options,
    infer_date_range,
    build_key_range_filter,
)
from stockflow.sources.versions import (
    Version,
    latest_version,
    partitions_of,
    publish_version,
)


class Table:
    """A versioned Parquet table. Before its first write, it reads as empty with the given layout.

    Date-partitioned tables are read through the Spark catalog unless ``catalogued`` is false.
    """

    def __init__(
        self, spark: SparkSession, root: str, layout: Layout, catalogued: bool = True
    ):
        self.spark = spark
        self.layout = layout
        self._path = SharedPath(spark, root) / layout.name
        self._catalogued = catalogued
        self._seen = 0

    def exists(self) -> bool:
        return self._current().number > 0

    def read(self, where: Column | str | None = None) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame.

        Downstream filters on a daily table's date column prune partitions before file listing.
        To prune on a timestamp column or a monthly table, pass the predicate as ``where``.
        """
        if where is None:
            return self._open(self._current())
        return self.read_for(lambda df: df.filter(where)).filter(where)

    def read_for(self, query: Query) -> DataFrame:
        """Read the table, pruning the partitions excluded by the query's date filters."""
        return self._open(self._current(), query)

    def read_between(self, start_date: date, end_date: date = date.max) -> DataFrame:
        """Read the rows in an inclusive date range, scanning only the overlapping partitions."""
        version = self._current()
        low, high = map(version.layout.period_of, (start_date, end_date))
        partitions = {
            partition
            for partition in partitions_of(version.folders)
            if low <= partition <= high
        }
        df = self._scan(version, version.folders_of(partitions))
        return df.filter(
            version.layout.day().between(
                date_literal(start_date), date_literal(end_date)
            )
        )

    def read_recent(self, start_date: date = date.max) -> DataFrame:
        """Read whole partitions, from the one containing ``start_date`` onward.

        Falls back to the latest partition if none is that recent, so the result always includes
        the table's latest date and is empty only if the table is empty.
        """
        version = self._current()
        date_partitions = sorted(partitions_of(version.folders) - {NULL_PARTITION})
        recent = [
            partition
            for partition in date_partitions
            if partition >= version.layout.period_of(start_date)
        ]
        return self._scan(
            version,
            version.folders_of(recent or date_partitions[-1:] or [NULL_PARTITION]),
        )

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows in the key ranges that cover the single-column ``keys_df``.

        The result has every row needed for a join on these keys and may include nearby keys.
        Parquet data skipping avoids reading the rest of the table.
        """
        return self.read().filter(build_key_range_filter(keys_df))

    def latest_date(self) -> date | None:
        """Return the maximum date in the table, scanning only the latest partition."""
        return self.read_recent().agg(F.max(self._current().layout.day())).first()[0]

    def size(self) -> int:
        """Return the row count from the Parquet footers, without scanning the data."""
        return sum(
            inspect_files(self.spark, self.read().inputFiles(), SharedPath.parquet_rows)
        )

    def notes(self) -> dict[str, str]:
        """Return the metadata committed with earlier writes, for recovery after a restart."""
        return self._current().notes

    def create(self, df: DataFrame, notes: Mapping[str, str] | None = None) -> None:
        """Create or replace the table with ``df``, using the configured layout."""
        empty_version = Version(self._current().number, self.layout)
        self._commit(empty_version, self._write(empty_version, df), notes=notes)

    def add_column(self, name: str, data_type: DataType) -> None:
        """Add a nullable column without rewriting any file.

        It is null in existing rows, and in rows from writers whose layout does not include it.
        """
        version = self._current()
        if name.lower() in map(str.lower, version.layout.schema.names):
            raise ValueError(f"{self.layout.name} already has a column {name!r}")
        new_schema = StructType([*version.layout.schema, StructField(name, data_type)])
        self._commit(
            replace(version, layout=replace(version.layout, schema=new_schema)), []
        )

    def append(self, df: DataFrame, notes: Mapping[str, str] | None = None) -> int:
        """Append rows and return the number added.

        Columns are matched by name, and missing columns are filled with null. Raises
        ``ValueError`` for an unknown column, or for a null or duplicate value in the layout's key.
        """
        version = self._current()
        self._require_columns(version, df.columns)
        input_columns = set(map(str.lower, df.columns))
        missing_columns = (
            name
            for name in version.layout.schema.names
            if name.lower() not in input_columns
        )
        added = self._write(
            version, df.withColumns(dict.fromkeys(missing_columns, F.lit(None)))
        )
        if not added:
            return 0
        self._require_unique_keys(version, added)
        self._commit(version, added, notes=notes)
        return self._scan(version, added).count()

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        replacing: DataFrame | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Upsert ``df`` on ``keys``.

        If ``replacing`` is given, its keys determine which existing rows are removed instead.
        """
        version = self._current()
        added = self._write(version, df)
        delete_keys_df = (
            self._scan(version, added) if replacing is None else replacing
        ).select(*keys)
        if replacing is None and version.layout.date_column in (None, *keys):
            affected_partitions = partitions_of(added)
        else:
            affected_partitions = self._holding(version, delete_keys_df)
        if removed := version.folders_of(affected_partitions):
            retained_df = self._scan(version, removed).join(
                delete_keys_df, list(keys), "left_anti"
            )
            added += self._write(version, retained_df)
        self._commit(version, added, removed, notes)

    def replace_since(
        self, start_date: date, df: DataFrame, notes: Mapping[str, str] | None = None
    ) -> None:
        """Replace the rows on or after ``start_date`` with ``df``. No-op if ``df`` is empty."""
        version = self._current()
        added = self._write(version, df)
        if not added:
            return
        start_partition = version.layout.period_of(start_date)
        if boundary_folders := version.folders_of({start_partition}):
            is_before_start = version.layout.day() < date_literal(start_date)
            added += self._rewrite(
                version, self._scan(version, boundary_folders).filter(is_before_start)
            )
        affected_partitions = {
            name
            for name in partitions_of(version.folders) - {NULL_PARTITION}
            if name >= start_partition
        }
        self._commit(version, added, version.folders_of(affected_partitions), notes)

    def replace_periods(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        version = self._current()
        added = self._write(version, df)
        self._commit(version, added, version.folders_of(partitions_of(added)))

    def update(self, condition: Column, values: Mapping[str, Column]) -> int:
        """Set columns where the condition is true, like SQL UPDATE. Return the affected row count."""
        version = self._current()
        self._require_columns(version, values)
        assignments = {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
        match_counts = self._count_where(version, condition)
        if removed := version.folders_of(match_counts):
            added = self._rewrite(
                version, self._scan(version, removed).withColumns(assignments)
            )
            if version.layout.key in map(str.lower, values):
                unchanged_folders = sorted(set(version.folders) - set(removed))
                self._require_unique_keys(
                    replace(version, folders=unchanged_folders), added
                )
            self._commit(version, added, removed)
        return sum(match_counts.values())

    def delete(self, condition: Column) -> int:
        """Delete rows where the condition is true (not false or null). Return the number deleted."""
        version = self._current()
        match_counts = self._count_where(version, condition)
        if removed := version.folders_of(match_counts):
            retained_df = self._scan(version, removed).filter(
                ~condition.eqNullSafe(True)
            )
            self._commit(version, self._rewrite(version, retained_df), removed)
        return sum(match_counts.values())

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders left by earlier versions and failed writes.

        The library never deletes them, since a running query may still read them. A retention job
        can delete them while the table has no active readers or writers.
        """
        active_folders = set(self._current().folders)
        write_dirs = (f"data/{name}" for name in (self._path / "data").names())
        folders = (
            folder
            for write_dir in write_dirs
            for folder in self._folders_in(write_dir) or [write_dir]
        )
        return [
            f"{self._path}/{folder}"
            for folder in folders
            if folder not in active_folders
        ]

    def _current(self) -> Version:
        version = latest_version(self._path, self._seen) or Version(0, self.layout)
        self._seen = version.number
        return version

    def _open(self, version: Version, query: Query | None = None) -> DataFrame:
        """Read a table version, pruning partitions for ``query`` where possible."""
        layout = version.layout
        partition_column = version.layout.partition_field.name
        if not (self._catalogued and layout.date_column and version.folders):
            return self._scan(version, version.folders)
        df = read_by_catalog(self.spark, str(self._path), version)
        is_derived = partition_column != layout.date_column
        if (
            query
            and is_derived
            and (date_range := infer_date_range(self.spark, layout, query))
        ):
            df = df.filter(
                F.col(partition_column).between(*map(layout.period_of, date_range))
            )
        return df.select(*layout.schema.names).alias(layout.name)

    def _scan(self, version: Version, folders: Iterable[str]) -> DataFrame:
        """Read the given folders directly, relying on Spark's partition discovery for pruning."""
        layout = version.layout
        table_path = str(self._path)
        reader = self.spark.read.schema(layout.stored_schema)
        paths = [f"{table_path}/{folder}" for folder in folders]
        df = (
            reader.option("basePath", f"{table_path}/data") if paths else reader
        ).parquet(*paths)
        return df.select(*layout.schema.names).alias(layout.name)

    def _count_where(self, version: Version, condition: Column) -> dict[str, int]:
        """Count the matching rows per partition, omitting partitions with no matches."""
        matched_df = self._open(version, lambda df: df.filter(condition)).filter(
            condition
        )
        return dict(
            matched_df.groupBy(version.layout.partition_name()).count().collect()
        )

    def _holding(self, version: Version, keys_df: DataFrame) -> Collection[str]:
        """Return the partitions that may contain rows with the given keys."""
        if not version.folders:
            return ()
        if version.layout.date_column not in (None, *keys_df.columns):
            keys_df = self._matching(version, keys_df)
        partitions_df = keys_df.select(version.layout.partition_name()).distinct()
        return {name for (name,) in partitions_df.collect()}

    def _matching(self, version: Version, keys_df: DataFrame) -> DataFrame:
        candidates_df = self._open(version).filter(
            build_key_range_filter(keys_df.select(keys_df.columns[0]))
        )
        return candidates_df.join(keys_df, keys_df.columns, "left_semi")

    def _require_columns(self, version: Version, names: Iterable[str]) -> None:
        known_columns = set(map(str.lower, version.layout.schema.names))
        if unknown_columns := sorted(
            name for name in names if name.lower() not in known_columns
        ):
            raise ValueError(f"{self.layout.name} has no columns {unknown_columns}")

    def _require_unique_keys(self, version: Version, added: Iterable[str]) -> None:
        if key := version.layout.key:
            new_keys_df = self._scan(version, added).select(key)
            key_counts_df = (
                new_keys_df.union(self._matching(version, new_keys_df).select(key))
                .groupBy(key)
                .count()
            )
            if violation := key_counts_df.filter(
                (F.col("count") > 1) | F.col(key).isNull()
            ).first():
                raise ValueError(
                    f"{violation[0]!r} is not a unique {key} in {self.layout.name}"
                )

    def _write(
        self, version: Version, df: DataFrame, rebalance: bool = True
    ) -> list[str]:
        """Stage ``df`` in new folders, which are invisible to readers until committed.

        Rebalancing splits skewed partitions across tasks and avoids small files in the others.
        """
        write_dir = f"data/{WRITE_ID}={uuid4().hex}"
        schema = version.layout.schema
        partition_column = version.layout.partition_field.name
        missing_columns = set(schema.names) - {*self.layout.schema.names, *df.columns}
        aligned_df = df.withColumns(dict.fromkeys(missing_columns, F.lit(None)))
        typed_df = aligned_df.select(
            *(F.col(field.name).cast(field.dataType) for field in schema)
        )
        output_df = typed_df.withColumn(partition_column, version.layout.partition())
        if rebalance:
            output_df = output_df.hint("rebalance", partition_column)
        writer = output_df.write
        if key := version.layout.key:
            sorted_df = output_df.sortWithinPartitions(partition_column, key)
            writer = sorted_df.write.options(**bloom_filter_options(key))
        writer.partitionBy(partition_column).parquet(f"{self._path}/{write_dir}")
        return self._folders_in(write_dir)

    def _rewrite(self, version: Version, df: DataFrame) -> list[str]:
        """Stage rows read directly from the table's files, which need no shuffle."""
        return self._write(version, df, rebalance=False)

    def _folders_in(self, write_dir: str) -> list[str]:
        names = (self._path / write_dir).names()
        return [f"{write_dir}/{name}" for name in names if "=" in name]

    def _commit(
        self,
        base_version: Version,
        added: Sequence[str],
        removed: Sequence[str] = (),
        notes: Mapping[str, str] | None = None,
    ) -> None:
        folders = sorted({*base_version.folders, *added} - set(removed))
        merged_notes = {**base_version.notes, **(notes or {})}
        publish_version(
            self._path,
            Version(
                base_version.number + 1, base_version.layout, folders, merged_notes
            ),
        )
