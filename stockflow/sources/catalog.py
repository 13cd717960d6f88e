"""Read stored tables through Spark's catalog so that partition pruning precedes file listing.

When reading from paths, Spark lists every file before it considers the query. For a catalog table,
it applies the query's filters to partition metadata and lists only the matching folders.

The catalog table is external and partitions are only ever added, so it owns no files and is shared
by all versions. Each version is a partition filter. With a metastore, later sessions reuse the
entries.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.text import sql_string
from stockflow.sources.layout import NULL_PARTITION, WRITE_ID
from stockflow.sources.versions import Version


def read_by_catalog(spark: SparkSession, location: str, version: Version) -> DataFrame:
    """Read a date-partitioned table version with its partition columns, deferring file listing."""
    layout = version.layout
    partition_col = version.layout.partition_field.name
    schema = layout.stored_schema
    table_hash = sha256(
        f"{location} {partition_col} {schema.json()}".encode()
    ).hexdigest()
    table = f"stockflow_{table_hash[:24]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema.toNullable().toDDL()}) USING parquet"
        f" PARTITIONED BY ({WRITE_ID}, `{partition_col}`) LOCATION {sql_string(f'{location}/data')}"
    )
    registered = {
        f"data/{folder}"
        for (folder,) in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
    if new_specs := [
        _partition_spec(folder, partition_col)
        for folder in version.folders
        if folder not in registered
    ]:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(new_specs)}")
    version_folders = ", ".join(map(sql_string, version.folders))
    date_expr = f"coalesce(string(`{partition_col}`), '{NULL_PARTITION}')"
    folder_expr = (
        f"concat('data/{WRITE_ID}=', {WRITE_ID}, '/{partition_col}=', {date_expr})"
    )
    return spark.table(table).filter(f"{folder_expr} IN ({version_folders})")


def _partition_spec(folder: str, partition_col: str) -> str:
    write_id, partition_date = (
        segment.partition("=")[2] for segment in folder.split("/")[1:]
    )
    date_literal = (
        "NULL" if partition_date == NULL_PARTITION else sql_string(partition_date)
    )
    return f"PARTITION ({WRITE_ID} = {sql_string(write_id)}, `{partition_col}` = {date_literal})"
