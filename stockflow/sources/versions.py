"""Atomic commits of Parquet folders using versioned manifests.

Spark can neither overwrite a Parquet folder that it is reading nor swap several partitions
atomically, so data files are immutable. A change writes new partition folders and then publishes
a small manifest that lists the folders of the new version::

    sales/data/write_id=<id>/dt=2020-03-01/part-....parquet
    sales/versions/000000007.json

A job that fails before publishing the manifest leaves the table unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field, fields

from pyspark.sql.types import StructType

from stockflow.files import SharedPath
from stockflow.sources.layout import Layout


@dataclass(frozen=True)
class Version:
    """A table snapshot: its layout, data folders and commit metadata (``notes``)."""

    number: int
    layout: Layout
    folders: list[str] = field(default_factory=list)
    notes: dict[str, str] = field(default_factory=dict)

    def folders_of(self, partitions: Collection[str]) -> list[str]:
        return [
            folder for folder in self.folders if _partition_of(folder) in partitions
        ]


def partitions_of(folders: Iterable[str]) -> set[str]:
    return {_partition_of(folder) for folder in folders}


def latest_version(table_path: SharedPath, last_seen: int = 0) -> Version | None:
    """Return the latest published version, or None if the table does not exist yet.

    If the ``last_seen`` version number is given, probe forward from it so that a stream does not
    list the entire version history for every micro-batch.
    """
    versions_dir = table_path / "versions"
    manifest_names = (
        []
        if last_seen
        else [name for name in versions_dir.names() if name.endswith(".json")]
    )
    number = max(
        (int(name.removesuffix(".json")) for name in manifest_names), default=last_seen
    )
    while (versions_dir / _file_name(number + 1)).exists():
        number += 1
    if number == 0:
        return None
    manifest = json.loads((versions_dir / _file_name(number)).read_text())
    layout = manifest.pop("layout")
    layout["schema"] = StructType.fromJson(layout["schema"])
    return Version(
        layout=Layout(*(layout[layout_field.name] for layout_field in fields(Layout))),
        **manifest,
    )


def publish_version(table_path: SharedPath, version: Version) -> None:
    """Commit a version. Raises ``FileExistsError`` if another writer already used its number."""
    layout = {**vars(version.layout), "schema": version.layout.schema.jsonValue()}
    manifest_json = json.dumps({**vars(version), "layout": layout}, indent=1)
    (table_path / "versions").publish(_file_name(version.number), manifest_json)


def _file_name(number: int) -> str:
    return f"{number:09d}.json"


def _partition_of(folder: str) -> str:
    return folder.rpartition("=")[2]
