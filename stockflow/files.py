"""File utilities built on the Hadoop FileSystem API, so paths resolve as they do in Spark."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from copy import copy
from functools import cache
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaClass, JVMView
from pyspark.sql import SparkSession

from stockflow.arrow_files import arrow_uri

_MAX_CONCURRENT_FILES = 16


def literal_pattern(location: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def inspect_files[T](
    spark: SparkSession, uris: Sequence[str], inspect_fn: Callable[[SharedPath], T]
) -> list[T]:
    """Apply ``inspect_fn`` to each file URI listed by Spark, concurrently if there are many."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        map_fn = pool.map if len(uris) > _MAX_CONCURRENT_FILES else map
        return list(
            map_fn(lambda uri: inspect_fn(SharedPath(spark, unquote(uri))), uris)
        )


class SharedPath:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        path = _get_apache_class(self._jvm, "hadoop.fs.Path")(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        child = copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def arrow_uri(self) -> str:
        """Return the path as an Arrow file system URI, for use inside Python tasks."""
        return arrow_uri(self._path.toUri().toASCIIString())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def make_folder(self, temporary: bool = False) -> None:
        """Create the directory, failing if it exists. Temporary directories are deleted on exit."""
        if self.exists():
            raise FileExistsError(str(self))
        self._system.mkdirs(self._path)
        if temporary:
            self._system.deleteOnExit(self._path)

    def release(self) -> None:
        """Delete the path now if it is a temporary directory of this application; else no-op."""
        if self._system.cancelDeleteOnExit(self._path):
            self._system.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def growing_heads(self) -> Iterator[bytes]:
        """Yield progressively longer prefixes of the file until EOF, decompressing if needed."""
        factory = _get_apache_class(
            self._jvm, "hadoop.io.compress.CompressionCodecFactory"
        )
        codec = factory(self._system.getConf()).getCodec(self._path)
        stream = self._system.open(self._path)
        prefix = b""
        stream = codec.createInputStream(stream) if codec else stream
        try:
            while chunk := bytes(stream.readNBytes(len(prefix) or 1024)):
                yield (prefix := prefix + chunk)
        finally:
            stream.close()

    def parquet_columns(self) -> list[str]:
        """Read column names from the Parquet footer, avoiding a Spark schema inference job."""
        reader = _get_apache_class(self._jvm, "parquet.hadoop.ParquetFileReader")
        converter = _get_apache_class(
            self._jvm, "parquet.format.converter.ParquetMetadataConverter"
        )
        footer = reader.readFooter(
            self._system.getConf(), self._path, converter.SKIP_ROW_GROUPS
        )
        schema = footer.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]

    def parquet_rows(self) -> int:
        """Read the row count from the Parquet footer."""
        reader = _get_apache_class(self._jvm, "parquet.hadoop.ParquetFileReader")
        with closing(reader.open(self._system.getConf(), self._path)) as file:
            return file.getRecordCount()

    def publish(self, name: str, text: str) -> None:
        """Atomically write a new file to this directory."""
        temp_path = self / f".draft-{uuid4().hex}"
        target = self / name
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if target.exists() or not self._system.rename(temp_path._path, target._path):
            raise FileExistsError(str(target))


@cache
def _get_apache_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, f"org.apache.{name}")
