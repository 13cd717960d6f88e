"""Open files listed by Spark for random access inside Python tasks."""

import re
import sys
from collections.abc import Sequence
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to an Arrow file system URI."""
    return re.sub("^s3[an]:", "s3:", uri)


def open_file(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(arrow_uri(quote(uri, safe=punctuation)))
    return fs.open_input_file(path)


def can_open_with_arrow(uris: Sequence[str]) -> bool:
    """Return whether Arrow supports and can access the files' file system.

    Only the first file is checked, as all are assumed to share one file system.
    """
    try:
        for uri in uris[:1]:
            open_file(uri).close()
    except (OSError, pa.ArrowException):
        return False
    return True
