"""Operators that prepare a text corpus for training a language model.

Per-document operators are column functions. They need no shuffle, and the caller aliases the
result, so other columns pass through without name collisions. Cross-document operators take a
DataFrame and read only the specified columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
