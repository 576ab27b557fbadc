"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise, null
text is treated as empty, empty input produces empty output, and other columns pass through,
except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
