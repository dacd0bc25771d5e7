"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with ``doc_id`` (long) and ``text``. Unless documented
otherwise, null text is treated as empty, text is never truncated, duplicate rows each produce a
result, empty input produces empty output, and an output column replaces any input column of the
same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
