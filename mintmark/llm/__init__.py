"""Operators that turn a crawl into training data: cleaning, deduplication, scoring and mixing of documents.

Every operator takes DataFrames and returns the columns its docstring lists, so further columns
of the input, whatever their names, never reach its joins. Document tables have a ``doc_id`` and a
``text``; either may be null, and rows may repeat.
"""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors with their tasks, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
