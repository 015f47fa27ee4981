"""Operators that turn web crawl data into training data for language models.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` and ignore all other columns,
regardless of name. Null text is treated as empty, and empty input produces empty output. Unless
documented otherwise, rows are processed independently, and null or duplicate IDs pass through.

Modules in this package define the Spark jobs; those in `kernels` run inside executor tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
