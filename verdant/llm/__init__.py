"""Operators for preparing text corpora: cleaning, deduplication, scoring, search and mixing."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's code with them, so executors need only PySpark, pyarrow and numpy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
