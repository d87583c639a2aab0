"""Operators that turn a raw document corpus into language-model training data.

Each module holds one operator on DataFrames; ``jobs`` applies them to the tables
of a corpus folder.  Functions that run inside Python workers are shipped by value,
so executors need PySpark, numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
